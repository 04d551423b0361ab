"""venuelens: restaurant-listing market analytics on Spark.

The package turns raw, messy listing records into cleaned tables, business
answers, dashboard views, statistics and vote-count models.  Every operator
takes and returns a lazy ``DataFrame`` so Catalyst plans the whole chain;
nothing is collected to the driver except one-row aggregates.

Layout:

* ``functions``  - column expressions (parsers, flags, bands, rounding).
* ``operators``  - generic relational and statistical operators.
* ``sources``    - table readers, the CSV-line ingest and the sinks.
* ``plans``      - cleaning profiles, business queries, reports, views.
* ``ml``         - the vote-count model frame, fits and scoring.
* ``streaming``  - continuous ingest of delivered listing files.
* ``jobs``       - one ``(spark, tables_dir)`` entry point per query.
"""

__version__ = "0.3.0"
