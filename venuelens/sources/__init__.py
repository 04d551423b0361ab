"""Readers and writers: the listing schema, table reads, the CSV-line ingest,
the first-available-source reader and the table and CSV sinks."""
