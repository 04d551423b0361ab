"""The canonical listing schema and header normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The 17 source columns in delivery order, under their canonical names.
SOURCE_COLUMNS = [
    "url", "address", "name", "online_order", "book_table", "rate", "votes", "phone",
    "location", "rest_type", "dish_liked", "cuisines", "approx_cost_for_two",
    "reviews_list", "menu_item", "listed_in_type", "listed_in_city",
]

# Delivered header names that differ from the canonical ones.  The dashboard
# loader's short name for cost is accepted as well.
HEADER_RENAMES = {
    "approx_cost(for two people)": "approx_cost_for_two",
    "listed_in(type)": "listed_in_type",
    "listed_in(city)": "listed_in_city",
    "approx_cost": "approx_cost_for_two",
}

# The ten columns the exploratory, segmentation and market studies analyse.
ANALYSIS_COLUMNS = [
    "name", "online_order", "book_table", "rate", "votes", "location", "rest_type",
    "cuisines", "approx_cost_for_two", "listed_in_type",
]

SOURCE_SCHEMA = StructType([
    StructField(c, IntegerType() if c == "votes" else StringType(), True) for c in SOURCE_COLUMNS
])

LISTING_SCHEMA = StructType([StructField("listing_id", LongType(), False)] + SOURCE_SCHEMA.fields)

LISTING_COLUMNS = ["listing_id"] + SOURCE_COLUMNS


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename bracketed headers to canonical names; keep other columns."""
    renames = {old: new for old, new in HEADER_RENAMES.items()
               if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def conform_listings(df: DataFrame) -> DataFrame:
    """Project any listing-like frame onto ``LISTING_SCHEMA``.

    Missing source columns become typed nulls; ``votes`` is read as an
    integer; extra columns are dropped.
    """
    df = normalize_columns(df)
    cols = []
    for field in LISTING_SCHEMA.fields:
        if field.name in df.columns:
            # Junk such as a count of "n.a." becomes null instead of an error.
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
