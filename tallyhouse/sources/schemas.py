"""Schemas of the raw tables, with columns in table order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ordered (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_BATTING_FIELDS = (
    (TEXT, "playerid"),
    (INT, "yearid stint"),
    (TEXT, "teamid lgid"),
    (INT, "games ab runs h h2b h3b hr rbi sb cs bb so ibb hbp sh sf gidp"),
)

SCHEMAS = {
    "batting": _build_schema(*_BATTING_FIELDS),
    "salaries": _build_schema(
        (TEXT, "playerid"), (INT, "yearid"), (TEXT, "teamid lgid"), (LONG, "salary")
    ),
    "people": _build_schema(
        (TEXT, "playerid"),
        (INT, "birthyear birthmonth birthday"),
        (TEXT, "birthcountry birthstate birthcity"),
        (INT, "deathyear deathmonth deathday"),
        (TEXT, "deathcountry deathstate deathcity namefirst namelast namegiven"),
        (INT, "weight height"),
        (TEXT, "bats throws"),
        (DATE, "debut finalgame"),
        (TEXT, "scoutid registryid"),
    ),
    "schools": _build_schema(
        (TEXT, "schoolid schoolname schoolcity schoolstate schoolcountry")
    ),
    "college_playing": _build_schema((TEXT, "playerid schoolid"), (INT, "yearid")),
    "batting_feed": _build_schema(
        (LONG, "feed_id"), (TIMESTAMP, "issued_at received_at"), *_BATTING_FIELDS
    ),
    "landing_files": _build_schema(
        (TEXT, "file_path dataset"), (TIMESTAMP, "delivered_at"), (TEXT, "csv_text")
    ),
    "billing": _build_schema(
        (DATE, "usage_date"),
        (TEXT, "service usage_type"),
        (DecimalType(18, 2), "amount"),
        (TEXT, "tag_app tag_env tag_owner tag_costcenter"),
    ),
    "storage_objects": _build_schema(
        (LONG, "version_id"),
        (TEXT, "bucket_name lake_zone object_key"),
        (TIMESTAMP, "created_at"),
        (LONG, "size_bytes"),
        (TEXT, "storage_class"),
        (BooleanType(), "is_delete_marker"),
    ),
}
