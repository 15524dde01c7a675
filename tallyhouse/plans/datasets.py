"""The five landing datasets: their columns, quality rules and layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.rules import Range, ValidationRules
from tallyhouse.operators.validation import validate
from tallyhouse.sources import folders
from tallyhouse.sources.curated import read_table, replace_table
from tallyhouse.sources.landing import read_csv
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.upserts import KeyedTable


@dataclass(frozen=True)
class Dataset:
    """A table ingested from ``<landing>/<name>.csv`` or a raw Parquet table into ``<curated>/<name>``."""

    rules: ValidationRules
    raw_table: str | None = None
    partition_by: str | None = None

    @property
    def name(self) -> str:
        return self.rules.table

    @property
    def schema(self) -> StructType | None:
        """The declared schema, or None if types are inferred from the landing file."""
        return SCHEMAS.get(self.raw_table)

    def raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw Parquet table without validation."""
        return read_raw(spark, data_dir, self.raw_table)

    def clean(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read and validate the raw table, returning its key and ``columns``, or all columns if none are given."""
        return validate(self.raw(spark, data_dir), self.rules, columns or None)

    def read_landing(
        self,
        spark: SparkSession,
        landing: str,
        multiline: bool = False,
        flaws: bool = False,
    ) -> DataFrame:
        """Read the unvalidated landing CSV. With no declared schema, lowercase the column names to match the rules."""
        df = read_csv(
            spark, f"{landing}/{self.name}.csv", self.schema, multiline, flaws
        )
        return df if self.schema else df.toDF(*[name.lower() for name in df.columns])

    def curated_path(self, curated: str) -> str:
        return f"{curated}/{self.name}"

    def keyed_table(self, spark: SparkSession, curated: str) -> KeyedTable | None:
        """Return the curated table for upserts, or None if the dataset lacks a declared schema or partition column."""
        if not (self.schema and self.partition_by):
            return None
        return KeyedTable(
            spark,
            self.curated_path(curated),
            self.schema,
            self.rules.key,
            self.partition_by,
        )

    def read_curated(self, spark: SparkSession, curated: str) -> DataFrame:
        """Read the curated table with all changes merged. Fails if the table was never written."""
        path = self.curated_path(curated)
        table = self.keyed_table(spark, curated)
        return (
            table.read()
            if table and folders.exists(spark, path)
            else read_table(spark, path, self.schema)
        )

    def write_curated(self, rows: DataFrame, curated: str) -> None:
        replace_table(rows, self.curated_path(curated), self.partition_by)


# Valid value ranges, in the order they are checked. A range applies to any table that has its column.
SEASON_RANGE = Range("yearid", 1800, 2100)
SALARY = Range("salary", low=1)
COUNT_RANGES = (Range("ab", low=0), Range("h", low=0), Range("hr", low=0))
RANGES = (SEASON_RANGE, SALARY, *COUNT_RANGES)

BATTING = Dataset(
    ValidationRules(
        "Batting",
        min_columns=22,
        required=("playerid", "yearid", "teamid"),
        ranges=(SEASON_RANGE, *COUNT_RANGES),
        key=("playerid", "yearid", "stint"),
    ),
    raw_table="batting",
    partition_by="yearid",
)
SALARIES = Dataset(
    ValidationRules(
        "Salaries",
        min_columns=5,
        required=("playerid", "yearid", "teamid"),
        ranges=(SEASON_RANGE, SALARY),
        key=("playerid", "yearid", "teamid"),
    ),
    raw_table="salaries",
    partition_by="yearid",
)
PEOPLE = Dataset(
    ValidationRules(
        "People", min_columns=24, required=("playerid",), key=("playerid",)
    ),
    raw_table="people",
)
SCHOOLS = Dataset(
    ValidationRules(
        "Schools", min_columns=5, required=("schoolid",), key=("schoolid",)
    ),
    raw_table="schools",
)
COLLEGE_PLAYING = Dataset(
    ValidationRules(
        "CollegePlaying",
        min_columns=3,
        required=("playerid", "schoolid", "yearid"),
        ranges=(SEASON_RANGE,),
        key=("playerid", "schoolid", "yearid"),
    ),
    raw_table="college_playing",
    partition_by="yearid",
)

# Listed in ingestion order.
DATASETS = (BATTING, SALARIES, PEOPLE, SCHOOLS, COLLEGE_PLAYING)
