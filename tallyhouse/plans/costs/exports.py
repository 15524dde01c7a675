"""Merge billing exports with different date and amount formats into one ledger table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DecimalType

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rows import union_all
from tallyhouse.plans.costs.ledger import read_ledger, sum_spend
from tallyhouse.sources.curated import read_table, replace_table
from tallyhouse.sources.landing import FLAWS
from tallyhouse.sources.schemas import SCHEMAS

EXACT_AMOUNT_TYPE = DecimalType(28, 12)


@dataclass(frozen=True)
class BillingExport:
    """The name, path and date format of a billing CSV with a header row."""

    name: str
    path: str
    date_format: str = "yyyy-MM-dd"


def merge_exports(
    spark: SparkSession,
    exports: Sequence[BillingExport],
    path: str,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite the ledger at ``path`` with the union of all exports, partitioned by month, and return it.

    Each line has ``export_name`` and ``exact_amount`` in addition to the ``amount`` rounded to cents for cost reports.
    Dates and amounts that are present but invalid become null and set ``unreadable_date`` or ``unreadable_amount``.
    """

    def read_export(export: BillingExport) -> DataFrame:
        options = {"date_format": export.date_format, "flaws": True, "missing": [""]}
        return read_ledger(
            spark, export.path, multiline, EXACT_AMOUNT_TYPE, **options
        ).withColumns(
            {
                "amount": col("amount").try_cast(SCHEMAS["billing"]["amount"].dataType),
                "export_name": lit(export.name),
                "exact_amount": col("amount"),
                "unreadable_date": col(FLAWS)["unreadable usage_date"].eqNullSafe(True),
                "unreadable_amount": col(FLAWS)["unreadable amount"].eqNullSafe(True),
            }
        )

    ledger = union_all(map(read_export, exports)).drop(FLAWS)
    replace_table(ledger, path, "usage_month")
    return read_table(spark, path, ledger.schema)


def summarize_exports(merged_ledger: DataFrame) -> DataFrame:
    """Summarize exact and rounded spend by export and month, with counts of rounded and unparseable values."""
    return merged_ledger.groupBy("export_name", "usage_month").agg(
        count("*").alias("line_items"),
        total("exact_amount").cast("decimal(31,5)").alias("exact_amount"),
        sum_spend().alias("cent_amount"),
        count_if(col("amount") != col("exact_amount")).alias("rounded_lines"),
        count_if("unreadable_date").alias("unreadable_dates"),
        count_if("unreadable_amount").alias("unreadable_amounts"),
    )
