"""Build the full cost report from a single scan of the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import MONEY_TYPE, percent
from tallyhouse.functions.rows import explode_records, union_all
from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.plans.costs import breakdowns, savings, tags
from tallyhouse.plans.costs.ledger import preaggregate_ledger, flawed_lines, read_ledger
from tallyhouse.sources.curated import read_table, replace_table
from tallyhouse.sources.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)

REPORTED_CATEGORIES = ("on_demand", "spot", "ebs", "s3", "compute", "unattributable")

# Results that don't fit the report's schema of one metric per row.
APPENDICES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": breakdowns.summary,
    "environments": breakdowns.by_env,
    "first_monthly_change": lambda ledger: breakdowns.monthly_changes(
        ledger, first_only=True
    ),
    "tag_gaps": tags.gaps,
    "storage_split": savings.storage_split,
    "projected_spend": savings.projection,
    "flawed_lines": flawed_lines,
}
MAX_LOGGED_ROWS = 20


def compute_report_metrics(ledger: DataFrame) -> DataFrame:
    """Compute metrics and percentages for each report section: service, env, month, tag, category and savings."""

    def build_section(
        name: str,
        df: DataFrame,
        item: str,
        metric: str,
        detail: str = "''",
        pct: str = "pct",
    ) -> DataFrame:
        label_exprs = [f"'{name}' AS section", f"{item} AS item", f"{detail} AS detail"]
        return df.selectExpr(
            *label_exprs, f"CAST({metric} AS {MONEY_TYPE}) AS figure", f"{pct} AS pct"
        )

    monthly_df = breakdowns.with_share(
        breakdowns.spend_by_month(ledger), "total", "pct"
    )
    estimates = explode_records(
        {"estimate": bound, "saved": col(f"savings_{bound}")}
        for bound in ("low", "high")
    )
    levers_df = savings.compute_unrounded_savings(ledger).select(
        "lever", "total", estimates
    )
    return union_all(
        [
            build_section(
                "service",
                breakdowns.by_service(ledger),
                "service",
                "amount",
                "usage_type",
                "pct_of_total",
            ),
            build_section("env", breakdowns.by_env(ledger), "tag_env", "total_spend"),
            build_section(
                "month", monthly_df, "date_format(usage_month, 'yyyy-MM')", "total"
            ),
            build_section("tag", tags.compute_tag_coverage(ledger), "tag", "covered"),
            build_section(
                "category",
                savings.category_totals(ledger, REPORTED_CATEGORIES),
                "category",
                "amount",
            ),
            build_section(
                "savings",
                levers_df.withColumn("pct", percent("saved", "total")),
                "lever",
                "saved",
                "estimate",
            ),
        ]
    )


def cost_report(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str | None = None,
    multiline: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Analyze the billing CSV at ``ledger_path`` and return the result of ``compute_report_metrics``.

    Writes each of the ``APPENDICES`` as a table under ``output_dir`` (by default in the shared working directory) and
    logs its first rows. A rerun overwrites these tables. Rounded amounts and unparseable values are logged as warnings.
    """
    ledger = checkpoint(
        preaggregate_ledger(
            read_ledger(
                spark, ledger_path, multiline, date_format=date_format, flaws=True
            )
        )
    )
    output_dir = output_dir or new_folder(spark, "cost-report")

    def write_appendix(name: str) -> list:
        appendix_df = APPENDICES[name](ledger)
        path = f"{output_dir}/{name}"
        replace_table(appendix_df, path)
        return read_table(spark, path, appendix_df.schema).take(MAX_LOGGED_ROWS)

    for name, preview_rows in zip(
        APPENDICES, run_concurrently(spark, write_appendix, list(APPENDICES))
    ):
        log.info("%s, in full at %s/%s", name, output_dir, name)
        level = logging.WARNING if APPENDICES[name] is flawed_lines else logging.INFO
        for row in preview_rows:
            log.log(
                level,
                "  %s",
                ", ".join(f"{field}={value}" for field, value in row.asDict().items()),
            )
    return compute_report_metrics(ledger)
