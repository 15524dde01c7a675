"""Load landing tables, validate them and overwrite their curated tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.rows import create_literal_table, union_all
from tallyhouse.operators import validation
from tallyhouse.plans.datasets import DATASETS, RANGES, Dataset
from tallyhouse.sources.curated import read_table, replace_table
from tallyhouse.sources.landing import FLAWS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionAudit:
    """Ingestion row counts for one table. ``drops`` maps each (rule, column) pair to the number of rows it dropped.

    ``flaws`` holds the row count for each parse issue detected by ``read_csv``, including rows later dropped.
    """

    dataset: str
    clean_rows: int
    drops: dict[tuple[str, str | None], int]
    flaws: dict[str, int]

    @property
    def dropped_rows(self) -> int:
        return sum(self.drops.values())

    @property
    def total_rows(self) -> int:
        return self.clean_rows + self.dropped_rows

    def log(self) -> None:
        log.info("%s: %d rows read", self.dataset, self.total_rows)
        for flaw, row_count in self.flaws.items():
            log.warning("%s: %d rows with %s", self.dataset, row_count, flaw)
        for (rule, column), drop_count in self.drops.items():
            log.info(
                "%s: %d dropped by %s on %s",
                self.dataset,
                drop_count,
                rule,
                column or "the key",
            )
        pass_rate = 100 * self.clean_rows / max(self.total_rows, 1)
        log.info(
            "%s: %d rows kept, pass rate %.1f%%",
            self.dataset,
            self.clean_rows,
            pass_rate,
        )


class IngestionError(RuntimeError):
    """Raised when a table fails to ingest. ``statuses`` maps each dataset to written, failed or skipped."""

    def __init__(self, dataset: str, cause: Exception, statuses: dict[str, str]):
        super().__init__(f"Ingestion stopped at {dataset}: {cause}")
        self.dataset = dataset
        self.statuses = statuses


def curate(
    rows: DataFrame,
    dataset: Dataset,
    curated: str,
    known_flaws: dict[str, int] | None = None,
) -> IngestionAudit:
    """Validate ``rows``, overwrite the dataset's curated table and count dropped rows in a single scan.

    Counts are shuffled as data and observed in the write stage, where Spark counts each task exactly once.
    Metrics observed before a shuffle would be inflated when tasks are recomputed after executor loss.

    ``known_flaws`` supplies parse issue counts for the audit when the flags have already been dropped from ``rows``.
    """
    dataset.rules.check_width(rows.drop(FLAWS))
    flaws = _flaw_names(rows)
    shared_ranges = [
        bounds
        for bounds in RANGES
        if bounds.column in rows.columns and bounds not in dataset.rules.ranges
    ]
    rules = replace(
        dataset.rules, ranges=(*dataset.rules.ranges, *shared_ranges)
    ).applicable_to(rows)

    summary = validation.summarize_validation(
        rows, rules, flags=FLAWS if flaws else None, partition_by=dataset.partition_by
    )
    # A zero-count sentinel row stops Spark from pruning an empty plan and its observation. Tables partitioned by a key
    # column don't need it, and the union would keep the writer from recognizing that the rows are already sorted.
    if dataset.partition_by not in rules.key:
        sentinel = create_literal_table(
            rows.sparkSession, [(0, 0)], f"{validation.FAILED_RULE} int, _copies bigint"
        )
        summary = union_all([summary, sentinel])
    observation = Observation()
    observed = summary.observe(
        observation,
        validation.valid_row_count().alias("clean_rows"),
        *[
            count.alias(f"rule_{index}")
            for index, count in enumerate(validation.drop_counts(rules))
        ],
        *[
            count.alias(flaw)
            for flaw, count in zip(flaws, validation.flag_counts(len(flaws)))
        ],
    )
    replace_table(
        validation.get_valid_rows(observed),
        dataset.curated_path(curated),
        dataset.partition_by,
        laid_out=True,
    )

    metrics = observation.get
    drop_counts = {
        rule: metrics[f"rule_{index}"] for index, rule in enumerate(rules.in_order)
    }
    flaw_counts = known_flaws or {
        flaw: metrics[flaw] for flaw in flaws if metrics[flaw]
    }
    audit = IngestionAudit(
        dataset.name, metrics["clean_rows"], drop_counts, flaw_counts
    )
    audit.log()
    return audit


def _flaw_names(rows: DataFrame) -> list[str]:
    return rows.schema[FLAWS].dataType.names if FLAWS in rows.columns else []


def _write_raw(rows: DataFrame, path: str) -> dict[str, int]:
    """Overwrite ``path`` with ``rows``, omitting the parse issue flags, and return row counts per detected issue."""
    flaws = _flaw_names(rows)
    observation = Observation()
    count_exprs = [count_if(col(FLAWS)[flaw]).alias(flaw) for flaw in flaws]
    replace_table(
        rows.observe(observation, *count_exprs).drop(FLAWS) if flaws else rows, path
    )
    return (
        {flaw: count for flaw, count in observation.get.items() if count}
        if flaws
        else {}
    )


def ingest_table(
    spark: SparkSession,
    dataset: Dataset,
    landing: str,
    curated: str,
    multiline: bool = False,
    raw: str | None = None,
) -> IngestionAudit:
    """Ingest ``<landing>/<name>.csv`` into ``<curated>/<name>``. Input with too few columns fails before any write.

    With ``raw``, all rows first overwrite ``<raw>/<name>`` and are validated from there, so the CSV is parsed only once.
    """
    landing_df = dataset.read_landing(spark, landing, multiline, flaws=True)
    if raw is None:
        return curate(landing_df, dataset, curated)
    raw_df = landing_df.drop(FLAWS)
    raw_path = f"{raw}/{dataset.name}"
    dataset.rules.check_width(raw_df)
    flaw_counts = _write_raw(landing_df, raw_path)
    return curate(
        read_table(spark, raw_path, raw_df.schema), dataset, curated, flaw_counts
    )


def ingest_all(
    spark: SparkSession,
    landing: str,
    curated: str,
    datasets: Sequence[Dataset] = DATASETS,
    multiline: bool = False,
) -> DataFrame:
    """Ingest the datasets in order and return their pass rates.

    The first failure raises ``IngestionError``: earlier writes are not rolled back and remaining tables are skipped.
    """
    statuses = {dataset.name: "skipped" for dataset in datasets}
    audits = []
    for dataset in datasets:
        try:
            audits.append(ingest_table(spark, dataset, landing, curated, multiline))
        except Exception as exc:
            raise IngestionError(
                dataset.name, exc, {**statuses, dataset.name: "failed"}
            ) from exc
        statuses[dataset.name] = "written"
    return pass_rates(spark, audits)


def pass_rates(spark: SparkSession, audits: Sequence[IngestionAudit]) -> DataFrame:
    """Return the total, clean and dropped row counts and the pass rate for each audited table."""
    rows = [
        (audit.dataset, audit.total_rows, audit.clean_rows, audit.dropped_rows)
        for audit in audits
    ]
    counts = create_literal_table(
        spark,
        rows,
        "dataset string, total_rows bigint, clean_rows bigint, dropped_rows bigint",
    )
    return counts.withColumn("pass_rate", validation.pass_rate())


def ingest_with_retries(
    spark: SparkSession,
    landing: str,
    curated: str,
    retries: int = 2,
    wait_seconds: float = 300,
    on_failure: Callable[[IngestionError], None] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Run ``ingest_all``, retrying from the first table on failure up to ``retries`` times.

    Tables are fully overwritten, so a successful attempt replaces any partial output from a failed one.
    ``on_failure`` is called after every failed attempt; the last error is re-raised once retries are exhausted.
    """
    while True:
        try:
            return ingest_all(spark, landing, curated, multiline=multiline)
        except IngestionError as exc:
            log.warning("%s (%d retries left)", exc, retries)
            if on_failure:
                on_failure(exc)
            if retries <= 0:
                raise
        retries -= 1
        time.sleep(wait_seconds)
