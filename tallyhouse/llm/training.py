"""Size-limited training samples and score calibration for classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, when, xxhash64

from tallyhouse.functions.rows import union_all
from tallyhouse.functions.text import quoted
from tallyhouse.llm.frames import text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total characters to sample for each of the two labels."""

    rows: int = 2_500
    characters: int = 7_000_000


@dataclass(frozen=True)
class Sample:
    """Labelled full texts, with the log-odds correction from the sample's positive rate to the population's."""

    rows: pa.RecordBatch
    prior_shift: float

    @property
    def labels(self) -> np.ndarray:
        return self.rows["label"].to_numpy()


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag a deterministic 25% of ids whose labels are held out for classifier evaluation."""
    return crc32(col(id_column).cast("string").cast("binary")) % 4 == 2


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> Sample:
    """Sample documents stratified by ``label`` (0 or 1), in a deterministic pseudorandom order.

    Other columns of ``labels`` are passed through. Rows with a null id or any other label are excluded, as are texts
    that individually exceed the character limit. Duplicate rows count once.
    """
    id_expr = col(quoted(id_column)).alias("id")
    texts_df = docs.select(id_expr, text_or_empty(text_column).alias("text"))
    extra_columns = [
        name for name in labels.columns if name not in (id_column, "label")
    ]
    valid_labels_df = (
        labels.select(id_expr, col("label").cast("int"), *extra_columns)
        .filter("label IN (0, 1)")
        .distinct()
    )
    valid_labels_df = valid_labels_df.join(
        texts_df.select("id").distinct(), "id", "semi"
    )
    total_counts = dict(valid_labels_df.groupBy("label").count().collect())

    sampled_labels_df = union_all(
        valid_labels_df.filter(f"label = {label}")
        .orderBy(xxhash64("id"))
        .limit(limits.rows)
        for label in (0, 1)
    )
    examples_df = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .distinct()
        .withColumn("turn", xxhash64("id", "text"))
    )
    text_length = when(length("text") <= limits.characters, length("text"))
    cumulative_length = F.sum(text_length).over(
        Window.partitionBy("label").orderBy("turn")
    )
    capped_df = examples_df.withColumn("used", cumulative_length).filter(
        text_length.isNotNull() & (col("used") <= limits.characters)
    )
    table = capped_df.select("turn", "text", "label", *extra_columns).toArrow()
    table = table.sort_by([("turn", "ascending"), ("label", "ascending")])
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )

    sample_counts = np.bincount(batch["label"].to_numpy(), minlength=2)
    neg_log_weight, pos_log_weight = (
        np.log((total_counts.get(label, 0) + 1) / (sample_counts[label] + 1))
        for label in (0, 1)
    )
    return Sample(batch, float(pos_log_weight - neg_log_weight))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 50
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps. The last coefficient is the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([*[penalty] * features.shape[1], penalty / 100])
    coefficients = np.zeros(design.shape[1])
    for _ in range(steps):
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None]) + ridge
        )
        coefficients += 0.5 * np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - ridge @ coefficients
        )
    return coefficients
