"""Detect and redact email addresses, IP addresses, card numbers and phone numbers with Spark SQL functions.

Strict patterns produce the base spans. Looser patterns produce candidates, which boosted trees classify by format and
context. The trees are trained in advance and evaluated as a single SQL expression, so detection needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    expr,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.text import quoted
from tallyhouse.llm.arrays import let, exclusive_scan, record
from tallyhouse.llm.boosting import Tree, fit_trees, predict_margins
from tallyhouse.llm.frames import text_or_empty, with_struct_fields
from tallyhouse.llm.pii_candidates import (
    PREFILTER_PATTERN,
    PII_KINDS,
    base_spans,
    candidate_spans,
)
from tallyhouse.llm.training import fit_logistic, sigmoid

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a linear calibration from their margin to log-odds, and a probability threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def accepts(self, candidate: str) -> str:
        """Return a SQL predicate that is true if the model accepts the span named by ``candidate``."""
        margin = " + ".join(tree.as_sql(f"{candidate}.features") for tree in self.trees)
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        log_odds = f"{self.slope!r}D * ({margin}) + {self.intercept!r}D"
        return f"1 / (1 + exp(-({log_odds}))) >= array({thresholds})[{candidate}.kind]"


def fit_pii(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Fit a model on up to ``max_candidates`` candidates from ``text``, annotated by ``(kind, start, end)`` ``spans``.

    A candidate is positive if it lies within an annotated span or a base span. Two thirds of the sample train the
    trees. The rest is held out for calibration and to set each kind's threshold to the lowest probability of at least
    0.5 that achieves ``precision``.
    """
    extracted = with_struct_fields(
        examples.select(text_or_empty("text").alias("text"), "spans"),
        _extract_spans(col("text")),
    )
    candidates = extracted.select("text", "spans", "base_spans", inline("pii_spans"))

    def contains_candidate(span: Column) -> Column:
        return (span["start"] <= col("start")) & (col("end") <= span["end"])

    is_positive = coalesce(exists("spans", contains_candidate), lit(False)) | exists(
        "base_spans", contains_candidate
    )
    sample_key = xxhash64("text", "start", "end", "kind")
    labelled = candidates.select(
        sample_key.alias("turn"), "kind", is_positive.alias("right"), "features"
    )
    sample = labelled.orderBy("turn").limit(max_candidates).collect()
    if not sample:
        raise ValueError("The examples hold nothing that could be personal data")
    _, kinds, labels, features = map(np.array, zip(*sample))

    is_holdout = np.arange(len(features)) % 3 == 2
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        predict_margins(trees, features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_logistic(margins[:, None], labels).tolist()
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = [
        _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in range(len(PII_KINDS))
    ]
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel, text_column: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``pii_spans`` as ``(kind, start, end)``, with end-exclusive code point offsets.

    Both are sorted by start, then kind. ``pii_spans`` contains all base spans plus each accepted candidate that ends
    after all preceding spans; candidates with the same start are considered longest first. Null or empty text has no
    spans. No shuffle is needed. See the package docstring for duplicate rows and column name collisions.
    """
    extracted = with_struct_fields(docs, _extract_spans(text_or_empty(text_column)))
    accepted = expr(f"filter(pii_spans, candidate -> {model.accepts('candidate')})")
    base = col("base_spans")
    return with_struct_fields(
        extracted,
        record(
            base_spans=_with_kind_names(base),
            pii_spans=_with_kind_names(_merge_accepted_spans(base, accepted)),
        ),
    )


def redact_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span in the output of ``find_pii`` with a placeholder such as ``[EMAIL]``. Null text stays null."""
    text = col(quoted(text_column))
    spans = col("pii_spans")

    def redact_spans(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset in the text.
        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, prev_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["end"] > prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        segments = zip_with(
            spans, exclusive_scan(spans["end"], greatest), redact_segment
        )
        return concat_ws(
            "", segments, slice_text(array_max(spans["end"]), length(text))
        )

    redacted = let(encode(text, "UTF-32"), redact_spans)
    return docs.withColumn(text_column, when(size(spans) > 0, redacted).otherwise(text))


def _extract_spans(text: Column) -> Column:
    prefiltered = when(text.rlike(PREFILTER_PATTERN), text).otherwise("")
    return let(
        prefiltered,
        lambda value: record(
            base_spans=base_spans(value), pii_spans=candidate_spans(value)
        ),
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    def meets_precision(threshold: float) -> bool:
        accepted = labels[probabilities >= threshold]
        return accepted.sum() >= precision * len(accepted)

    return next(
        filter(meets_precision, (percent / 100 for percent in range(50, 101))),
        REJECT_ALL_THRESHOLD,
    )


def _merge_accepted_spans(base: Column, accepted: Column) -> Column:
    def with_sort_keys(spans: Column, added: bool) -> Column:
        def to_sortable(span: Column) -> Column:
            sort_keys = {
                "start": span["start"],
                "added": lit(added),
                "longest": -span["end"],
            }
            return record(**sort_keys, kind=span["kind"], end=span["end"])

        return transform(spans, to_sortable)

    def drop_covered_candidates(spans: Column) -> Column:
        prev_ends = exclusive_scan(spans["end"], greatest)
        return let(
            prev_ends,
            lambda ends: F.filter(
                spans, lambda span, i: ~span["added"] | (span["end"] > ends[i])
            ),
        )

    return let(
        sort_array(
            concat(
                with_sort_keys(base, added=False), with_sort_keys(accepted, added=True)
            )
        ),
        drop_covered_candidates,
    )


def _with_kind_names(spans: Column) -> Column:
    def resolve_kind_name(span: Column) -> Column:
        return record(
            kind=lit(list(PII_KINDS))[span["kind"]],
            start=span["start"],
            end=span["end"],
        )

    sortable_spans = transform(
        spans,
        lambda span: record(start=span["start"], kind=span["kind"], end=span["end"]),
    )
    return transform(sort_array(sortable_spans), resolve_kind_name)
