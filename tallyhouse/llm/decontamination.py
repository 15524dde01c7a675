"""Detect and remove benchmark passages in training documents using Spark SQL functions.

The benchmark's word n-grams (windows) are hashed and broadcast. Every document window probes them in the scan stage,
and hash matches are verified by comparing the words. Only hits are shuffled. If the benchmark is too large to
broadcast, a Bloom filter of its hashes is broadcast instead, and the windows that pass are verified in a shuffle join.

A word is a run of characters other than ASCII control characters, spaces and punctuation, with A to Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.text import ascii_lower, quoted
from tallyhouse.llm.arrays import index_range, let, exclusive_scan, record, total
from tallyhouse.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    unique_column_name,
    with_lookup_columns,
)

# List characters individually: Java's regex engine uses a lookup table for those, but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

# The size of a 64-bit Bloom filter block as a broadcast table row, and the number of bits set per hash.
FILTER_BLOCK_BYTES, FILTER_BITS = 48, 4


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for detecting contamination by n-gram overlap.

    A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A document is
    contaminated if matching windows cover at least ``min_hit_percent`` of its words, and at least one word.
    If the windows exceed ``max_broadcast_bytes``, a Bloom filter of that size is used instead, with identical results.
    """

    window: int = 13
    min_hit_percent: int = 5
    max_broadcast_bytes: int = 256 * 2**20

    def is_broken(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Spans are disjoint, zero-based, end-exclusive
    ``(start, end)`` word ranges; item ids are distinct and sorted. Documents and items with null text or no words have
    no windows. Rows with the same item id count as one item, and an item with a null id produces hits but is omitted
    from ``item_ids``. See the package docstring for how duplicate rows and column name conflicts are handled.
    """
    key = document_key(id_column, text_column)
    n_words_column = unique_column_name(docs, "words")
    hits = _find_hits(docs, benchmark, rule, id_column, text_column)
    docs_with_counts = docs.withColumn(
        n_words_column, size(_split_words(text_or_empty(text_column))).cast("long")
    )
    defaults = {"n_hit": lit(0), "hit_spans": array(), "item_ids": array()}
    return (
        with_lookup_columns(docs_with_counts, key, hits, list(defaults))
        .withColumns(
            {
                "n_words": col(n_words_column),
                **{name: coalesce(name, default) for name, default in defaults.items()},
            }
        )
        .withColumn("contaminated", rule.is_broken(col("n_hit"), col("n_words")))
        .drop(n_words_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated, leaving the rest unchanged."""
    hits = _find_hits(docs, benchmark, rule, id_column, text_column).filter(
        rule.is_broken(col("n_hit"), col("n_words"))
    )
    key_column = unique_column_name(docs, "doc")
    keyed = docs.withColumn(key_column, document_key(id_column, text_column))
    return keyed.join(
        hits.select(col("doc").alias(key_column)), key_column, "anti"
    ).drop(key_column)


def remove_hit_spans(annotated_docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove matched words and their trailing separators from the texts returned by ``find_contamination``."""
    text = col(quoted(text_column))
    spans = col("hit_spans")

    def drop_hit_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    remaining_words = let(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0),
        drop_hit_words,
    )
    cleaned_text = concat_ws(
        "", regexp_extract(text, f"^[{SEPARATORS}]*", 0), remaining_words
    )
    return annotated_docs.withColumn(
        text_column, when(size(spans) > 0, cleaned_text).otherwise(text)
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{SEPARATORS}]"), "")


def _with_word_hashes(df: DataFrame, key: Column, text: Column) -> DataFrame:
    words = df.select(key, _split_words(ascii_lower(text)).alias("words"))
    return words.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _hash_windows(texts: DataFrame, max_length: int) -> DataFrame:
    """Explode each row into its windows of ``length`` words, adding their ``start`` and ``hash``."""
    start, length = col("start"), col("length")
    word_hashes = [
        when(length > offset, col("hashes")[start + offset])
        for offset in range(max_length)
    ]
    windows = texts.withColumn(
        "start", explode(index_range(size("words") - length + 1))
    )
    return windows.withColumn("hash", xxhash64(*word_hashes))


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per document that contains a benchmark window."""
    items = _with_word_hashes(benchmark, col("item_id"), text_or_empty("text"))
    items = items.withColumn("length", least(size("words"), lit(rule.window))).filter(
        "length > 0"
    )
    window_words = F.slice("words", col("start") + 1, col("length"))
    item_windows = _hash_windows(items, rule.window).withColumn("known", window_words)
    row_bytes = (
        octet_length(concat_ws("", "known", text_or_empty("item_id")))
        + 16 * col("length")
        + 96
    )
    lengths, estimated_bytes = item_windows.agg(
        collect_set("length"), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    benchmark_index = item_windows.groupBy("hash", "known").agg(
        collect_set("item_id").alias("items")
    )

    texts = _with_word_hashes(
        docs,
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column),
    )
    texts = texts.withColumn("length", explode(lit(sorted(lengths)).cast("array<int>")))
    windows = _hash_windows(
        texts.withColumn("n_words", size("words").cast("long")), rule.window
    )
    if estimated_bytes <= rule.max_broadcast_bytes:
        # Slice by the benchmark-side length so the words stay out of the join key and are only read on a hash match.
        words_match = F.slice("words", col("start") + 1, size("known")) == col("known")
        verified = windows.join(broadcast(benchmark_index), "hash").filter(words_match)
    else:
        # Materialize the benchmark side so AQE can split partitions skewed by a frequently quoted passage.
        benchmark_index = stored(benchmark_index, "windows")
        candidates = _apply_bloom_filter(
            windows,
            benchmark_index,
            blocks=max(rule.max_broadcast_bytes // FILTER_BLOCK_BYTES, 1),
        )
        verified = candidates.withColumn("known", window_words).join(
            benchmark_index.hint("merge"), ["hash", "known"]
        )

    hits = verified.groupBy("doc", "n_words").agg(
        collect_set(record(start=col("start"), end=col("start") + col("length"))).alias(
            "windows"
        ),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
    )
    hits = hits.withColumn("hit_spans", let(sort_array("windows"), _merged))
    return hits.withColumn(
        "n_hit", total(col("hit_spans"), lambda span: span["end"] - span["start"])
    )


def _apply_bloom_filter(
    windows: DataFrame, benchmark_index: DataFrame, blocks: int
) -> DataFrame:
    """Keep windows whose ``hash`` may be in ``benchmark_index``, using a Bloom filter of at most ``blocks`` rows."""
    block = pmod("hash", lit(blocks)).alias("block")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {58 - 6 * bit}) & 63))"
        for bit in range(FILTER_BITS)
    )
    bloom = benchmark_index.groupBy(block).agg(bit_or(expr(mask)).alias("bits"))
    probed = windows.withColumn("block", block).join(broadcast(bloom), "block")
    return probed.filter(f"(({mask}) & ~bits) = 0").drop("block", "bits")


def _merged(windows: Column) -> Column:
    """Merge sorted ranges that overlap or are adjacent into disjoint ranges."""
    prev_max_ends = exclusive_scan(windows["end"], greatest)
    bounds = zip_with(
        windows["start"],
        prev_max_ends,
        lambda start, prev_end: record(start=start, reach=prev_end),
    )

    def build_spans(gaps: Column) -> Column:
        starts = concat(F.slice(windows["start"], 1, 1), gaps["start"])
        ends = array_append(gaps["reach"], array_max(windows["end"]))
        return zip_with(starts, ends, lambda start, end: record(start=start, end=end))

    return let(
        F.filter(bounds, lambda bound, i: (i > 0) & (bound["start"] > bound["reach"])),
        build_spans,
    )
