"""Remove exact and near-duplicate lines across a corpus by edit distance (Li et al., "Pass-Join", 2011).

Each line is split into ``max_edits + 1`` segments, so any similar line contains one of them unchanged, near its
original position. Segments are indexed together with their line's length, each line probes the index with the few
substrings that could match a segment, and candidate pairs are verified with banded bit-parallel edit distance.

Lines generated from one template form an oversized group under their shared segment. The guarantee above holds for
any segment boundaries, so such groups are re-segmented to spread the variation evenly across segments.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.text import quoted
from tallyhouse.llm.arrays import index_range, let, record
from tallyhouse.llm.blocks import GOLDEN, to_code_points, iter_text_blocks
from tallyhouse.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup_columns,
)
from tallyhouse.llm.linking import (
    BlockSize,
    Matcher,
    PairPredicate,
    cluster_similar_nodes,
    variety,
)
from tallyhouse.operators.dedup import first_per_key

NON_BLANK_PATTERN = r"\S"


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for near-duplicate line matching.

    Two lines match if they are equal, or both have at least ``min_length`` characters and are within ``max_edits``.
    An edit inserts, deletes or substitutes a code point. The minimum length keeps unrelated short lines from matching.
    """

    max_edits: int = 2
    min_length: int = 20


def dedupe_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first line, by document id and position, in each cluster of transitively matching lines.

    Replaces the text column and adds ``n_lines`` and ``removed_lines`` (zero-based positions). Lines are split on line
    feeds. Blank lines are always kept, null text stays null, and null or empty text has no lines. Rows with the same id
    and text count as one document. See the package docstring for how null ids and column name conflicts are handled.
    """
    annotated_docs, kept_column = _with_kept_lines(
        docs, similarity, block, id_column, text_column
    )
    return with_struct_fields(
        annotated_docs, _rebuild_text(text_column, kept_column)
    ).drop(kept_column)


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``dedupe_lines``, but add no columns and drop documents that lose all of their non-blank lines."""
    annotated_docs, kept_column = _with_kept_lines(
        docs, similarity, block, id_column, text_column
    )
    remaining = annotated_docs.filter(
        col(kept_column).isNotNull()
        | ~text_or_empty(text_column).rlike(NON_BLANK_PATTERN)
    )
    return remaining.withColumn(
        text_column, _rebuild_text(text_column, kept_column)[text_column]
    ).drop(kept_column)


def _with_kept_lines(
    docs: DataFrame,
    similarity: LineSimilarity,
    block: BlockSize,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, str]:
    """Add the positions of the lines that are first in their cluster. Return the DataFrame and the column name."""
    lines = _distinct_lines(docs, similarity, id_column, text_column)
    limit = similarity.max_edits
    memberships = stored(
        _group_by_segment(lines.withColumn("segments", F.slice("keys", 1, limit + 1))),
        "line-groups",
    )
    payloads = _fetch_line_texts(
        lines.join(memberships.select("node").distinct(), "node"),
        docs,
        id_column,
        text_column,
    )
    clusters = cluster_similar_nodes(
        memberships,
        payloads,
        _make_edit_distance_matcher(limit),
        block,
        partial(_split_oversized_groups, limit=limit),
    )

    locations = lines.select("node", "doc", "position")
    clustered = stored(locations.join(clusters, "node"), "line-classes")
    first_occurrences = first_per_key(clustered, ["root"], ["doc", "position"]).drop(
        "root"
    )
    kept_column = unique_column_name(docs, "kept")
    kept_lines = locations.join(clustered, "node", "anti").unionByName(
        first_occurrences
    )
    positions_by_doc = kept_lines.groupBy("doc").agg(
        collect_list("position").alias(kept_column)
    )
    return (
        with_lookup_columns(
            docs, document_key(id_column, text_column), positions_by_doc, [kept_column]
        ),
        kept_column,
    )


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit`` (Hyyrö, 2003).

    One machine word holds the vertical deltas for the ``2 * limit + 1`` diagonals that such an alignment can use.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    band_mask = (1 << 2 * limit + 1) - 1
    last_diagonal = 1 << limit + distance
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    for column, character in enumerate(shorter):
        matches, row = 0, max(column - limit, 0) - 1
        while (row := longer.find(character, row + 1, column + limit + 1)) >= 0:
            matches |= 1 << row - column + limit
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > limit:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(longer: str, shorter: str) -> int:
    return bisect_left(
        range(len(shorter)), True, key=lambda i: not longer.startswith(shorter[: i + 1])
    )


def _segment_key(index: str, boundaries: list[str], segment: int, shift: int) -> Column:
    """Hash the substring of ``line`` at a segment's position, offset by ``shift``, into a join key for ``index``.

    ``index`` and ``boundaries`` are SQL expressions.
    """
    start, end = boundaries[segment : segment + 2]
    return expr(
        f"xxhash64({index}, {segment}, substr(line, {start} + {shift + 1}, {end} - {start}))"
    )


def _generate_probes(limit: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment, shift) tuples to probe, starting with the line's own segments.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    """
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(limit + 1)
        for segment in range(limit + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= limit - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _distinct_lines(
    docs: DataFrame, similarity: LineSimilarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct line's first occurrence, length and keys. Shuffles 128-bit hashes instead of the text."""
    lines = docs.select(
        document_key(id_column, text_column).alias("doc"),
        split(text_or_empty(text_column), "\n").alias("lines"),
    ).select("doc", posexplode("lines").alias("position", "line"))

    def build_probe_key(length_diff: int, segment: int, shift: int) -> Column:
        length = f"(size - {length_diff})"
        n_segments = similarity.max_edits + 1
        return _segment_key(
            length,
            [f"int({length} * {i}L DIV {n_segments})" for i in range(n_segments + 1)],
            segment,
            shift,
        )

    keys = array(
        *[build_probe_key(*probe) for probe in _generate_probes(similarity.max_edits)]
    )
    keyed = (
        lines.filter(col("line").rlike(NON_BLANK_PATTERN))
        .withColumns(
            {
                "size": F.length("line"),
                "high": xxhash64("line"),
                "low": xxhash64(lit(1), "line"),
            }
        )
        .withColumn("keys", when(col("size") >= similarity.min_length, keys))
        .drop("line")
    )
    first_occurrences = first_per_key(keyed, ["high", "low"], ["doc", "position"]).drop(
        "high", "low"
    )
    return stored(
        first_occurrences.withColumn("node", monotonically_increasing_id()), "lines"
    )


def _group_by_segment(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a ``group`` of candidate lines for each key in ``segments`` that appears in another line's ``keys``."""
    segments = lines.select(
        "node", "size", *extra_columns, explode("segments").alias("group")
    )
    # Including the length in the grouping key forces a new shuffle for the join, so skewed segments can be split.
    index = segments.groupBy("group", "size", *extra_columns).agg(
        when(count("*") == 1, F.min("node")).alias("only")
    )
    probes = lines.select("node", explode("keys").alias("group"))
    candidates = probes.join(index, "group").filter("only IS NULL OR only != node")
    member_node = explode(array_compact(array("node", "only")))
    return candidates.select(
        "group", "size", *extra_columns, member_node.alias("node")
    ).distinct()


def _split_oversized_groups(crowds: DataFrame, limit: int) -> DataFrame:
    """Split groups into subgroups by re-segmenting lines of the indexed ``size`` based on where the members differ."""
    lines = crowds.withColumnRenamed("payload", "line")
    is_indexed = F.length("line") == col("size")
    entropies = variety(lines, F.slice(split("line", ""), 1, col("size")))
    quantiles = [i / (limit + 1) for i in range(1, limit + 1)]
    weight = 1 + floor(1000 * col("variety"))
    inner_boundaries = transform(
        percentile("at", quantiles, weight), lambda pos: pos.cast("int") + 1
    )
    group_boundaries = entropies.groupBy("group").agg(
        concat(lit([0]), inner_boundaries, array(F.max("at") + 1)).alias("cuts")
    )

    boundaries = [f"cuts[{i}]" for i in range(limit + 2)]
    keys = [
        when(
            F.length("line") == col("size") + length_diff,
            _segment_key("crowd", boundaries, segment, shift),
        )
        for length_diff, segment, shift in _generate_probes(limit)
    ]
    keyed = lines.join(stored(group_boundaries, "cuts"), "group").withColumnRenamed(
        "group", "crowd"
    )
    keyed = keyed.withColumn("keys", array_compact(array(*keys)))
    segments = when(is_indexed, F.slice("keys", 1, limit + 1)).alias("segments")
    return _group_by_segment(
        stored(keyed.select("crowd", "node", "size", "keys", segments), "lines"),
        "crowd",
    )


def _fetch_line_texts(
    lines: DataFrame, docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Fetch the text of each given line from the document where it first occurs."""
    lines_by_doc = lines.groupBy("doc").agg(
        collect_list(struct("node", "position")).alias("wanted")
    )
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    joined = (
        texts.join(lines_by_doc, "doc")
        .dropDuplicates(["doc"])
        .select(split("text", "\n").alias("lines"), "wanted")
    )
    return joined.select("lines", inline("wanted")).select(
        "node", col("lines")[col("position")].alias("payload")
    )


def _make_edit_distance_matcher(limit: int) -> Matcher:
    def make_predicate(payloads: pa.Array) -> PairPredicate:
        blocks = list(iter_text_blocks(payloads))
        lines = [line for block in blocks for line in block]
        signatures = np.concatenate(list(map(_bigram_parity_signatures, blocks)))

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = np.bitwise_count(signatures[left] ^ signatures[right]) <= 4 * limit
            mask[mask] = [
                is_within_edit_distance(lines[a], lines[b], limit)
                for a, b in zip(left[mask], right[mask])
            ]
            return mask

        return is_similar

    return make_predicate


def _bigram_parity_signatures(lines: list[str]) -> np.ndarray:
    """Compute a 64-bit signature per line. Each character bigram flips one bit, so an edit changes at most four."""
    code_points, offsets = to_code_points(lines)
    bigram_hashes = (
        code_points[:-1] * np.uint64(GOLDEN) + code_points[1:]
    ) * np.uint64(GOLDEN)
    return np.bitwise_xor.reduceat(
        np.uint64(1) << (bigram_hashes >> 58), offsets[:-1] - 1
    )


def _rebuild_text(text_column: str, kept_column: str) -> Column:
    text = col(quoted(text_column))

    def rebuild(lines: Column) -> Column:
        all_positions = index_range(size(lines))
        blank_positions = F.filter(
            all_positions, lambda i: ~lines[i].rlike(NON_BLANK_PATTERN)
        )
        kept_positions = sort_array(
            concat(coalesce(kept_column, array()), blank_positions)
        )

        def build_result(positions: Column) -> Column:
            deduped_text = when(
                text.isNotNull(),
                concat_ws("\n", transform(positions, lambda i: lines[i])),
            )
            removed_positions = array_except(all_positions, positions)
            return record(
                **{text_column: deduped_text},
                n_lines=size(lines),
                removed_lines=removed_positions,
            )

        return let(kept_positions, build_result)

    return let(when(text != "", split(text, "\n")).otherwise(array()), rebuild)
