"""Tests for line deduplication against an all-pairs comparison."""

import random

import pytest

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.line_dedup import (
    LineSimilarity,
    dedupe_lines,
    drop_repeated_lines,
    is_within_edit_distance,
)
from tallyhouse.llm.linking import BlockSize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    min_index_per_component,
    prose,
)
from tests.support import collect_sorted


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(6000):
        source = "".join(rng.choices("ab😀", k=rng.randint(0, 14)))
        target = apply_random_edits(rng, source, rng.randint(0, 6))
        max_edits = rng.randint(0, 5)
        assert is_within_edit_distance(source, target, max_edits) == (
            edit_distance(source, target) <= max_edits
        ), (source, target, max_edits)


@pytest.mark.parametrize(
    "edits, block",
    [(2, BlockSize()), (3, BlockSize(rows=3))],
    ids=["whole", "split groups"],
)
def test_keeps_first_line_of_each_duplicate_cluster(spark, edits, block):
    rng = random.Random(edits)
    base_lines = [prose(seed, 9)[: rng.randint(18, 30)] for seed in range(8)] + [
        "ab" * 12,
        "Of.",
        " ",
        "",
    ]
    lines_by_doc = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(5)
        ]
        for _ in range(50)
    ]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]

    def is_similar(left, right):
        is_fuzzy_candidate = (
            min(len(left), len(right)) >= 20 and abs(len(left) - len(right)) <= edits
        )
        return bool(left.strip()) and (
            left == right or is_fuzzy_candidate and edit_distance(left, right) <= edits
        )

    keep_mask = [
        i == min_index
        for i, min_index in enumerate(min_index_per_component(lines, is_similar))
    ]
    expected = [
        (
            "\n".join(lines[i] for i in line_indices if keep_mask[i]),
            [i % 5 for i in line_indices if not keep_mask[i]],
        )
        for line_indices in (
            range(start, start + 5) for start in range(0, len(lines), 5)
        )
    ]
    result_df = dedupe_lines(
        documents(spark, map("\n".join, lines_by_doc)),
        LineSimilarity(max_edits=edits),
        block,
    )
    assert collect_by_doc_id(result_df, "text", "removed_lines") == expected


def test_splits_oversized_groups_of_templated_lines_without_losing_matches(
    spark, group_sizes
):
    rng = random.Random(4)
    fields = ["".join(rng.choices("abcdefgh😀", k=12)) for _ in range(90)]
    lines = [f"This entry was posted under {field} by a reader" for field in fields]
    lines += [
        apply_random_edits(rng, rng.choice(lines), rng.randint(1, 3)) for _ in range(60)
    ]
    component_ids = min_index_per_component(
        lines, lambda left, right: is_within_edit_distance(left, right, 2)
    )
    result_df = dedupe_lines(documents(spark, lines), block=BlockSize(rows=10, crowd=3))
    assert collect_by_doc_id(result_df, "removed_lines") == [
        [] if i == min_index else [0] for i, min_index in enumerate(component_ids)
    ]
    assert group_sizes[0] > 90 and group_sizes[-1] < 10


def test_drops_emptied_documents_and_preserves_edge_cases(spark):
    line, long_line = prose(1), prose(2, 20_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, line), (20, line), (20, long_line)]
    rows += [(21, f"{line}!\n"), (22, f"new\nx{long_line}y"), (None, "x")]
    result_df = drop_repeated_lines(
        create_literal_table(spark, rows, "doc_id long, text string")
    )
    expected = [row for row in rows if row[0] not in (4, 21, 22)] + [(22, "new")]
    assert sorted(collect_sorted(result_df), key=repr) == sorted(expected, key=repr)
