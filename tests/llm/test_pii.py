"""Tests for PII handling: base spans against reference regexes, model-detected spans, and redaction."""

import random
import re

import pytest

from tallyhouse.llm.pii import find_pii, fit_pii, redact_pii
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


def is_address(value):
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_base_spans_match_reference_and_are_included_in_pii_spans(spark, model):
    # Synthetic addresses and numbers, concatenated at random.
    parts = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "\n",
        "😀",
        "1.2.3.4",
        "256",
        "00",
        "7",
    ]
    parts += [
        "4111111111111111",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "0000000000000001.2.3.4",
        "٣",
        "%",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "é n@o.pq" * 5_000,
        *EDGE_CASE_TEXTS[:-1],
    ]
    for text, (base_spans, pii_spans) in zip(
        texts,
        collect_by_doc_id(
            find_pii(documents(spark, texts), model), "base_spans", "pii_spans"
        ),
    ):
        assert list(map(tuple, base_spans)) == reference_spans(text or ""), text
        assert set(base_spans) <= set(pii_spans) and [
            span.start for span in pii_spans
        ] == sorted(span.start for span in pii_spans)


def test_model_detects_obfuscated_pii_and_ignores_lookalikes(spark, model):
    # All names and numbers are synthetic.
    cases = {
        "Ask jo.doe [at] example [dot] org today.": "Ask [EMAIL] today.",
        "😀 sam at example dot com﻿, a@b.cd﻿": "😀 [EMAIL]﻿, [EMAIL]﻿",
        "Seen from 192[.]0[.]2[.]17 and 2001:db8::7f:1.": "Seen from [IP] and [IP].",
        "Ring (555) 010-9999 or phone 5550109999.": "Ring [PHONE] or phone [PHONE].",
        "Both 4111111111111111 5500005555555559 work.": "Both [CARD] [CARD] work.",
        "+1 10.20.30.40 999": "[PHONE]",
    }
    non_pii_texts = [
        "Your order 5550109999 left on 01.02.2024 at 12:30:45.",
        "Look at www.example.org now.",
    ]
    non_pii_texts += ["a" * 200_000, None]
    redacted_df = redact_pii(
        find_pii(documents(spark, [*cases, *non_pii_texts]), model)
    )
    assert collect_by_doc_id(redacted_df, "text") == [*cases.values(), *non_pii_texts]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 7_500).offset(6_000)
    rows = find_pii(held_out_df, model).collect()
    expected_spans = {
        (i, *span) for i, row in enumerate(rows) for span in row.spans or []
    }
    predicted_spans = {
        (i, *span) for i, row in enumerate(rows) for span in row.pii_spans
    }
    model_spans = predicted_spans - {
        (i, *span) for i, row in enumerate(rows) for span in row.base_spans
    }
    assert (
        len(expected_spans & predicted_spans) / len(expected_spans) > 0.95
        and len(expected_spans & model_spans) / len(model_spans) > 0.95
    )
