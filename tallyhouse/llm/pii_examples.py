"""Synthetic annotated sentences for training the PII model when no real annotations are available.

Each sentence has a prefix followed by a generated PII value or hard negative. In the templates, ``#`` stands for a
digit, ``%`` for a hexadecimal digit, ``~`` for a number up to 255, ``*`` for a word, and ``!`` for a Luhn check digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    pmod,
    replace,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import let, record
from tallyhouse.llm.pii_candidates import luhn_sum

# Maps each PII kind to its (prefixes, formats).
PII_TEMPLATES = {
    "email": (
        ("", "mail ", "contact: ", "write to ", "correo "),
        (
            "* at * dot com",
            "*.* [at] * [dot] org",
            "*##(at)*.de",
            "*[at]*[.]*",
            "* @ *.net",
            "*@* dot edu",
            "*@*.com",
        ),
    ),
    "ip": (
        ("", "IP ", "login from ", "host: ", "client "),
        (
            "~[.]~[.]~[.]~",
            "~.~.~[.]~",
            "~ dot ~ dot ~ dot ~",
            "~.~.~.~",
            "2%%%:%%%::%%:%",
            "2%%%:%%%%:%:%%:%%%%:%%%:%:%%",
        ),
    ),
    "card": (
        ("", "", "card ", "Visa: ", "Kreditkarte "),
        (
            "4###########!",
            "5##############!",
            "###############!",
            "4###.####.####.###!",
            "5### #### #### ###!",
            "37##-######-####!",
        ),
    ),
    "phone": (
        ("", "call ", "Tel. ", "phone: ", "mobile "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "0# ## ## ## ##",
            "(0##) #### ####",
        ),
    ),
}

# Ambiguous formats that count as PII only after a context keyword.
CONTEXTUAL_PII_TEMPLATES = {
    "email": (("mail ", "contact: ", "write to "), ("*.* at *.com", "*## at *.org")),
    "card": (
        ("card ", "Visa: ", "credit card no. "),
        ("4### #### #### ####", "5###############"),
    ),
    "phone": (
        ("call ", "Tel. ", "phone: ", "fax "),
        ("##########", "0### #######", "### ### ####", "0##/#######"),
    ),
}

# Hard negatives: numbers and phrases that only resemble PII.
NON_PII_TEMPLATES = (
    (
        ("", "order ", "tracking ", "ISBN ", "id=", "total $"),
        ("16########", "##########", "978##########", "1###############"),
    ),
    (
        ("", "serial ", "invoice "),
        ("################", "####-####-####-####", "0### #######", "#############"),
    ),
    (
        ("part ", "ref. ", "serial ", "order "),
        ("###-###-####", "4##############!", "0# ## ## ##"),
    ),
    (
        ("", "on ", "since "),
        ("0#.0#.20##", "0#/1#/19##", "0#-0#-20##", "0.####", "00.##", "(19##) ###-###"),
    ),
    (("", "at ", "time ", "MAC "), ("1#:3#:2#", "0#:1#:4#", "%%:%%:%%:%%:%%:%%")),
    (("version ", "release ", "section ", "build "), ("#.#.#.#", "#.##.#.~")),
    (("", "see "), ("#.#.#.#.#.#", "~.9##.~.4##", "7##.~.~.~", "#.#.#.3##")),
    (
        ("", "is ", "now "),
        (
            "* at *.com",
            "* at www.*.org",
            "* at *.*",
            "* at *.net/*",
            "* at #.##",
            "* at *.*.*",
            "* at *.##",
        ),
    ),
)

SUFFIX_TEMPLATES = ("", ".", ", * *.", " * *", "\n*")

# One value in five is followed by a card number, which the base patterns would merge with it into a single match.
NEIGHBOR_TEMPLATES = ("", "", "", "", " ###############!")


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 6_000
) -> DataFrame:
    """Generate deterministic examples with ``text`` and its annotated ``spans``."""
    template_groups = [
        *PII_TEMPLATES.items(),
        *PII_TEMPLATES.items(),
        *CONTEXTUAL_PII_TEMPLATES.items(),
        *[("", group) for group in NON_PII_TEMPLATES],
    ]
    encoded_groups = [
        "\t".join([kind, "|".join(prefixes), "|".join(formats)])
        for kind, (prefixes, formats) in template_groups
    ]
    group = split(_choose_by_hash(lit(encoded_groups), "group"), "\t")
    templates = array(
        concat(lit("* * "), _choose_by_hash(split(group[1], r"\|"), "lead")),
        _choose_by_hash(split(group[2], r"\|"), "format"),
        _choose_by_hash(lit(list(NEIGHBOR_TEMPLATES)), "neighbor"),
        _choose_by_hash(lit(list(SUFFIX_TEMPLATES)), "ending"),
    )
    examples = spark.range(num_rows).select(
        group[0].alias("kind"), transform(templates, _fill_template).alias("parts")
    )
    start, end, neighbor_end = (
        length(concat_ws("", F.slice("parts", 1, count))) for count in (1, 2, 3)
    )
    neighbor_span = record(kind=lit("card"), start=end + 1, end=neighbor_end)
    spans = array(record(kind=col("kind"), start=start, end=end), neighbor_span)
    pii_spans = F.filter(
        spans, lambda span: (span["kind"] != "") & (span["start"] < span["end"])
    )
    return examples.select(
        concat_ws("", "parts").alias("text"), pii_spans.alias("spans")
    )


def _choose_by_hash(choices: Column, salt: str) -> Column:
    return choices[pmod(xxhash64("id", lit(salt)), size(choices)).cast("int")]


def _fill_template(template: Column, part: Column) -> Column:
    def fill_placeholder(char: Column, i: Column) -> Column:
        hash_value = pmod(xxhash64("id", part, i), lit(10**12))
        word = left(
            translate(hash_value.cast("string"), "0123456789", "aeinorstlm"),
            (hash_value % 6 + 3).cast("int"),
        )
        return (
            when(char == "#", (hash_value % 10).cast("string"))
            .when(char == "%", lower(F.hex(hash_value % 16)))
            .when(char == "~", (hash_value % 256).cast("string"))
            .when(char == "*", word)
            .otherwise(char)
        )

    def fill_check_digit(value: Column) -> Column:
        return replace(
            value,
            lit("!"),
            pmod(-luhn_sum(concat(value, lit("0"))), lit(10)).cast("string"),
        )

    return let(
        concat_ws("", transform(split(template, ""), fill_placeholder)),
        fill_check_digit,
    )
