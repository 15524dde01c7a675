"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring_index,
    translate,
    try_element_at,
    unhex,
    when,
)

from tallyhouse.llm.arrays import let
from tallyhouse.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    with_lookup_columns,
)
from tallyhouse.llm.warc_source import read_warc, write_warc

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

# The base-32 alphabets used by ``conv`` and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with an identical payload of at least
    ``min_revisit_bytes``, the one with the lowest ID is a ``response`` and the rest are ``revisit`` records referring
    to it. All other pages, including those with a null ID, are responses. Duplicate rows produce duplicate records, a
    null URL omits that header, and empty input produces an empty directory.
    """
    payload = text_or_empty("html").cast("binary")
    key = document_key("page_id", "html")
    eligible = pages.filter(
        col("page_id").isNotNull() & (length(payload) >= min_revisit_bytes)
    )
    digests = stored(
        eligible.select(key.alias("doc"), unhex(sha2(payload, 256)).alias("digest")),
        "digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("doc.id").alias("original"), F.max("doc.id").alias("last")
    )
    # Both sides are materialized tables of hashes, so Spark can split a skewed digest (such as a payload shared by a
    # third of the pages) across tasks.
    revisits = digests.join(
        stored(originals.filter("original < last"), "originals"), "digest"
    )
    revisits = (
        revisits.filter("doc.id != original")
        .select("doc", "original")
        .dropDuplicates(["doc"])
    )
    enriched_pages = with_lookup_columns(
        pages.select("page_id", "url", "html"), key, revisits, ["original"]
    )

    is_revisit = col("original").isNotNull()
    digest = col("digest")
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    extra_headers = {
        PAGE_FIELD: col("page_id").cast("string"),
        ORIGINAL_FIELD: col("original").cast("string"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
    }
    records = enriched_pages.withColumn("digest", base32_sha1(payload)).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id"), digest).alias("record_id"),
        lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id(col("original"), digest)).alias("refers_to"),
        concat(lit("sha1:"), digest).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        format_string(http_template, length(payload)).alias("http_headers"),
        when(~is_revisit, payload).alias("payload"),
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``archive_pages``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload``, ``payload_bytes``, ``payload_digest`` and, for revisits,
    the original page's ID in ``refers_to``. Length and digest are computed from the payload for responses, and taken
    from the headers for revisits, which have no payload.
    """

    def get_long_header(name: str) -> Column:
        return try_element_at("headers", lit(name.lower())).cast("long")

    is_response = col("record_type") == "response"
    declared_bytes = regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index("payload_digest", ":", -1)
    return read_warc(
        spark, path, where=col("record_type").isin("response", "revisit")
    ).select(
        get_long_header(PAGE_FIELD).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, base32_sha1(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        get_long_header(ORIGINAL_FIELD).alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest as 32 uppercase base32 characters, eight for every ten hex digits."""

    def hex_to_base32(digits: Column) -> Column:
        return concat(
            *[
                lpad(conv(digits.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            ]
        )

    return translate(let(sha1(payload), hex_to_base32), CONV_DIGITS, BASE32_DIGITS)


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response and task retries write the same IDs."""
    name_hash = md5(concat_ws(":", page_id.cast("string"), digest))
    return regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
