"""Write web pages to WARC archives with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    current_timestamp,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    to_json,
    transform,
    translate,
    when,
)

from tickloom.llm.corpus import empty_if_null
from tickloom.llm.warc_source import read_warc, write_warc
from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32, the format used by web archives."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda hex_group: lpad(conv(hex_group, 16, 32), 8, "0")),
        "",
    )
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of `page_id`, `url` and `html`, timestamped with `fetched_at` (default: now).

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the largest id becomes a response and the others become revisits of it.
    Duplicate rows are all written, with the same type and record id. A null id ranks lowest, and a null URL is
    stored as `about:invalid`. Other columns are ignored, and empty input gives a directory with no archives.
    """
    payload = empty_if_null("html").cast("binary")
    fetch_time = coalesce(
        lit(None) if fetched_at is None else fetched_at, current_timestamp()
    )
    # The JSON writer is the only formatter that takes its time zone as an option rather than from the session.
    date_json = to_json(
        array(fetch_time),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )
    hashed_pages = pages.select(
        "page_id",
        coalesce("url", lit(_PLACEHOLDER_URL)).alias("url"),
        btrim(date_json, lit('[]"')).alias("date"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    # Keep only duplicated payloads. If the result is small enough, Spark broadcasts it and no pages are shuffled.
    originals = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    records = hashed_pages.join(originals, "content", "left").select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, archive_dir)


def read_responses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the `page_id`, `url`, `record_id` and `payload` of each response record."""
    return _read_records(spark, archive_dir, "response", "record_id", "payload")


def read_revisits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the `page_id`, `url` and `refers_to` record id of each revisit, without decompressing payloads."""
    return _read_records(spark, archive_dir, "revisit", "refers_to")


def resolve_revisits(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return one row per record, with its `record_type` and, for a revisit, the original page id in `refers_to`.

    A revisit inherits its response's remaining columns: the payload, or any columns the caller replaced it with.
    These are null if the response is missing.
    """
    content_cols = [
        name
        for name in responses.columns
        if name not in ("page_id", "url", "record_id")
    ]
    originals = responses.dropDuplicates(["record_id"]).select(
        "record_id", col("page_id").alias("refers_to"), *content_cols
    )
    resolved = join_aggregate_skew_safe(
        revisits.withColumnRenamed("refers_to", "record_id"),
        originals,
        ["record_id"],
        "left",
    )
    return (
        responses.withColumn("record_type", lit("response"))
        .unionByName(
            resolved.withColumn("record_type", lit("revisit")), allowMissingColumns=True
        )
        .drop("record_id")
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` written by `archive_pages`. Null HTML is restored as an empty string."""
    records = resolve_revisits(
        read_responses(spark, archive_dir), read_revisits(spark, archive_dir)
    )
    return records.select("page_id", "url", col("payload").cast("string").alias("html"))


def _read_records(
    spark: SparkSession, archive_dir: str, record_type: str, *columns: str
) -> DataFrame:
    records = read_warc(
        spark, archive_dir, ["record_type", "target_uri", "headers", *columns]
    )
    return records.filter(col("record_type") == record_type).select(
        col("headers")["page-id"].try_cast("bigint").alias("page_id"),
        nullif("target_uri", lit(_PLACEHOLDER_URL)).alias("url"),
        *columns,
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and content hash, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(" ", col(page_id_col).cast("string"), "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
