"""A content-addressed WARC archive of web pages.

Many pages of a crawl carry the same payload. The archive keeps every distinct
payload once, under its SHA-256 digest, and the exact header bytes of every
record apart. A join of the two gives back each original record, byte for
byte; digests are computed again on the way out, so a damaged payload shows.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import table
from auctionlake.session import new_folder

CRLF = "\r\n"


def base32_sha1(payloads: DataFrame, payload: str, name: str) -> DataFrame:
    """Adds the bare upper-case base32 SHA-1 of a binary column, the usual form in WARC headers.

    Only the 40 hexadecimal digits of each row go to Python.
    """

    @F.pandas_udf("string")
    def base32(digits):
        return digits.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())

    return payloads.withColumn(name, base32(F.sha1(payload)))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headers(date: str) -> Column:
    """The exact header bytes of a record, with the blank line that ends them."""
    revisit = F.col("refers_to").isNotNull()
    plain_url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    fields = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", plain_url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF + CRLF)).cast("binary")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  smallest_shared: int = 0) -> None:
    """Writes a page table (page_id, url, html) as an archive: `payloads` and `records` below folder.

    Of the pages with equal payloads of at least smallest_shared bytes, the one
    with the smallest page_id is the response and the others revisit it;
    smaller payloads are always responses. A null html is an empty payload; a
    null url leaves its header out. Page ids should be unique and not null: a
    row without an id is archived as a response without a record id. An empty
    table gives an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"),
                         F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256))

    (pages.select(digest.alias("digest"), "payload", "page_id")
     .groupBy("digest").agg(F.min_by("payload", "page_id").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    slim = base32_sha1(pages.select("page_id", "url", digest.alias("digest"), "payload",
                                    F.length("payload").cast("bigint").alias("n_bytes")),
                       "payload", "sha1").drop("payload")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    later = (F.col("n_bytes") >= smallest_shared) & (F.col("page_id") != F.col("first_id"))
    records = slim.join(first, "digest").withColumn("refers_to", F.when(later, F.col("first_id")))
    records.select("page_id", "digest", _headers(date).alias("header")).write.parquet(f"{folder}/records")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload, intact) of every archived payload; intact: it still has the digest it is stored under."""
    return spark.read.parquet(f"{folder}/payloads").withColumn(
        "intact", F.unhex(F.sha2("payload", 256)) == F.col("digest"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, header, payload, intact) of every archived record; payload is the full page also for revisits."""
    return spark.read.parquet(f"{folder}/records").join(read_payloads(spark, folder), "digest").drop("digest")


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a .warc file: header, its own payload if it has one, two line ends."""
    body = F.when(header.cast("string").contains(f"{CRLF}WARC-Type: revisit{CRLF}"),
                  F.lit("").cast("binary")).otherwise(payload)
    return F.concat(header, body, F.lit(CRLF + CRLF).cast("binary"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header field; null where the record lacks it."""
    found = F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages of the data folder and describes each record as read back.

    A payload is read and digested once, however many records share it.
    """
    folder = new_folder(spark, "page-archive")
    write_archive(table(spark, data_dir, "pages"), folder)
    payloads = base32_sha1(read_payloads(spark, folder), "payload", "payload_digest").select(
        "digest", F.length("payload").cast("bigint").alias("payload_bytes"), "payload_digest", "intact")
    header = F.col("header")
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", header_field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field(header, "WARC-Refers-To"), r"(-?\d+)>$", 1).cast("bigint").alias("refers_to"),
        "intact")
