"""A content-addressed web archive: payload bytes once, record headers apart.

An archive is a folder with two Parquet tables.  ``payloads`` has every distinct
payload under its SHA-256 digest.  ``records`` has the exact header bytes of every
WARC record and the digest of its payload.  A join of the two gives back the
original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.session import work_dir
from tallyhook.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of ``payload`` in base 32, as WARC headers give it."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(3)),
                        lambda i: F.conv(F.substring(F.sha1(payload), i * 10 + 1, F.lit(10)), 16, 10).cast("long"))
    shifts = F.array(*map(F.lit, range(35, -1, -5)))
    chars = F.flatten(F.transform(parts, lambda p: F.transform(shifts, lambda s: F.substring(
        F.lit(BASE32), F.call_function("shiftright", p, s).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1)))))
    return F.array_join(chars, "")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into a new ``folder``.

    The payload is the html in UTF-8, empty for null.  Of the records with equal
    payloads of at least ``least_bytes`` bytes, those of the smallest page_id are
    responses and the others revisit it; all smaller ones are responses.  A row
    without page_id is a response.  Line ends in a url become spaces; a null url
    has no header line.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    described = pages.select("page_id", "url", "digest", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    first = described.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = F.coalesce((F.col("size") >= least_bytes) & (F.col("page_id") != F.col("first")), F.lit(False))
    http = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.translate("url", END, "  ")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", name("first")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        line("Content-Length", (F.when(again, 0).otherwise(F.col("size")) + len(http)).cast("string")), F.lit(END + http))
    described.join(first, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of an archive back, every payload checked against its digest.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base 32), record_type,
    refers_to (a page_id, for revisits), payload and record (the original bytes:
    headers, and for a response the payload, then two line ends).
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("int"))
    payloads = payloads.select("digest", "payload", checked.cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/records").select(
        "page_id", "digest", "header", F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.expr(r"try_cast(regexp_extract(header, '\\r\\nWARC-Refers-To: <urn:page:(-?\\d+)>', 1) as bigint)").alias("refers_to"))
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.lit((END * 2).encode())).alias("record"))


def archive_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the stored pages in the shared work folder and list the records read back."""
    folder = work_dir(spark, "web-archive")
    write_archive(read_table(spark, base_dir, "pages"), folder)
    return read_archive(spark, folder).drop("payload", "record")
