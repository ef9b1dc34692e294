"""Content-addressed web archive: exact WARC headers in one table, each distinct payload once in another.

Records with equal payloads share one stored copy, found by its SHA-256. The
newest of them is the response record, the others are revisits that refer to
it. Reading joins headers and payloads back into full records after checking
every stored payload against its digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, read_table

BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED_AT = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Archive:
    """headers: (record_id, digest, header bytes); payloads: (digest, payload bytes)."""

    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC-Payload-Digest has it; 40 bits at a time fit a long."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def write_archive(pages: DataFrame, min_dedup_bytes: int = 0, captured_at: str = CAPTURED_AT) -> Archive:
    """Archive (page_id, url, html) rows, one record each.

    Of the records with equal payloads of at least ``min_dedup_bytes`` the one
    with the largest page_id is the response, the rest revisit it; smaller
    payloads are always responses. A null html is an empty payload, a null url
    an empty target. If rows repeat a page_id, one of them is the response.
    Control characters and spaces in a url are percent-encoded.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    records = checkpointed(captured.select(
        "page_id", "url", "digest", base32_sha1(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("size"), F.monotonically_increasing_id().alias("number")))
    newest = records.groupBy("digest").agg(F.max(F.struct("page_id", "number")).alias("newest"))
    name = lambda page, number: F.concat(
        F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), number.cast("string"), F.lit(">"))
    revisit = (F.col("size") >= min_dedup_bytes) & (F.col("number") != F.col("newest.number"))
    url = F.coalesce("url", F.lit(""))
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"), F.col("number"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", name(F.col("newest.page_id"), F.col("newest.number"))))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"))
    headers = records.join(newest, "digest").select(
        F.col("number").alias("record_id"), "digest", F.encode(header, "UTF-8").alias("header"))
    return Archive(checkpointed(headers), checkpointed(captured.select("digest", "payload").dropDuplicates(["digest"])))


def read_archive(archive: Archive) -> DataFrame:
    """Every record with its full payload, revisits included.

    Fails if a stored payload does not match its SHA-256 or the SHA-1 in a
    header that uses it. Columns: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, header, payload.
    """
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("long"))
    payloads = archive.payloads.select("digest", "payload", sound.alias("payload_bytes"),
                                       base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.decode("header", "UTF-8")
    field = lambda key, pattern="(.*?)": F.regexp_extract(text, f"\r\n{key}: {pattern}\r\n", 1)
    page = lambda key: F.nullif(
        field(key, "<urn:page:(-?[0-9]*):[0-9]+>"), F.lit("")).cast("long")
    stated = F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "")
    digest = F.when(stated == F.col("payload_digest"), stated).otherwise(
        F.raise_error(F.concat(F.lit("header and payload disagree: "), stated)).cast("string"))
    return archive.headers.join(payloads, "digest").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"), "payload_bytes",
        digest.alias("payload_digest"), "header", "payload")


def archive_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record."""
    records = read_archive(write_archive(read_table(spark, input_dir, "pages", "page_id", "url", "html")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
