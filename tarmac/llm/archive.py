"""A content-addressed archive of web records in WARC form.

The archive keeps every payload once, under its SHA-256 digest, and the exact
header text of every record in a table of its own. Reading joins the two and
gives back each original record, after checking each payload against its
digest. The first record of a payload is a ``response``; later ones are
``revisit`` records that refer to it and carry no payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import corpus_table
from tarmac.session import fresh_path

LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """Base32 text of a payload's SHA-1 digest: four letters for every five hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def record_id(page: Column) -> Column:
    """The WARC record id of a page: a name-like UUID made from its page id."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat(F.lit("page "), page.cast("string"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def page_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One WARC record per page: page_id, headers, payload, payload_key and what the headers say.

    Of the records with equal payloads of at least ``min_revisit_bytes`` bytes,
    that with the smallest id is a response and the others revisit it. A null
    page counts as an empty payload and a null address as an empty one.
    Repeated rows of the smallest id are all responses; their payload is still
    stored once. A row without an id is a response only where no equal payload
    has one.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_key", F.sha2("payload", 256))
    first = rows.groupBy("payload_key").agg(F.min("page_id").alias("first_page"))
    rows = rows.join(first, "payload_key")
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("first_page").eqNullSafe(F.col("page_id"))
    rows = (
        rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload_digest", base32_sha1(F.col("payload")))
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("first_page")))
    )
    fields = [
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", record_id(F.coalesce(F.col("page_id").cast("string"), F.col("url")))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return rows.withColumn("headers", F.concat_ws(LINE, F.lit("WARC/1.1"), *lines))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records (page_id, headers, payload, payload_key, record_type) as a new archive folder.

    Record rows and payload rows are separate Parquet tables. Revisits add no
    payload, so neither table has a group that grows with the copies of a page.
    """
    records.select("page_id", "headers", "payload_key").write.parquet(f"{path}/records")
    kept = records.filter("record_type = 'response'").select("payload_key", "payload").dropDuplicates(["payload_key"])
    kept.write.parquet(f"{path}/payloads")


def header(name: str) -> Column:
    """The value of a header field of a record, or null."""
    return F.nullif(F.regexp_extract("headers", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, headers, payload) for every record of an archive.

    Revisits get the payload that they refer to. A missing payload, or one
    that doesn't match its digest, is an error.
    """
    records = spark.read.schema("page_id long, headers string, payload_key string").parquet(f"{path}/records")
    payloads = spark.read.schema("payload_key string, payload binary").parquet(f"{path}/payloads")
    whole = F.sha2("payload", 256).eqNullSafe(F.col("payload_key"))
    joined = records.join(payloads, "payload_key", "left")
    checked = F.when(whole, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged or missing payload "), "payload_key")).cast("binary"))
    return joined.select("page_id", "headers", checked.alias("payload"))


def export_warc(archive: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write archived records as standard .warc text files into a new folder.

    A record is its headers, a blank line, its payload (none for a revisit)
    and two line ends, which the text writer adds as its line separator.
    """
    body = F.when(header("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    lines = archive.select(F.concat(F.col("headers"), F.lit(LINE * 2), body).alias("value"))
    lines.write.option("lineSep", LINE * 2).option("compression", compression).text(path)


def run_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record as stored."""
    path = fresh_path(spark, "llm", "web_archive")
    write_archive(page_records(corpus_table(spark, data_dir, "pages"), captured_at="2026-09-01T00:00:00Z"), path)
    records = read_archive(spark, path)
    ids = records.select("page_id", record_id(F.col("page_id")).alias("target")).filter(header("WARC-Type") == "response")
    # Responses refer to nothing; a name of their own spreads them over the join's partitions.
    target = F.coalesce(header("WARC-Refers-To"), F.concat(F.lit("none of "), header("WARC-Record-ID")))
    described = records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        target.alias("target"),
    )
    return described.join(ids.withColumnRenamed("page_id", "refers_to"), "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
