"""Content-addressed WARC archive: payload bytes once, record headers apart, joined on reading.

The archive is a folder with two tables. ``payloads`` has each different payload once under its
SHA-256 digest. ``records`` has the exact WARC and HTTP headers of every page and the digest of
its payload. Repeated captures are revisit records that refer to the record with the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
NEW_LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column, 5 bytes to 8 digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Archive ``pages`` (page_id, url, html) in ``folder``, which must not exist.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    page_id is the response and the others revisit it; smaller payloads are always responses.
    Null html is an empty payload and a null url an empty address. Rows that repeat the largest
    page_id are responses too. A page without an id is a response only if no page with the same
    payload has one.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captured = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    (captured.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.any_value("payload").alias("payload"))
     .withColumn("payload_digest", base32_sha1(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
     .write.parquet(f"{folder}/payloads"))

    stored = spark.read.parquet(f"{folder}/payloads").select("digest", "response_id", "payload_digest", "payload_bytes")
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=utf-8{NEW_LINE}Content-Length: "),
                    F.col("payload_bytes"), F.lit(NEW_LINE * 2))
    length = F.octet_length("http") + F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("payload_bytes"))
    header = F.concat_ws(
        NEW_LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(F.col("revisit"), F.concat_ws(NEW_LINE, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"),
                                             F.concat(F.lit("WARC-Refers-To: "), _record_id("response_id")))),
        F.lit("Content-Type: application/http;msgtype=response"), F.concat(F.lit("Content-Length: "), length), F.lit(NEW_LINE))
    (captured.select("page_id", "url", "digest").join(stored, "digest").withColumn("revisit", revisit).withColumn("http", http)
     .select(F.encode(F.concat(header, F.col("http")), "UTF-8").alias("header"), "digest").write.parquet(f"{folder}/records"))


def _record_id(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("unknown")), F.lit(">"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of all record headers in an archive, and the digest that names the payload."""
    header = F.decode("header", "UTF-8")

    def field(pattern: str, kind: str = "string") -> Column:
        value = F.regexp_extract(header, rf"\r\n{pattern}", 1)
        return F.when(value != "", value).cast(kind)

    return spark.read.parquet(f"{folder}/records").select(
        "digest", "header", field("WARC-Type: ([a-z]+)").alias("record_type"), field(r"WARC-Record-ID: <urn:page:(-?\d+)>", "long").alias("page_id"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>", "long").alias("refers_to"),
        field("WARC-Payload-Digest: sha1:([A-Z2-7]+)").alias("payload_digest"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived page with its exact header and full payload; revisits get the payload they refer to."""
    return read_headers(spark, folder).join(spark.read.parquet(f"{folder}/payloads").select("digest", "payload"), "digest")


def write_warc_files(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive as gzipped WARC files in ``target``, for tools that read this format."""
    body = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records = read_records(spark, folder).select(F.concat(F.decode("header", "UTF-8"), body).alias("value"))
    records.write.option("lineSep", NEW_LINE * 2).option("compression", "gzip").text(target)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive back: a row per record, with length and digest taken anew from the stored payload.

    A payload that doesn't match its digests ends the job with an error.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("found"),
        (F.unhex(F.sha2("payload", 256)) == F.col("digest")).alias("intact"))
    broken = F.raise_error(F.concat(F.lit("payload doesn't match its digest: page "), F.col("page_id").cast("string"))).cast("string")
    digest = F.when(F.col("intact") & (F.col("found") == F.col("payload_digest")), F.col("payload_digest")).otherwise(broken)
    return read_headers(spark, folder).join(stored, "digest").select("page_id", "payload_bytes", digest.alias("payload_digest"),
                                                                       "record_type", "refers_to")
