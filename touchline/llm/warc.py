"""Content-addressed web archive.

An archive is a folder with two Parquet tables:

* ``payloads``: each distinct payload once, under its SHA-256 (``payload_key``);
* ``headers``: the exact WARC header block of every record, with its ``payload_key``.

Joining them gives back every record. Rules for odd rows:

* a null payload is an empty payload; a null uri is written as an empty field, and line
  breaks inside a uri are percent-encoded so that they cannot end the header line;
* among records with equal payloads the one with the largest id is the ``response``; the
  others are ``revisit`` records that refer to it. A null id counts as the smallest;
* repeated rows are repeated records: each keeps its own header, their payload is stored once;
* payloads shorter than ``min_revisit_bytes`` are always ``response`` records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC headers write it.

    The 160 bits are eight groups of 20: five hexadecimal digits, four base-32 digits.
    """
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _header_block(captured_at: str) -> Column:
    """Header lines of a record with columns record_id, uri, response_id, is_revisit,
    payload_key, payload_digest and payload_bytes."""
    uri = F.replace(F.replace(F.coalesce("uri", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "),
                       _record_uri(F.col("response_id")), F.lit(CRLF))
    lines = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(F.col("is_revisit"), "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), _record_uri(F.col("record_id")),
        F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), uri, F.lit(CRLF),
        F.when(F.col("is_revisit"), revisit).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit(f"{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.when(F.col("is_revisit"), 0).otherwise(F.col("payload_bytes")).cast("string"), F.lit(CRLF + CRLF))
    return F.encode(lines, "utf-8")


def write_archive(records: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``records`` (``record_id``, ``uri``, binary ``payload``) under ``path``.

    ``captured_at`` is the WARC-Date of the batch. Further columns are ignored.
    """
    keyed = records.select(
        "record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("payload_key", F.sha2("payload", 256))
    # Equal payloads collapse inside each map task, so a payload with very many copies
    # reaches its reducer at most once per task.
    (keyed.groupBy("payload_key").agg(F.first("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))

    facts = keyed.select("record_id", "uri", "payload_key", base32_sha1(F.col("payload")).alias("payload_digest"),
                         F.octet_length("payload").cast("long").alias("payload_bytes"))
    newest = facts.groupBy("payload_key").agg(F.max("record_id").alias("response_id"))
    (facts.join(newest, "payload_key")
     .withColumn("is_revisit", (F.col("payload_bytes") >= min_revisit_bytes)
                 & ~F.col("record_id").eqNullSafe(F.col("response_id")))
     .select(_header_block(captured_at).alias("header"), "payload_key")
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive, rebuilt from its header block and payload.

    Columns: ``record_id``, ``uri``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest``, ``header``, ``payload`` (the full one, also for revisits) and
    ``record`` (the record's bytes). A payload that no longer matches its key fails the
    job. Columns that a caller does not select are neither read nor shuffled.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    payloads = stored.select(
        "payload_key", "payload",
        F.when(F.sha2("payload", 256) == F.col("payload_key"), F.octet_length("payload").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("long"))
        .alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))

    text = F.decode("header", "utf-8")

    def field(name: str) -> Column:
        return F.regexp_extract(text, rf"\r\n{name}: ([^\r\n]*)", 1)

    def record_number(name: str) -> Column:
        return F.regexp_extract(field(name), r"^<urn:record:(-?\d+)>$", 1).try_cast("long")

    headers = spark.read.parquet(f"{path}/headers").select(
        "payload_key", "header", record_number("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("uri"), field("WARC-Type").alias("record_type"),
        record_number("WARC-Refers-To").alias("refers_to"))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "payload_key").select(
        "record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "header", "payload",
        F.concat("header", block, F.lit((CRLF + CRLF).encode())).alias("record"))
