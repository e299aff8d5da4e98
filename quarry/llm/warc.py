"""Web archives (WARC files) that hold each payload once.

To write them, only headers are shuffled, by the digest of their payload. The
record with the smallest id of each payload is a response; the others become
revisits, which refer to it and have no payload. Reading joins revisits to
their responses again, which gives back what was left out.

Spark's own text writer writes the files, so a lost task leaves no half-written
archive, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BufferedReader, BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import is_marked, join_groups
from quarry.session import run_folder

LEAST = 100  # bytes of a payload worth a revisit
PER_FILE = 50_000  # records of a file at most, so that a task can hold it, compressed, when reading
BATCH = 8_000_000  # bytes of payload that are handed over at once
END = "\r\n\r\n"
NAME = "urn:record:"
RECORD = "id bigint, type string, uri string, date string, digest string, refers_to bigint, payload binary"


def payload_digest(payload: Column | str) -> Column:
    """SHA-256 of a payload (text in UTF-8, or bytes) in lower-case hexadecimal; null counts as empty."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.sha2(F.coalesce(payload.cast("binary"), F.lit(b"")), 256)


def _record(kind: str, length: Column, payload: Column, refers_to: Column | None = None) -> Column:
    """A record without the empty lines at its end, for rows ``id``, ``uri``, ``digest``."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length.cast("string"), F.lit(END))
    uri = F.regexp_replace(F.regexp_replace("uri", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"),
        F.concat(F.lit(f"WARC-Record-ID: <{NAME}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri),  # left out if null
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
    ]
    if refers_to is not None:
        lines += [
            F.concat(F.lit(f"WARC-Refers-To: <{NAME}"), refers_to.cast("string"), F.lit(">")),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    lines.append(F.concat(F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), http, payload).alias("value")


def write_archives(pages: DataFrame, folder: str, least: int = LEAST, per_file: int = PER_FILE) -> None:
    """Write a record for each row of ``pages`` (``id`` bigint, ``uri``, ``payload`` text) to a new ``folder``.

    Of the rows with an equal payload of ``least`` bytes or more, those with the
    smallest id are responses and the others revisits. Smaller payloads, null
    and empty ones included, are always responses. Null ids come last; a line
    break in a URI is percent-encoded. The files are gzip-compressed as a
    whole; unpacked, they are plain WARC files.
    """
    spark, at = pages.sparkSession, run_folder(pages.sparkSession, "archive_headers")
    payload = F.coalesce("payload", F.lit(""))
    pages = pages.select("id", "uri", payload.alias("payload"), F.octet_length(payload).alias("length"), payload_digest("payload").alias("digest"))
    headers = pages.select("id", "uri", "length", "digest").where(F.col("length") >= least)
    headers.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").write.parquet(f"{at}/repeated")
    repeated = spark.read.parquet(f"{at}/repeated")
    copies = headers.where(is_marked(F.xxhash64("digest"), repeated.select(F.xxhash64("digest").alias("key"))))
    join_groups(copies, repeated, "digest").where("copies > 1 AND NOT id <=> first").write.parquet(f"{at}/revisits")
    revisits = spark.read.parquet(f"{at}/revisits")

    row = F.xxhash64("id", "digest")
    marked = pages.withColumn("_marked", is_marked(row, revisits.select(row.alias("key"))))
    names = revisits.select(F.col("id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    checked = marked.where("_marked").join(names, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_anti")
    responses = marked.where("NOT _marked").unionByName(checked).select(_record("response", F.col("length"), F.col("payload")))
    records = responses.union(revisits.select(_record("revisit", F.col("length"), F.lit(""), F.col("first"))))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


def records(file: BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an unpacked archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        if len(block := file.read(size)) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _number(name: str | None) -> int | None:
    found = (name or "").strip("<>").removeprefix(NAME)
    return int(found) if found.lstrip("-").isdigit() else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in (c.split() for c in RECORD.split(", "))])
    rows, held = [], 0
    for batch in batches:
        for content in batch["content"]:
            raw = BytesIO(content.as_buffer())
            packed = raw.getbuffer()[:2] == b"\x1f\x8b"
            for headers, block in records(BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 20)):
                kind, http = headers.get("warc-type"), headers.get("content-type", "").startswith("application/http")
                payload = None if kind == "revisit" else block.partition(END.encode())[2] if http else block
                digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
                rows.append((_number(headers.get("warc-record-id")), kind, headers.get("warc-target-uri"), headers.get("warc-date"), digest,
                             _number(headers.get("warc-refers-to")), payload))
                held += len(block) + 500
                if held > BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the archives of ``folder``, packed (as a whole or record by record) or not.

    ``id``, ``type``, ``uri``, ``date``, ``digest`` (as the header states it), ``refers_to`` and ``payload``,
    null for revisits. Ids that another program gave are null. A damaged file is an error.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``id``, ``type``, ``uri``, ``date``, ``refers_to``, ``payload_bytes``, ``payload_digest`` of all records.

    Length and digest are those of the payload itself; a revisit has those of the response that it
    refers to, or null if this is missing.
    """
    spark, at = records.sparkSession, run_folder(records.sparkSession, "archive_records")
    has = F.col("payload").isNotNull()
    records.select(
        "id", "type", "uri", "date", "refers_to", F.when(has, F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(has, payload_digest("payload")).alias("payload_digest"),
    ).write.parquet(f"{at}/headers")
    headers = spark.read.parquet(f"{at}/headers")
    revisits = headers.where("type = 'revisit'").withColumn("original", F.col("refers_to").cast("string"))
    asked = revisits.groupBy("original").agg(F.count("*").alias("copies"))
    responses = headers.where("type <> 'revisit'").groupBy(F.col("id").cast("string").alias("original"))
    responses = responses.agg(F.min(F.struct("payload_bytes", "payload_digest")).alias("of")).select("original", "of.*")
    asked.join(responses, "original").write.parquet(f"{at}/originals")
    found = join_groups(revisits.drop("payload_bytes", "payload_digest"), spark.read.parquet(f"{at}/originals"), "original")
    return headers.where("NOT type <=> 'revisit'").unionByName(found.drop("original", "copies"))
