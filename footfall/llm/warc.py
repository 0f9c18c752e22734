"""Write web pages as WARC archives, and read archives of any size in parallel.

Gzip is not splittable, but an archive has one gzip member per record, so the reader splits files
into byte ranges. Each task scans its range for the gzip magic bytes, validates each candidate by
decoding its header, and reads the records that start inside the range, even if they end past it.
"""

from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.batches import slice_batches, encode_utf8
from footfall.llm.rows import row_key, apply_drop_decisions
from footfall.llm.task_files import (
    create,
    resolve_new_output_dir,
    open_file,
    task_file_name,
)
from footfall.llm.warc_records import WarcReader, WarcRecord, compress_record, digest
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize
from footfall.sources.tables import write_parquet

_EXTENSION = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, "
    "page_id long, refers_to_id string, fields map<string, string>, "
    "payload binary, payload_bytes long, payload_digest string"
)
_MIN_TASK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1 << 10


def _record_id(key: Column, copy_index: Column) -> Column:
    """Build a deterministic version 8 UUID from a page's key and its index among duplicate rows."""
    hashed = F.sha2(
        F.to_json(F.struct(key.alias("key"), copy_index.alias("copy"))), 256
    )
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(hashed, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record to write, finding duplicate payloads from their hashes alone."""
    pages = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("text")
    )
    key = row_key("page_id", "url", "text")
    size = F.length("text").alias("size")
    hashes = F.sha2("text", 256).alias("content"), F.unhex(F.sha1("text")).alias("sha1")
    page_hashes = materialize(
        pages.where(size >= min_revisit_bytes).select(key, "url", size, *hashes)
    )
    payload_groups = page_hashes.groupBy("content").agg(
        F.min(F.struct("key", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = materialize(
        skew_join(
            page_hashes,
            Checkpoint(payload_groups.where("pages > 1").drop("pages")),
            "content",
        )
        .groupBy("key", "url", "size", "sha1", "original")
        .count()
        .withColumn("stays", F.expr("key = original.key"))
        .where("NOT stays OR count > 1")
    )
    revisits = duplicates.withColumn(
        "copy", F.expr("explode(sequence(int(stays), count - 1))")
    ).select(
        F.col("key.id").alias("page_id"),
        "url",
        F.lit(b"").alias("text"),
        "size",
        _record_id(F.col("key"), F.col("copy")).alias("record_id"),
        "sha1",
        _record_id(F.col("original.key"), F.lit(0)).alias("original_id"),
        F.col("original.url").alias("original_url"),
    )
    responses = apply_drop_decisions(pages, key, duplicates).select(
        "*", size, _record_id(key, F.lit(0)).alias("record_id")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _compress_page(page: dict, warc_date: str, level: int) -> bytes:
    block = _HTTP_HEADER.format(page["size"]).encode() + page["text"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest(page['text'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return compress_record(fields, block, level)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``; return ``file, n_records, n_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record, and the rest become revisit records that refer to it. ``path``
    must not exist. Each task rolls over to a new file after about ``file_bytes``. The file list is
    written last, as ``manifest``.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and null ids
    sort last. Duplicate rows each get a record. The id is stored in the ``WARC-Page-ID`` field.
    """
    output_dir = resolve_new_output_dir(pages.sparkSession, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch, _ in slice_batches(batches)
        )
        for file_index, first_row in enumerate(rows):
            entry = {
                "file": task_file_name(file_index, _EXTENSION),
                "n_records": 0,
                "n_bytes": 0,
            }
            with create(output_dir, entry["file"]) as stream:
                for page in chain([first_row], rows):
                    entry["n_bytes"] += stream.write(
                        _compress_page(page, warc_date, level)
                    )
                    entry["n_records"] += 1
                    if entry["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    records = _plan_records(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    return write_parquet(manifest, f"{output_dir}/manifest")


def _plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Return ``path, start, end`` byte ranges, partitioned to about ``split_bytes`` per task."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_EXTENSION}", recursiveFileLookup=True
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = Checkpoint(
        reader.load(path)
        .where("length > 0")
        .select("path", "length", starts.alias("start"))
        .select(
            "path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        ),
        total=F.sum(F.col("end") - F.col("start")),
    )
    num_full_tasks = (splits.metrics["total"] or 0) // max(split_bytes, _MIN_TASK_BYTES)
    num_tasks = min(
        num_full_tasks + spark.sparkContext.defaultParallelism, splits.count
    )
    return splits.rows.repartitionByRange(max(num_tasks, 1), "path", "start")


def _record_to_row(file_path: str, record: WarcRecord, with_payloads: bool) -> dict:
    fields, payload = record.fields, record.payload
    page_id = fields.get("warc-page-id", "")
    return {
        "file": file_path,
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_id": fields.get("warc-refers-to"),
        "fields": fields,
        "payload": payload if with_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 << 20,
    with_payloads: bool = True,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``.warc.gz`` files at or below ``path``, returning one row per record.

    ``file, offset, length`` locate the record. ``record_type, record_id, url, page_id`` and
    ``refers_to_id`` come from its header; ``fields`` holds the full header. ``payload_bytes`` and
    ``payload_digest`` are computed from the ``payload`` as read, which is empty for a revisit.
    A corrupt file fails the job unless ``skip_damaged`` is set.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_split(file_path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with open_file(file_path) as file:
            for record in WarcReader(file).records(start, end, skip_damaged):
                rows.append(_record_to_row(file_path, record, with_payloads))
                buffered_bytes += len(record.block) + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_split(split["path"], split["start"], split["end"])

    return _plan_splits(spark, path, split_bytes).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the response it refers to.

    The response's page id is added as ``refers_to``. All these columns are null if the response
    is missing from ``records``.
    """
    materialized = materialize(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type") == "revisit"
    revisits = materialized.where(is_revisit).drop(*payload_columns)
    referenced_ids = revisits.select("refers_to_id").distinct()
    responses = (
        materialized.where(~is_revisit)
        .selectExpr(
            "record_id AS refers_to_id", "page_id AS refers_to", *payload_columns
        )
        .join(referenced_ids, "refers_to_id", "left_semi")
        .dropDuplicates(["refers_to_id"])
    )
    resolved = skew_join(revisits, Checkpoint(responses), "refers_to_id", "left")
    return materialized.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
