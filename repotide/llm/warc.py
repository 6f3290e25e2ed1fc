"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder. ``bundles/`` contains ``.warc.zst`` files, each made up of independent frames of complete
records and a seek table. ``index/`` is a Parquet table mapping each record to its bundle, frame and offset within the
frame, so reading one record decompresses one frame. Any Zstandard tool can decompress a bundle to a plain WARC file.

Tasks write bundles directly through PyArrow file systems, using unique file names for each attempt. Spark commits the
index rows of only one attempt per task and all reads use the index, so orphaned files from other attempts are ignored.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    md5,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from repotide.llm.arrays import Batches, rebatch_by_bytes
from repotide.llm.copies import replicate_rows
from repotide.llm.seekable import FrameReader, FrameWriter
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save_and_count
from repotide.sources.files import HadoopFileSystem

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)

# Record constants defined by the WARC 1.1 and HTTP standards.
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    frames_per_bundle: int = 1024,
    level: int = 3,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response``
    record and the rest become ``revisit`` records without a payload. Null ids sort last, and only one of a set of
    duplicate rows becomes the response.

    A null ``html`` is written as an empty payload and a missing ``url`` as ``about:blank``. Characters that are invalid
    in a header are percent-encoded. Frames are roughly ``frame_bytes`` in size, and records never span frames. Other
    columns are ignored, and empty input produces an archive with no bundles. ``captured_at`` is in UTC.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = (
        pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("digest", sha2("payload", 256))
        .withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    )
    digests, count = save_and_count(
        captures.select("capture", "page_id", "digest", length("payload").alias("size"))
    )
    originals = _find_original_captures(
        digests.where(col("size") >= min_revisit_bytes), count
    )
    [max_copies] = digests.groupBy("capture").count().agg(F.max("count")).first()
    # Shuffle payloads once, keyed by capture, so that a payload shared by many pages does not cause skew.
    deduplicated = captures.groupBy("capture").agg(
        *(
            F.first(name).alias(name)
            for name in ("page_id", "url", "digest", "payload")
        ),
        F.count("*").alias("copies"),
    )
    records = (
        replicate_rows(
            deduplicated.join(originals, "capture", "left"), "capture", max_copies or 0
        )
        .withColumn("record_id", _record_id(col("capture"), col("copy")))
        .withColumn(
            "original_id", nullif(_record_id(col("original"), lit(1)), col("record_id"))
        )
        .select("record_id", "original_id", "page_id", "url", "digest", "payload")
    )
    bundles_uri = _bundle_folder(pages.sparkSession, folder)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundles(batches: Batches) -> Batches:
        frames = rebatch_by_bytes(batches, "payload", frame_bytes)
        for first in frames:
            yield from _write_bundle(
                bundles_uri,
                chain([first], islice(frames, frames_per_bundle - 1)),
                date,
                level,
            )

    records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows from :func:`read_index`. Only the required frames are read, once each.

    The output columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``stated_digest``, and either
    the ``payload`` or, for a revisit, the ``original_id`` of the record that stores it. A corrupt bundle fails the job.
    """
    spark = entries.sparkSession
    # Set the partition count explicitly: Spark would underestimate the work from the small size of the index rows.
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        HadoopFileSystem(spark, folder).size_bytes(folder) >> 25,
    )
    by_frame = entries.select(*_INDEX_SCHEMA.names).repartition(
        num_tasks, "bundle", "frame"
    )
    sorted_df = by_frame.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_df.mapInArrow(
        partial(_read_frames, _bundle_folder(spark, folder)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Evaluate ``payload_exprs`` on each ``payload``, giving revisit records the values of their original record.

    Returns ``page_id``, one column per expression, ``record_type`` and ``refers_to`` (the original's ``page_id``). If
    the original is not in ``records``, the expression columns and ``refers_to`` are null.
    """
    values = struct(*(column.alias(name) for name, column in payload_exprs.items()))
    response_values = when(isnull("original_id"), values).alias("own")
    df, count = save_and_count(
        records.select(
            "record_id", "original_id", "page_id", "record_type", response_values
        )
    )
    responses = df.where("original_id IS NULL")
    revisits = df.where("original_id IS NOT NULL").drop("own")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "own"
    )
    resolved = skew_join(revisits, originals, ["original_id"], "left", at_most=count)
    combined = resolved.unionByName(responses, allowMissingColumns=True)
    return combined.select("page_id", "own.*", "record_type", "refers_to")


def _find_original_captures(digests: DataFrame, max_rows: int) -> DataFrame:
    """Map each ``capture`` with a duplicated payload to its ``original`` capture."""
    first = min_by("capture", struct(isnull("page_id"), "page_id", "capture"))
    duplicates = (
        digests.groupBy("digest")
        .agg(first.alias("original"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    return (
        skew_join(digests, duplicates, ["digest"], at_most=max_rows)
        .select("capture", "original")
        .distinct()
    )


def _record_id(capture: Column, copy_number: Column) -> Column:
    """Build a deterministic name-based UUID, so that rewriting the same pages produces the same record ids."""
    hex_digest = md5(concat(capture, copy_number.cast("string")))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    return HadoopFileSystem(spark, folder).uri(f"{folder}/bundles")


def _write_bundle(
    folder: str, frames: Iterator[pa.RecordBatch], date: str, level: int
) -> Batches:
    """Write each batch as one frame of a new bundle, and yield its index rows."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with fs.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
        writer = FrameWriter(stream, level)
        for batch in frames:
            rows, content = batch.to_pylist(), bytearray()
            for row in rows:
                record = _format_record(row, date)
                row.update(bundle=bundle, offset=len(content), length=len(record))
                content += record
            frame = writer.write(content)
            yield pa.RecordBatch.from_pylist(
                [{**row, "frame": frame} for row in rows], _INDEX_SCHEMA
            )
        writer.finish()


def _read_frames(folder: str, batches: Batches) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.read(frame)
                records = [
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), _RECORD_SCHEMA
                )


def _format_record(row: dict, date: str) -> bytes:
    original_id = row["original_id"]
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
        b"" if original_id else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or _DEFAULT_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("An index entry does not point to a whole WARC record.")
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "stated_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "original_id": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": (
            None
            if is_revisit
            else body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]
        ),
    }
