"""Validate and extract zip archives of monthly tick files on the executors.

Archives are processed in two passes. `inspect_archives` validates them and returns one metadata
row per archive, which jobs use to select members. `unpack_members` then streams only the selected
members. As a result, corrupt archives are never ingested and selection shuffles no file content.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize, repartition_across_cores
from quotemill.functions import clock, file_names, lines
from quotemill.operators.ticks import with_tick_fields

INSPECTED_SCHEMA = (
    "archive_id BIGINT, archive_name STRING, fetched_at TIMESTAMP_NTZ, size_bytes BIGINT, "
    "digest STRING, members ARRAY<STRUCT<file_name STRING, line_count BIGINT>>"
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_UNPACKED_SCHEMA = (
    "archive_id BIGINT, digest STRING, file_name STRING, block_no BIGINT, text STRING"
)
_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_BATCH = 32
_NON_BLANK_LINE_PATTERN = re.compile(rb"^ *[^ \n]", re.MULTILINE)
_MEMBERS_ARROW_TYPE = pa.list_(
    pa.struct([("file_name", pa.string()), ("line_count", pa.int64())])
)

# Exceptions `zipfile` raises for truncated, corrupt or encrypted data, or unsupported compression.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_folder(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read a directory of zips as `schemas.ARCHIVES`; `fetched_at` is the UTC modification time."""
    reader = spark.readStream if as_stream else spark.read
    files = reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.zip")
    return files.select(
        F.xxhash64("path", "modificationTime").alias("archive_id"),
        F.col("_metadata.file_name").alias("archive_name"),
        clock.millis_to_timestamp(F.unix_millis("modificationTime")).alias(
            "fetched_at"
        ),
        "content",
    )


def _iter_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member as line-aligned blocks with LF endings. An empty member yields one block."""
    with archive.open(member) as stream:
        while True:
            yield (stream.read(_BLOCK_BYTES) + stream.readline()).replace(
                b"\r\n", b"\n"
            )
            if not stream.peek():
                return


def _verify_members(content: bytes) -> list[tuple[str, int]] | None:
    """Return each member's name and non-blank line count, or None if the archive is unreadable.

    Reading a member to the end also verifies its checksum.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (
                    member.filename,
                    sum(
                        len(_NON_BLANK_LINE_PATTERN.findall(block))
                        for block in _iter_member_blocks(archive, member)
                    ),
                )
                for member in archive.infolist()
            ]
    except _ARCHIVE_READ_ERRORS:
        return None


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [_verify_members(content.as_py()) for content in batch["content"]]
        yield batch.drop_columns("content").append_column(
            "members", pa.array(members, _MEMBERS_ARROW_TYPE)
        )


def _ensure_parallelism(archives: DataFrame) -> DataFrame:
    """Repartition if the scan has fewer partitions than cores.

    Archives are far more expensive to process than their compressed size suggests.
    """
    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    if archives.rdd.getNumPartitions() >= num_cores:
        return archives
    return repartition_across_cores(archives, "archive_id")


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive and replace its content with `size_bytes`, `digest` and `members`.

    `members` lists (file_name, line_count), and is null unless the archive is a complete zip whose
    members all pass their checksums.
    """
    with_metadata = _ensure_parallelism(archives).select(
        "archive_id",
        "archive_name",
        "fetched_at",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
        "content",
    )
    return with_metadata.mapInArrow(_inspect_batches, INSPECTED_SCHEMA)


def _iter_selected_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    for index in range(batch.num_rows):
        (row,) = batch.slice(index, 1).to_pylist()
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            for member in archive.infolist():
                if member.filename in row["wanted"]:
                    for block_no, block in enumerate(
                        _iter_member_blocks(archive, member)
                    ):
                        yield {
                            "archive_id": row["archive_id"],
                            "digest": row["digest"],
                            "file_name": member.filename,
                            "block_no": block_no,
                            "text": block.removesuffix(b"\n").decode(errors="replace"),
                        }


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in batched(_iter_selected_blocks(batch), _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(blocks)


def unpack_members(archives: DataFrame, selected: DataFrame) -> DataFrame:
    """Extract the `selected` (archive_id, digest, file_name) members as line-aligned `text` blocks.

    The archives must be readable. An empty member produces one empty block, so it can still
    overwrite an earlier delivery.
    """
    members_by_archive = selected.groupBy("archive_id", "digest").agg(
        F.collect_set("file_name").alias("wanted")
    )
    return (
        _ensure_parallelism(archives.select("archive_id", "content"))
        .join(broadcast_if_small(materialize(members_by_archive)), "archive_id")
        .mapInArrow(_unpack_batches, _UNPACKED_SCHEMA)
        .withColumns(file_names.parse_tick_file_name(F.col("file_name")))
    )


def parse_tick_blocks(blocks: DataFrame) -> DataFrame:
    """Parse extracted blocks into ticks, to read archives without writing to the landing zone."""
    raw_lines = blocks.withColumn("line_text", F.explode(F.split("text", "\n")))
    ticks = with_tick_fields(raw_lines.filter(~lines.is_blank(F.col("line_text"))))
    return ticks.select("archive_id", "pair", "ym", "tick_time", "bid", "ask")
