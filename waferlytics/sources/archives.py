"""Readers for ZIP archives of trace files.

Spark can't read ZIP files natively, so Python tasks decompress the archives and split each trace
into blocks of lines. All per-tick work, from splitting lines to parsing numbers, runs in the JVM.
"""

import csv
import io
import logging
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlytics.functions.names import TRACE_PREFIX, TRACE_SUFFIX
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

PREAMBLE_LINES = 15

# Approximate block size in characters and Arrow batch size in blocks. Splitting long traces and
# flushing full batches to the JVM keeps memory usage independent of trace length.
BLOCK_CHARACTERS = 1 << 18
_BLOCKS_PER_BATCH = 64

# Maximum decompressed bytes cached per archive between validating its members and reading them.
MAX_CACHED_BYTES = 32 << 20

_ARCHIVE_KEYS = ("export_id", "archive_path", "sensor_set")
_ARCHIVE_FIELDS = (
    "export_id bigint, archive_path string, sensor_set string, damage string"
)


def read_archive_folder(spark: SparkSession, folder: str, sensor_set: str) -> DataFrame:
    """Recursively read all ZIP files in a folder using the ``trace_archives`` table schema.

    A file's ``export_id`` is the numeric suffix of its name, as in ``job_17.zip``, falling back to
    its modification time in microseconds. In both cases, a higher ID means a later export.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.[zZ][iI][pP]",
        recursiveFileLookup=True,
    )
    # Derive the ID from the metadata column so that Spark can prune files when filtering on it.
    numeric_suffix = regexp_extract(
        "_metadata.file_name", r"(?<!%)(?<!%.)([0-9]+)\.[^./]+$", 1
    )
    modified_micros = unix_micros("_metadata.file_modification_time")
    return files.select(
        coalesce(numeric_suffix.try_cast("bigint"), modified_micros).alias("export_id"),
        col("path").alias("archive_path"),
        lit(sensor_set).alias("sensor_set"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("zip_bytes"),
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per archive with its file names in ``members`` or an error in ``damage``."""
    return _unpack(archives, _read_member_names, "members array<string>")


def list_members_unverified(archives: DataFrame) -> DataFrame:
    """Like ``list_members``, but skip decompression, so corrupt members are not detected."""
    return _unpack(archives, _read_member_names, "members array<string>", check=False)


def read_preambles(archives: DataFrame) -> DataFrame:
    """Return one row per trace with its ``preamble`` lines, plus one row per corrupt archive."""
    return _unpack(
        archives, _parse_preambles, "file_name string, preamble array<string>"
    )


def read_trace_blocks(
    archives: DataFrame, names: tuple[str, str] | None = None
) -> DataFrame:
    """Return at least one row per trace copy, plus one row with ``damage`` per corrupt archive.

    Each trace row holds the ``header`` and a block of non-empty ``lines``, numbered from
    ``first_line``. CSV quoting is removed from the lines, so every comma is a field delimiter.
    ``names`` is a half-open range of file names; archives with no match are not decompressed.
    """
    fields_ddl = "file_name string, member_no int, header array<string>, first_line int, lines string"
    return _unpack(archives, partial(_parse_trace_blocks, names), fields_ddl, names)


def corrupt_archives(unpacked: DataFrame) -> DataFrame:
    """Return the skipped archives and their errors from the output of any reader above."""
    return unpacked.dropna(subset="damage").select(*_ARCHIVE_KEYS, "damage")


def _unpack(
    archives: DataFrame,
    read: Callable[[zipfile.ZipFile], Iterator[dict]],
    fields_ddl: str,
    names: tuple[str, str] | None = None,
    check: bool = True,
) -> DataFrame:
    schema = StructType.fromDDL(f"{_ARCHIVE_FIELDS}, {fields_ddl}")
    read_rows = partial(_read_archive, read=read, names=names, check=check)
    unpack_partition = partial(_unpack_batches, read_rows, to_arrow_schema(schema))
    return archives.select(*_ARCHIVE_KEYS, "zip_bytes").mapInArrow(
        unpack_partition, schema
    )


def _unpack_batches(
    rows_of: Callable[[str, bytes | None], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_chars = [], 0
        for keys, content in zip(
            batch.select(_ARCHIVE_KEYS).to_pylist(), batch["zip_bytes"]
        ):
            for row in rows_of(keys["archive_path"], content.as_py()):
                rows.append(keys | row)
                buffered_chars += len(row.get("lines") or "")
                if buffered_chars >= BLOCK_CHARACTERS * _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class _CachedArchive(zipfile.ZipFile):
    """In-memory ZIP file that caches members read during validation, up to ``MAX_CACHED_BYTES``."""

    def __init__(self, content: bytes):
        super().__init__(io.BytesIO(content))
        self._kept: dict[zipfile.ZipInfo, bytes] = {}

    def check(self) -> None:
        remaining_bytes = MAX_CACHED_BYTES
        for member in self.infolist():
            with self.open(member) as stream:
                if member.file_size <= remaining_bytes:
                    self._kept[member], remaining_bytes = (
                        stream.read(),
                        remaining_bytes - member.file_size,
                    )
                while stream.read(BLOCK_CHARACTERS):
                    pass

    def open(self, member: zipfile.ZipInfo) -> io.BufferedIOBase:
        return (
            io.BytesIO(self._kept[member])
            if member in self._kept
            else super().open(member)
        )


def _read_archive(
    path: str,
    content: bytes | None,
    read: Callable[[zipfile.ZipFile], Iterator[dict]],
    names: tuple[str, str] | None,
    check: bool,
) -> Iterator[dict]:
    """Yield the archive's rows, or a single error row if it fails to open or validate."""
    try:
        archive = _CachedArchive(content or b"")
        if names and not _find_trace_members(archive, names):
            return
        if check:
            archive.check()
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt data can raise many different exception types, depending on the codec.
        error_message = f"{type(error).__name__}: {error}"
        logging.getLogger(__name__).warning(
            "Skipping archive %s: %s", path, error_message
        )
        yield {"damage": error_message}
    else:
        yield from read(archive)


def _find_trace_members(
    archive: zipfile.ZipFile, names: tuple[str, str] | None = None
) -> dict[int, zipfile.ZipInfo]:
    return {
        member_no: member
        for member_no, member in enumerate(archive.infolist())
        if member.filename.startswith(TRACE_PREFIX)
        and member.filename.endswith(TRACE_SUFFIX)
        and (names is None or names[0] <= member.filename < names[1])
    }


def _open_text(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        archive.open(member), "utf-8", errors="replace", newline="\n"
    )


def _strip_line_ending(line: str) -> str:
    return line.removesuffix("\n").removesuffix("\r")


def _read_member_names(archive: zipfile.ZipFile) -> Iterator[dict]:
    yield {"members": archive.namelist()}


def _parse_preambles(archive: zipfile.ZipFile) -> Iterator[dict]:
    for member in _find_trace_members(archive).values():
        with _open_text(archive, member) as stream:
            lines = [
                _strip_line_ending(line) for line in islice(stream, PREAMBLE_LINES)
            ]
        yield {"file_name": member.filename, "preamble": lines}


def _parse_trace_blocks(
    names: tuple[str, str] | None, archive: zipfile.ZipFile
) -> Iterator[dict]:
    for member_no, member in _find_trace_members(archive, names).items():
        with _open_text(archive, member) as stream:
            header = _split_csv_line(
                _strip_line_ending(next(islice(stream, PREAMBLE_LINES, None), ""))
            )
            trace_metadata = {
                "file_name": member.filename,
                "member_no": member_no,
                "header": header,
            }
            first_line = 1
            while block := stream.readlines(BLOCK_CHARACTERS):
                if lines := [
                    _unquote_line(line)
                    for line in map(_strip_line_ending, block)
                    if line
                ]:
                    yield trace_metadata | {
                        "first_line": first_line,
                        "lines": "\n".join(lines),
                    }
                    first_line += len(lines)
        # Emit a row even if this copy has no ticks, so that it still supersedes earlier copies.
        if first_line == 1:
            yield trace_metadata


def _split_csv_line(line: str) -> list[str]:
    try:
        return next(csv.reader([line]))
    except csv.Error:
        return line.split(",")


def _unquote_line(line: str) -> str:
    """Remove CSV quoting and replace embedded commas with semicolons.

    A field containing a comma is not a valid number or timestamp, and stays invalid afterwards.
    """
    return (
        ",".join(field.replace(",", ";") for field in _split_csv_line(line))
        if '"' in line
        else line
    )
