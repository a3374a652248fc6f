"""Distributed listing and reading of the files in a landing folder.

Spark's own file listing skips files that are empty or whose names start with ``_`` or ``.``. Every delivered file must
be reported to its producer, so these folders are traversed with Arrow's file systems instead. An unreadable file never
fails a job: the error is recorded in its ``problem`` column and the remaining files are still processed.
"""

from __future__ import annotations

import io
import os
import time
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import PurePath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    split,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from siteseer.functions.clock import MICROS_PER_SECOND
from siteseer.session import create_local_df, materialize_columns, shuffle_partitions
from siteseer.sources import files
from siteseer.sources.staging import WORK_FOLDER

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
FILE_MISSING = "vanished"
WRITE_IN_PROGRESS = "still being written"
FOLDER_LISTING_FAILED = "its folder cannot be listed"

# Placeholder file name that represents the contents of a folder that could not be listed.
UNLISTED_FILES_GLOB = "*.csv"

# Bodies are read in chunks of about PIECE_BYTES. A file whose first line reaches the header limit is not a valid export.
PIECE_BYTES = 3 * 1024 * 1024
_MAX_HEADER_BYTES = 1024 * 1024

_ENCODING_ERROR_HANDLER = "surrogateescape"
_ENTRY_SCHEMA = "name binary, is_folder boolean, modified_micros long, size_bytes long"
_PARALLEL_LISTING_DEPTH = 2
_ENTRY_BATCH_SIZE = 10_000
_HEADER_BATCH_SIZE = 64

# Coarsest mtime resolution of file systems that store only whole seconds.
_MTIME_RESOLUTION_SECONDS = 2

# (path, is_folder, modified_micros, size_bytes). The last two are None until they have been fetched.
_Entry = tuple[str, bool, int | None, int | None]


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a Spark-qualified path, and the path within that file system."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def require_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of a folder, or raise ``FileNotFoundError`` if it does not exist."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The folder {folder} does not exist.")
    return files.qualify_path(spark, folder).rstrip("/")


def _get_mtime_and_size(info: fs.FileInfo) -> tuple[int, int | None]:
    return (info.mtime_ns or 0) // 1000, info.size


def describe_read_error(error: OSError) -> str:
    return (
        FILE_MISSING
        if isinstance(error, FileNotFoundError)
        else f"cannot be read: {error}"
    )


def _scan_mounted_folder(folder: str) -> Iterator[_Entry]:
    """Stream the entries of a mounted folder without a stat call for each. Symlinks to ancestor folders are skipped."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if not entry.is_symlink():
                yield entry.path, entry.is_dir(), None, None
            elif not os.path.isdir(entry):
                yield entry.path, False, None, None
            elif not any(
                os.path.samefile(entry, parent) for parent in PurePath(entry).parents
            ):
                yield entry.path, True, None, None


def _walk(file_system: fs.FileSystem, root: str, recursive: bool) -> Iterator[_Entry]:
    """Yield a folder's entries, or all files under it if ``recursive``. A listing error affects only its own folder."""
    pending_folders = [root]
    while pending_folders:
        folder = pending_folders.pop()
        try:
            if isinstance(file_system, fs.LocalFileSystem):
                entries = _scan_mounted_folder(folder)
            else:
                entries = (
                    (f.path, not f.is_file, *_get_mtime_and_size(f))
                    for f in file_system.get_file_info(fs.FileSelector(folder))
                )
            for path, is_folder, *metadata in entries:
                if path.endswith(f"/{WORK_FOLDER}"):
                    continue
                if is_folder and recursive:
                    pending_folders.append(path)
                else:
                    yield path, is_folder, *metadata
        except FileNotFoundError:
            continue
        except OSError:
            yield f"{folder}/{UNLISTED_FILES_GLOB}", False, 0, 0


def _stat_file(file_system: fs.FileSystem, path: str) -> tuple[int, int]:
    """Return a file's mtime and size, or zeros if they are unavailable. The subsequent read reports the cause."""
    try:
        micros, size = _get_mtime_and_size(file_system.get_file_info(path))
    except OSError:
        return 0, 0
    return micros, size or 0


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path``, ``modified_at`` and ``size_bytes`` of all files outside staging work folders.

    Subfolders are traversed in parallel. For a mounted folder of any size, a single task streams just the names, and
    the stat calls are distributed across all tasks. Broken symlinks are listed as files, invalid UTF-8 bytes in names
    become U+FFFD, and a folder that cannot be listed produces one row named ``UNLISTED_FILES_GLOB``.
    """
    location = require_folder(spark, folder)
    num_partitions = shuffle_partitions(spark)

    def expand_folders(
        batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        for batch in batches:
            yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
            for name in batch["name"].filter(batch["is_folder"]).to_pylist():
                entries = _walk(
                    file_system,
                    f"{root}/{name.decode(errors=_ENCODING_ERROR_HANDLER)}".rstrip("/"),
                    recursive,
                )
                relative_entries = (
                    (
                        path[len(root) + 1 :].encode(errors=_ENCODING_ERROR_HANDLER),
                        *rest,
                    )
                    for path, *rest in entries
                )
                while rows := list(islice(relative_entries, _ENTRY_BATCH_SIZE)):
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=batch.schema
                    )

    def fetch_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        for batch in filter(len, batches):
            metadata = [
                (
                    _stat_file(file_system, f"{root}/{name.decode(errors='replace')}")
                    if micros is None
                    else (micros, size)
                )
                for name, _, micros, size in zip(*batch.to_pydict().values())
            ]
            mtimes, sizes = zip(*metadata)
            yield _replace_columns(batch, modified_micros=mtimes, size_bytes=sizes)

    entries_df = create_local_df(spark, [(b"", True, 0, None)], _ENTRY_SCHEMA)
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expand_level = partial(
            expand_folders, recursive=depth == _PARALLEL_LISTING_DEPTH
        )
        entries_df = entries_df.mapInArrow(expand_level, _ENTRY_SCHEMA).repartition(
            num_partitions, "name"
        )
    return entries_df.mapInArrow(fetch_metadata, _ENTRY_SCHEMA).select(
        make_valid_utf8(col("name").cast("string")).alias("file_path"),
        timestamp_micros("modified_micros").alias("modified_at"),
        "size_bytes",
    )


def find_deleted_files(listing_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the known files missing from the listing, excluding those under a folder that could not be listed."""
    missing_df = known_df.join(listing_df, "file_path", "left_anti")
    path_parts = split("file_path", "/")
    ancestor_globs = transform(
        path_parts,
        lambda _, depth: concat_ws(
            "/", F.slice(path_parts, 1, depth), lit(UNLISTED_FILES_GLOB)
        ),
    )
    failed_folders_df = listing_df.filter(
        col("file_path").endswith(UNLISTED_FILES_GLOB)
    ).select(col("file_path").alias("_folder"))
    unlisted_df = missing_df.select(
        "file_path", explode(ancestor_globs).alias("_folder")
    ).join(failed_folders_df, "_folder", "left_semi")
    return missing_df.join(unlisted_df, "file_path", "left_anti")


def _replace_columns(rows: pa.RecordBatch, **columns: Iterable) -> pa.RecordBatch:
    """Return the record batch with the values of the given columns replaced."""
    arrays = [
        pa.array(columns[f.name], f.type) if f.name in columns else rows[f.name]
        for f in rows.schema
    ]
    return pa.record_batch(arrays, rows.schema.names)


def with_headers(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's first line as ``file_text``, the byte offset ``body_start`` and any ``problem``.

    The text is null if the read fails, or if the line is invalid UTF-8 or too long, which indicates a non-text file.
    """
    location = require_folder(listing_df.sparkSession, folder)

    def read_header(
        file_system: fs.FileSystem, path: str
    ) -> tuple[str | None, int, str | None]:
        try:
            with io.BufferedReader(file_system.open_input_file(path)) as stream:
                line = stream.readline(_MAX_HEADER_BYTES)
        except OSError as error:
            return (
                None,
                0,
                (
                    FOLDER_LISTING_FAILED
                    if path.endswith(f"/{UNLISTED_FILES_GLOB}")
                    else describe_read_error(error)
                ),
            )
        text = line.decode(errors="replace")
        return (
            (
                None
                if REPLACEMENT_CHAR in text or len(line) == _MAX_HEADER_BYTES
                else text
            ),
            len(line),
            None,
        )

    def read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        for batch in batches:
            for start in range(0, len(batch), _HEADER_BATCH_SIZE):
                rows = batch.slice(start, _HEADER_BATCH_SIZE)
                headers, body_offsets, problems = zip(
                    *(
                        read_header(file_system, f"{root}/{path}")
                        for path in rows["file_path"]
                    )
                )
                yield _replace_columns(
                    rows, file_text=headers, body_start=body_offsets, problem=problems
                )

    column_types = {"file_text": "string", "body_start": "long", "problem": "string"}
    repartitioned_df = listing_df.repartition(
        shuffle_partitions(listing_df.sparkSession), "file_path"
    )
    input_df = repartitioned_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    )
    return input_df.mapInArrow(read_headers, input_df.schema)


def with_bodies(
    headers_df: DataFrame, folder: str, wanted: Column | None = None
) -> DataFrame:
    """Append file bodies to the output of :func:`with_headers` and materialize it. Only ``wanted`` files are opened.

    A large file is split across tasks, with one row per chunk. Each chunk holds the header followed by complete lines,
    and ``lines_before`` counts the preceding body lines. Invalid UTF-8 bytes become U+FFFD. A file is complete if its
    size and mtime still match the listing after the read. A file with any problem produces one row with null text.
    """
    location = require_folder(headers_df.sparkSession, folder)
    chunk_bytes = PIECE_BYTES

    def read_chunk(
        file_system: fs.FileSystem,
        path: str,
        start: int,
        listed_metadata: tuple[int, int],
    ) -> tuple[bytes, str | None]:
        time.sleep(seconds_until_mtime_stable(listed_metadata[0], time.time()))
        try:
            with io.BufferedReader(file_system.open_input_file(path)) as stream:
                lines = _read_lines_in_range(
                    stream, start, min(start + chunk_bytes, listed_metadata[1])
                )
            return lines, (
                None
                if _get_mtime_and_size(file_system.get_file_info(path))
                == listed_metadata
                else WRITE_IN_PROGRESS
            )
        except OSError as error:
            return b"", describe_read_error(error)

    def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        column_names = [
            "file_path",
            "file_text",
            "problem",
            "_start",
            "_micros",
            "size_bytes",
        ]
        for batch in batches:
            for row_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in column_names))
            ):
                (path, text, problem, start, *listed_metadata), lines = values, b""
                if start is not None:
                    lines, problem = read_chunk(
                        file_system, f"{root}/{path}", start, tuple(listed_metadata)
                    )
                    text = None if problem else text + lines.decode(errors="replace")
                line_count = lines.count(b"\n", 0, -1) + bool(lines)
                yield _replace_columns(
                    batch.slice(row_index, 1),
                    file_text=[text],
                    problem=[problem],
                    _lines=[line_count],
                )

    last_offset = greatest("body_start", col("size_bytes") - 1)
    should_read = (col("file_text") != "") & (lit(True) if wanted is None else wanted)
    chunk_offsets = when(
        should_read, sequence("body_start", last_offset, lit(chunk_bytes))
    )
    splits_df = (
        headers_df.withColumn("_start", explode_outer(chunk_offsets))
        .withColumns(
            {"_micros": unix_micros("modified_at"), "_lines": lit(0).cast("long")}
        )
        .repartition(shuffle_partitions(headers_df.sparkSession), "file_path", "_start")
    )
    chunks_df = materialize_columns(
        splits_df.mapInArrow(read_chunks, splits_df.schema), large_cells=True
    )
    is_large = col("size_bytes") > chunk_bytes
    contents_df = chunks_df.filter(~is_large).withColumn(
        "lines_before", lit(0).cast("long")
    )
    if not chunks_df.filter(is_large).isEmpty():
        contents_df = contents_df.unionByName(
            _add_line_offsets(chunks_df.filter(is_large))
        )
    return contents_df.drop("body_start", "_start", "_micros", "_lines")


def seconds_until_mtime_stable(modified_micros: int, now: float) -> float:
    """Return how long a file could still change without a new mtime. An earlier read could stay stale permanently."""
    age = now - modified_micros / MICROS_PER_SECOND
    return (
        _MTIME_RESOLUTION_SECONDS - age
        if modified_micros % MICROS_PER_SECOND == 0
        and abs(age) < _MTIME_RESOLUTION_SECONDS
        else 0
    )


def _read_lines_in_range(stream: io.BufferedReader, start: int, end: int) -> bytes:
    stream.seek(start - 1)
    stream.readline()
    lines = stream.read(max(end - stream.tell(), 0))
    return lines + stream.readline() if lines and not lines.endswith(b"\n") else lines


def _add_line_offsets(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's line offset and propagate chunk errors to the whole file, without sorting the text column."""
    offset_window = Window.partitionBy("file_path").orderBy("_start")
    summaries_df = chunks_df.select(
        "file_path",
        coalesce("_start", "body_start").alias("_start"),
        (F.sum("_lines").over(offset_window) - col("_lines")).alias("lines_before"),
        F.max("problem").over(Window.partitionBy("file_path")).alias("problem"),
    )
    keyed_chunks_df = chunks_df.withColumn(
        "_start", coalesce("_start", "body_start")
    ).drop("problem")
    is_valid = col("problem").isNull()
    return (
        keyed_chunks_df.join(materialize_columns(summaries_df), ["file_path", "_start"])
        .filter(is_valid | (col("_start") == col("body_start")))
        .withColumn("file_text", when(is_valid, col("file_text")))
    )


def with_file_contents(
    listing_df: DataFrame, folder: str, wanted: Column | None = None
) -> DataFrame:
    """Read the listed files as in :func:`with_bodies`. ``wanted`` can refer to the header line as ``file_text``."""
    return with_bodies(with_headers(listing_df, folder), folder, wanted)
