"""Reconstruct text files from a table that stores one row per line."""

from __future__ import annotations

import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.runtime.scratch import create_session_dir, temporary_folder
from orderloom.sources.file_names import escape_file_name

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open_filesystem(uri: str) -> fs.FileSystem:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(rest, fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
    return fs.SubTreeFileSystem(path, base_fs)


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches of lines at file boundaries."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["path"]), 0
        for path, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield path, batch.slice(start, end - start)
            start = end


def _concat_to_buffer(strings: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, pa.scalar("", strings.type))[0].as_buffer()


def _write_chunks(
    pieces_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_fs = _open_filesystem(pieces_uri)
    for path, file_batches in groupby(_split_batches_by_file(batches), itemgetter(0)):
        chunk_name = uuid.uuid4().hex
        with chunk_fs.open_output_stream(chunk_name) as output:
            for _, lines in file_batches:
                output.write(_concat_to_buffer(lines["text"]))
                last_line = lines["line_no"][-1].as_py()
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "last_line": last_line, "piece": chunk_name}]
        )


def _concat_chunks(
    pieces_uri: str, target_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_fs = _open_filesystem(pieces_uri)
    target_fs = _open_filesystem(target_uri)
    for batch in batches:
        for file in batch.to_pylist():
            directory, _, name = file["path"].partition("/")
            if "/" in name or {directory, name} & {"", ".", ".."}:
                raise ValueError(
                    f"{file['path']!r} is not a plain folder and file name"
                )
            # Write to a temporary file and rename it when complete, so task failures and retries are safe.
            temp_path = f"{directory}/.{uuid.uuid4().hex}"
            target_fs.create_dir(directory)
            with target_fs.open_output_stream(temp_path) as output:
                for entry in file["pieces"]:
                    with chunk_fs.open_input_stream(entry["piece"]) as chunk:
                        shutil.copyfileobj(chunk, output)
            target_fs.move(temp_path, file["path"])
        yield batch.select(["path"])


def unpack(lines: DataFrame) -> str:
    """Write lines (``feed``, ``file_name``, ``line_no``, ``line_text``) as files and return the output directory.

    The directory is new, has a subdirectory per feed and exists for the lifetime of the application. Lines are
    sorted and encoded in evenly sized range partitions regardless of file size. Only the final concatenation
    of a file's chunks runs in a single task. File names that Spark would not read are escaped.
    """
    spark = lines.sparkSession
    landing = create_session_dir(spark, "landing")
    path = F.concat_ws("/", "feed", escape_file_name(F.col("file_name")))
    text = F.concat("line_text", F.lit("\n"))
    sorted_lines = (
        lines.select(path.alias("path"), "line_no", text.alias("text"))
        .repartitionByRange("path", "line_no")
        .sortWithinPartitions("path", "line_no")
    )
    with temporary_folder(spark, "pieces") as chunk_dir:
        files = (
            sorted_lines.mapInArrow(
                partial(_write_chunks, chunk_dir),
                "path string, last_line bigint, piece string",
            )
            .groupBy("path")
            .agg(
                F.array_sort(F.collect_list(F.struct("last_line", "piece"))).alias(
                    "pieces"
                )
            )
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
        files.mapInArrow(
            partial(_concat_chunks, chunk_dir, landing), "path string"
        ).write.save(format="noop", mode="append")
    return landing
