"""Batch and streaming readers for the landing directory.

Each feed's CSV or JSON Lines files are stored in a subdirectory named after the feed. A shop that exports
full snapshots may instead put single files such as ``orders.csv`` directly in the landing directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from orderloom.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, csv_field_count
from orderloom.runtime import filesystem
from orderloom.runtime.scratch import materialize_with_metric, create_local_df
from orderloom.sources.file_names import HIDDEN_DATA_FILES, unescape_file_name

log = logging.getLogger(__name__)

CORRUPT_RECORD = "_corrupt_record"
# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"escape": '"'}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}
# Use Unicode noncharacters as separator and quote so the CSV reader skips the header but does not split lines.
_WHOLE_LINE_OPTIONS = {
    **_PERMISSIVE_OPTIONS,
    "header": "true",
    "sep": "\ufffe",
    "quote": "\uffff",
}
# The CSV reader treats lines of tabs or other control characters as blank.
_CONTROL_LINE = r"\A *+[\x00-\x1F][\x00-\x20]*+\z"
# Hadoop's default local file system cannot build a checksum path for ``10:30.csv``. Landing files have no checksums anyway.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# A batch or stream reader's ``load``, bound to its paths.
Scan = Callable[..., DataFrame]


def _path_part(position: int) -> Column:
    # Paths are URL-encoded, but a plus sign is literal rather than an encoded space.
    encoded = F.substring_index(
        F.substring_index("_metadata.file_path", "/", position), "/", 1
    )
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)


def _file_name() -> Column:
    return unescape_file_name(_path_part(-1)).alias("file_name")


def _existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    existing = [path for path in paths if filesystem.exists(spark, path)]
    for path in sorted(set(paths) - set(existing)):
        log.warning("%s does not exist", path)
    return existing


def feed_path(spark: SparkSession, landing: str, feed: str) -> str:
    """Return the feed's subdirectory, or its single CSV file if only that exists."""
    subdir = f"{landing}/{feed}"
    single_file = f"{landing}/{feed}.csv"
    is_single_file = filesystem.exists(spark, single_file) and not filesystem.exists(
        spark, subdir
    )
    return single_file if is_single_file else subdir


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])


def _is_non_blank() -> Column:
    return F.ltrim("value") != ""


def _batch_scan(spark: SparkSession, paths: list[str]) -> Scan:
    return lambda *args, **options: spark.read.load(
        paths, *args, **options, **_NO_CHECKSUM_OPTIONS
    )


def _csv_lines(scan: Scan) -> DataFrame:
    """Return ``line`` and ``file_name`` for each line, skipping headers and empty or space-only lines."""
    lines = scan(
        "csv",
        _with_string_fields(StructType(), "line", CORRUPT_RECORD),
        **_WHOLE_LINE_OPTIONS,
    )
    control_lines = scan("text").filter(
        (F.col("value") < "!") & F.col("value").rlike(_CONTROL_LINE)
    )
    return lines.select(
        F.coalesce(CORRUPT_RECORD, "line").alias("line"), _file_name()
    ).union(control_lines.select("value", _file_name()))


def _typed_value(text: Column, field: StructField) -> Column:
    """Cast to the field's type, rejecting Java literals such as ``15d`` and ``0x1p3`` that Spark would accept."""
    for numeric_type, pattern in (
        (IntegralType, INTEGER_PATTERN),
        (FractionalType, NUMBER_PATTERN),
    ):
        if isinstance(field.dataType, numeric_type):
            return F.when(text.rlike(pattern), text.try_cast(field.dataType))
    return text.try_cast(field.dataType)


def _typed_records(scan: Scan, schema: StructType, file_format: str) -> DataFrame:
    if file_format == "json":
        records = scan(
            "json",
            _with_string_fields(schema, CORRUPT_RECORD),
            **_PERMISSIVE_OPTIONS,
            allowNonNumericNumbers="false",
        )
        return records.select("*", _file_name())
    string_schema = _with_string_fields(
        StructType(), *schema.names, CORRUPT_RECORD
    ).toDDL()
    parsed_df = _csv_lines(scan).withColumn(
        "fields",
        F.from_csv("line", string_schema, {**_PERMISSIVE_OPTIONS, **CSV_DIALECT}),
    )
    fields = F.col("fields")
    values = {field.name: _typed_value(fields[field.name], field) for field in schema}
    cast_failures = [
        fields[name].isNotNull() & value.isNull() for name, value in values.items()
    ]
    is_corrupt = reduce(
        lambda a, b: a | b, cast_failures, fields[CORRUPT_RECORD].isNotNull()
    )
    typed_columns = [value.alias(name) for name, value in values.items()]
    return parsed_df.select(
        *typed_columns,
        F.when(is_corrupt, F.col("line")).alias(CORRUPT_RECORD),
        "file_name",
    )


def hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """Log and return the data files that Spark skips because their names start with a dot or an underscore."""
    hidden = (
        filesystem.list_entries(spark, directory, HIDDEN_DATA_FILES)
        if filesystem.exists(spark, directory)
        else []
    )
    for name in hidden:
        log.warning("%s in %s is not read until it is renamed", name, directory)
    return hidden


def count_records(spark: SparkSession, path: str, file_format: str = "csv") -> int:
    """Count the non-blank lines in a file or directory without parsing them, excluding CSV headers."""
    if not filesystem.exists(spark, path):
        return 0
    line_counts = (
        _batch_scan(spark, [path])("text")
        .filter(_is_non_blank())
        .groupBy("_metadata.file_path")
        .count()
    )
    return line_counts.agg(
        F.zeroifnull(F.sum(F.col("count") - int(file_format == "csv")))
    ).first()[0]


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the parent directory, name and size of every file under ``landing`` without opening it.

    Like any Spark scan, this skips empty and hidden files; ``hidden_files`` logs the latter.
    If the directory is missing, log a warning and return an empty DataFrame.
    """
    if not _existing_paths(spark, [landing]):
        return create_local_df(
            spark, [], "folder string, file_name string, size_bytes bigint"
        )
    for subdir in ("", *filesystem.list_subdirs(spark, landing)):
        hidden_files(spark, f"{landing}/{subdir}")
    files = spark.read.load(landing, "binaryFile", recursiveFileLookup=True)
    return files.select(
        _path_part(-2).alias("folder"),
        _file_name(),
        F.col("length").alias("size_bytes"),
    )


def read_typed(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a file or directory with ``schema``, adding ``_corrupt_record`` and ``file_name``.

    CSV fields are matched by position and JSON keys by name. A malformed line keeps the fields that
    parse, with its raw text in ``_corrupt_record``. Spark validates only the JSON fields a query uses, so
    materialize JSON records before checking which are corrupt. A missing path is logged and yields no rows.
    """
    if not _existing_paths(spark, [path]):
        return create_local_df(
            spark, [], _with_string_fields(schema, CORRUPT_RECORD, "file_name")
        )
    return _typed_records(_batch_scan(spark, [path]), schema, file_format)


def read_inferred(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a feed with no declared schema, inferring one from all values. The files must share one structure.

    Raises ``ValueError`` if a ``required`` column is missing, ignoring case.
    """
    options = (
        {**CSV_DIALECT, "header": True, "inferSchema": True}
        if file_format == "csv"
        else {}
    )
    records = _batch_scan(spark, [path])(file_format, **options)
    column_names = {name.lower() for name in records.columns}
    if missing := [name for name in required if name.lower() not in column_names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return records


def stream_typed(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    file_format: str = "csv",
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream files under ``directory`` recursively, parsed as in ``read_typed``, ``max_batch_bytes`` per trigger."""

    def scan(*args: object, **options: str) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.load(directory, *args, **options, **_NO_CHECKSUM_OPTIONS)

    return _typed_records(scan, schema, file_format)


class RawCsv:
    """Schemaless reader for the CSV files of the given feeds. Headers may differ between files."""

    def __init__(self, spark: SparkSession, landing: str, feeds: Sequence[str]) -> None:
        self._spark = spark
        self._paths = {
            feed: _existing_paths(spark, [feed_path(spark, landing, feed)])
            for feed in feeds
        }
        self._first_lines, max_width = materialize_with_metric(
            self._scan_first_lines(), F.max("width")
        )
        self._width = max_width or 1

    def files(self) -> DataFrame:
        """Return one row per file with ``feed``, ``file_name``, the ``header`` fields and ``record_count``."""
        parsed = F.from_csv("line", self._text_schema().toDDL(), CSV_DIALECT)
        header = F.slice(
            F.array(*[F.col("parsed")[name] for name in self._text_schema().names]),
            1,
            F.col("width"),
        )
        return self._first_lines.withColumn("parsed", parsed).select(
            "feed", "file_name", header.alias("header"), "record_count"
        )

    def records(self) -> DataFrame:
        """Return one row per data line with ``feed``, ``file_name`` and ``fields``. Empty fields are null."""
        schema = self._text_schema()
        parsed_df = self._of_all_feeds(_csv_lines).withColumn(
            "split", F.from_csv("line", schema.toDDL(), CSV_DIALECT)
        )
        return parsed_df.select(
            "feed",
            "file_name",
            F.array(*(f"split.{name}" for name in schema.names)).alias("fields"),
        )

    def _of_all_feeds(self, read: Callable[[Scan], DataFrame]) -> DataFrame:
        scans = {
            feed: _batch_scan(self._spark, paths) for feed, paths in self._paths.items()
        }
        return reduce(
            DataFrame.union,
            [
                read(scan).withColumn("feed", F.lit(feed))
                for feed, scan in scans.items()
            ],
        )

    def _text_schema(self) -> StructType:
        return _with_string_fields(
            StructType(), *(f"field_{index}" for index in range(self._width))
        )

    def _scan_first_lines(self) -> DataFrame:
        # Large files are read in several splits, and the ids follow line order only within a split.
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        columns = (
            _file_name(),
            "value",
            F.when(_is_non_blank(), position).alias("position"),
        )
        lines = self._of_all_feeds(lambda scan: scan("text").select(*columns))
        return (
            lines.groupBy("feed", "file_name")
            .agg(
                F.min_by("value", "position").alias("line"),
                F.greatest(F.count("position") - 1, F.lit(0)).alias("record_count"),
            )
            .withColumn("width", F.zeroifnull(csv_field_count("line")))
        )
