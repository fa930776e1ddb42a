"""Table management and write operations for a database in the Spark catalog."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.joins import anti_join_keys
from orderloom.runtime import filesystem, scratch
from orderloom.runtime.scratch import (
    create_unique_dir,
    create_local_df,
    temporary_folder,
)
from orderloom.runtime.sizing import broadcast_threshold, sortable_splits
from orderloom.sources.layout import PartitionLayout, merge_schemas

DEFINITION_FILE = "_definition.json"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_ZSTD_OPTIONS = {"compression": "zstd"}
# With this table option, INSERT OVERWRITE replaces only the partitions present in the input.
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


def _add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return create_local_df(df.sparkSession, [], schema).unionByName(
        df, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Warehouse:
    """A database whose tables are each stored in a subdirectory of ``location`` named after the table.

    Each table's definition is also saved in its directory, so a session without a metastore can find
    tables from earlier sessions. Writes tolerate executor loss, but file-based tables are not
    transactional: only one job may write to a table at a time.

    By default (``gather=True``), writes shuffle rows by the partition columns to minimize the number of
    files. Otherwise each task writes one file for every table partition it has rows for.
    """

    spark: SparkSession
    database: str
    location: str
    table_format: str = "parquet"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> Warehouse:
        """Open ``schema`` or ``catalog.schema``, creating it at ``location`` or the catalog default if missing."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        arguments = {"database": database}
        if location:
            statement += " LOCATION :location"
            arguments["location"] = filesystem.qualify_path(spark, location)
        spark.sql(statement, arguments)
        return cls(
            spark,
            database,
            spark.catalog.getDatabase(database).locationUri,
            table_format,
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, uniquely named database in the cluster's shared directory."""
        return cls.open(
            spark,
            f"orderloom_{uuid.uuid4().hex}",
            create_unique_dir(spark, "warehouse"),
        )

    def name_of(self, table: str) -> str:
        """Return the qualified table name."""
        return f"{self.database}.{table}"

    def folder_of(self, table: str) -> str:
        """Return the table's storage directory."""
        return f"{self.location}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists, registering it in the catalog if it is only found in storage."""
        if self.spark.catalog.tableExists(self.name_of(table)):
            return True
        if not filesystem.exists(self.spark, self._definition_path(table)):
            return False
        schema, layout = self._definition(table)
        self._register(table, schema, layout)
        self._discover_files(table, layout)
        return True

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table."""
        if self.has(table):
            self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def is_small(self, table: str) -> bool:
        """Return whether the table's total file size is within the session's broadcast threshold."""
        return filesystem.total_bytes(
            self.spark, self.folder_of(table)
        ) <= broadcast_threshold(self.spark)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database."""
        for table in filter(
            str.isidentifier, filesystem.list_subdirs(self.spark, self.location)
        ):
            self.has(table)
        original_database = f"`{self.spark.catalog.currentCatalog()}`.{self.spark.catalog.currentDatabase()}"
        self.spark.sql(f"USE {self.database}")
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.sql(f"USE {original_database}")

    def ensure(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.clear(table, schema, partition_by)

    def clear(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing one."""
        layout = PartitionLayout(partition_by)
        if self.has(table):
            self._overwrite(table, create_local_df(self.spark, [], schema), layout)
        else:
            self._save_definition(table, schema, layout)
            self._register(table, schema, layout)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Replace the table's data, schema and partitioning, and return the resulting table.

        If the table exists, new files are written to a staging directory and moved in once all are complete.
        A failed staging write therefore leaves the existing data intact, and ``df`` may read from the table.
        """
        layout = PartitionLayout(partition_by)
        df = layout.arranged(df) if gather else df
        if not self.has(table):
            self._overwrite(table, df, layout)
            return self.read(table)
        with temporary_folder(self.spark, "replacement", self.location) as staging_dir:
            df.write.save(
                staging_dir,
                self.table_format,
                "append",
                list(partition_by),
                **self.file_options(),
            )
            self.clear(table, df.schema, partition_by)
            for name in filesystem.list_entries(
                self.spark, staging_dir, "{part-*,*=*}"
            ):
                filesystem.move(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{self.folder_of(table)}/{name}",
                )
        self._discover_files(table, layout)
        return self.read(table)

    def reload(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's data, keeping existing columns and adding new ones, and return the resulting table.

        Conflicting column types raise ``SchemaConflictError`` before anything is written.
        """
        if self.has(table):
            df = _add_missing_columns(
                df, merge_schemas(self.read(table).schema, df.schema)
            )
        return self.replace(table, df, partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without rewriting existing data files. New columns are null in existing rows."""
        if filesystem.exists(self.spark, f"{self.folder_of(table)}/_spark_metadata"):
            raise ValueError(
                f"{self.name_of(table)} is written by a stream, whose file log would hide appended rows"
            )
        self.ensure(table, df.schema)
        existing_schema, layout = self._definition(table)
        schema = merge_schemas(existing_schema, df.schema)
        if new_fields := schema[len(existing_schema) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD COLUMNS ({new_fields.toDDL()})"
            )
            self._save_definition(table, schema, layout)
        # With the default attempt id, this write would also commit files left behind by a crashed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            )
        }
        writer = layout.arranged(_add_missing_columns(df, schema)).write.options(
            **attempt_options, **self.file_options()
        )
        writer.save(
            self.folder_of(table),
            self.table_format,
            "append",
            list(layout.partition_by),
        )
        self._discover_files(table, layout)

    def overwrite_partitions(
        self, table: str, df: DataFrame, gather: bool = True
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their relative paths.

        ``df`` may read from the table, because the output is staged and swapped in when complete.
        """
        layout = self._definition(table)[1]
        observation = Observation()
        df = df.select(*self.read(table).columns)
        output_df = layout.arranged(df) if gather else df
        observed_df = output_df.observe(
            observation, F.collect_set(layout.folder()).alias("folders")
        )
        # Keep input splits small enough to sort: tasks that rewrite existing rows first sort them by partition.
        with sortable_splits(self.spark):
            observed_df.write.insertInto(self.name_of(table), overwrite=True)
        return observation.get["folders"]

    def replace_partitions(
        self, table: str, df: DataFrame, partitions_df: DataFrame, gather: bool = True
    ) -> None:
        """Overwrite each partition in ``partitions_df`` with its rows from ``df``, truncating it if there are none."""
        layout = self._definition(table)[1]
        target_partitions = layout.folders_of(partitions_df)
        if not target_partitions:
            return
        written_partitions = self.overwrite_partitions(
            table, df.filter(layout.folder().isin(target_partitions)), gather
        )
        for partition in set(target_partitions) - set(written_partitions):
            if filesystem.exists(
                self.spark, partition_dir := f"{self.folder_of(table)}/{partition}"
            ):
                df.drop(*layout.partition_by).limit(0).write.save(
                    partition_dir, self.table_format, "overwrite"
                )
                self.spark.catalog.refreshTable(self.name_of(table))

    def merge(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        outdated: DataFrame | None = None,
        partitions_df: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Upsert idempotently: delete the existing rows whose key is in ``outdated``, then insert ``df``.

        ``outdated`` holds the key and partition columns, and only its partitions are read and
        rewritten. It must include both the old and the new partition of every row. It defaults to
        ``df``, which is sufficient when rows never move between partitions. If ``partitions_df``
        specifies the partitions, ``outdated`` needs only the key columns.
        """
        outdated = df if outdated is None else outdated
        with scratch.scope(self.spark):
            unchanged_df = anti_join_keys(
                self.read(table), outdated.select(*key_columns)
            )
            self.replace_partitions(
                table,
                unchanged_df.unionByName(df),
                outdated if partitions_df is None else partitions_df,
                gather,
            )

    def file_options(self) -> dict[str, str]:
        """Return zstd options for Parquet, for better compression than Spark's default, unless the user set a codec."""
        use_zstd = self.table_format == "parquet" and not self.spark.conf.get(
            _CODEC_SETTING, None
        )
        return dict(_ZSTD_OPTIONS) if use_zstd else {}

    def _table_options(self) -> str:
        options = _DYNAMIC_OVERWRITE_OPTIONS | self.file_options()
        return ", ".join(f"'{name}' = '{value}'" for name, value in options.items())

    def _overwrite(self, table: str, df: DataFrame, layout: PartitionLayout) -> None:
        df.write.saveAsTable(
            self.name_of(table),
            format=self.table_format,
            mode="overwrite",
            partitionBy=list(layout.partition_by),
            path=self.folder_of(table),
            partitionOverwriteMode="static",
            **self.file_options(),
        )
        if layout.partition_by:
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} SET SERDEPROPERTIES ({self._table_options()})"
            )
        self._save_definition(table, df.schema, layout)

    def _definition_path(self, table: str) -> str:
        return f"{self.folder_of(table)}/{DEFINITION_FILE}"

    def _definition(self, table: str) -> tuple[StructType, PartitionLayout]:
        definition = json.loads(
            filesystem.read_text(self.spark, self._definition_path(table))
        )
        return StructType.fromJson(definition["schema"]), PartitionLayout(
            definition["partition_by"]
        )

    def _save_definition(
        self, table: str, schema: StructType, layout: PartitionLayout
    ) -> None:
        definition = {"schema": schema.jsonValue(), **asdict(layout)}
        filesystem.write_text(
            self.spark, self._definition_path(table), json.dumps(definition)
        )

    def _register(
        self, table: str, schema: StructType, layout: PartitionLayout
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema.toNullable().toDDL()}) "
            f"USING {self.table_format} OPTIONS ({self._table_options()}) {layout.clauses()} LOCATION :folder",
            {"folder": self.folder_of(table)},
        )

    def _discover_files(self, table: str, layout: PartitionLayout) -> None:
        if layout.partition_by:
            self.spark.catalog.recoverPartitions(self.name_of(table))
        self.spark.catalog.refreshTable(self.name_of(table))
