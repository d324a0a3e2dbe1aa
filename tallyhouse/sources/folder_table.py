"""A Parquet table partitioned by a string column, with support for rewriting individual partitions.

A rewrite reads the partitions that it overwrites, so the new rows are staged before they are published. The next
operation completes an interrupted publish. A single writer is assumed. Rewrite state is kept in the table's
``_rewrite`` directory, which readers ignore:

    staged/            the new rows, until they are published
    folders/<id>/      a marker file for each partition that a rewrite replaces
    ready/, done/      a marker file for each fully staged or fully published rewrite, respectively
"""

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from tallyhouse.operators.joins import join_per_key
from tallyhouse.operators.running_totals import (
    with_running_totals,
    bucket_by_sort_order,
)
from tallyhouse.settings import overridden
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.workspace import checkpoint

# Spark's partition name for null and empty string values.
_NAMELESS = "__HIVE_DEFAULT_PARTITION__"
_NEW_FILE = "_new_file"


class PartitionedTable:
    """A table at ``location``, partitioned by the low-cardinality, non-null column ``folder_per``.

    The schema is inferred from the data files, falling back to ``schema_if_empty`` if there are none.
    """

    def __init__(
        self, spark: SparkSession, location: str, folder_per: str, schema_if_empty: str
    ) -> None:
        self._spark = spark
        self._location = location
        self._folder_per = folder_per
        self._schema_if_empty = schema_if_empty
        self._books = f"{location}/_rewrite"

    def read(self) -> DataFrame:
        """Read the table, first completing any interrupted rewrite. Call again after a rewrite."""
        return self._scan().fillna({self._folder_per: ""})

    def files(self) -> DataFrame:
        """Return a snapshot with one row per data file, including its partition value and ``num_rows``."""
        return checkpoint(
            self._located()
            .groupBy(self._folder_per, "_file")
            .agg(count("*").alias("num_rows"))
        )

    def rewrite(
        self, values: Collection[str], rows: DataFrame, rows_per_file: int = 0
    ) -> None:
        """Overwrite only the partitions in ``values`` with ``rows``, which must all belong to those partitions."""
        if not values:
            return
        rewrite_id = uuid.uuid4().hex
        for value, dir_name in self._folders().items():
            if value in values:
                folders.require_safe_overwrite(
                    self._spark, f"{self._location}/{dir_name}"
                )
                folders.mark(
                    self._spark, f"{self._books}/folders/{rewrite_id}/{dir_name}"
                )
        write_parquet(rows, f"{self._books}/staged")
        folders.mark(self._spark, f"{self._books}/ready/{rewrite_id}")
        with overridden(
            self._spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
        ):
            self._publish_staged()

    def compact(self, rows_per_file: int) -> None:
        """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

        Partitions that are already compact are skipped. A row's offset in its partition is derived from the row
        counts of the preceding files, so each output file is written by one task regardless of partition size.
        """
        if rows_per_file < 1:
            raise ValueError("a file must hold at least one row")
        keys, files_df = [self._folder_per], self.files()
        needs_compaction = (count("*") > ceil(F.sum("num_rows") / rows_per_file)) | (
            F.max("num_rows") > rows_per_file
        )
        to_compact = [
            value
            for value, should_compact in files_df.groupBy(*keys)
            .agg(needs_compaction)
            .collect()
            if should_compact
        ]
        if not to_compact:
            return
        cumulative_df = with_running_totals(
            bucket_by_sort_order(files_df, keys, ["_file"]),
            keys,
            ["_file"],
            ["num_rows"],
        )
        offsets_df = checkpoint(
            cumulative_df.selectExpr("_file", "num_rows_so_far - num_rows AS _start")
        )
        df = join_per_key(
            self._located().filter(col(self._folder_per).isin(to_compact)),
            offsets_df,
            ["_file"],
        )
        assigned_df = df.withColumn(
            _NEW_FILE, expr(f"(_start + _row) DIV {rows_per_file}")
        )
        self.rewrite(
            to_compact, assigned_df.drop("_file", "_start", "_row"), rows_per_file
        )

    def _folders(self) -> dict[str, str]:
        """Map each partition value to its directory name."""
        prefix = f"{self._folder_per}="
        dir_names = [
            name
            for name in folders.list_entry_names(self._spark, self._location)
            if name.startswith(prefix)
        ]
        return {
            (
                "" if name == prefix + _NAMELESS else unquote(name.removeprefix(prefix))
            ): name
            for name in dir_names
        }

    def _scan(self) -> DataFrame:
        self._publish_staged()
        reader = self._spark.read.option("recursiveFileLookup", True)
        schema = (
            (reader if self._folders() else reader.schema(self._schema_if_empty))
            .parquet(self._location)
            .schema
        )
        return self._spark.read.schema(schema.add(self._folder_per, "string")).parquet(
            self._location
        )

    def _located(self) -> DataFrame:
        df = self._scan().selectExpr(
            "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
        )
        return df.fillna({self._folder_per: ""})

    def _publish_staged(self) -> None:
        ready_ids, done_ids = (
            set(folders.list_entry_names(self._spark, f"{self._books}/{state}"))
            for state in ("ready", "done")
        )
        for rewrite_id in ready_ids - done_ids:
            staged_df = self._spark.read.parquet(f"{self._books}/staged")
            staged_values = {
                value
                for (value,) in staged_df.select(self._folder_per).distinct().collect()
            }
            if _NEW_FILE in staged_df.columns:
                staged_df = staged_df.repartition(self._folder_per, _NEW_FILE).drop(
                    _NEW_FILE
                )
            write_parquet(
                staged_df, self._location, self._folder_per, keep_other_folders=True
            )
            replaced_dirs = folders.list_entry_names(
                self._spark, f"{self._books}/folders/{rewrite_id}"
            )
            for value, dir_name in self._folders().items():
                if dir_name in replaced_dirs and value not in staged_values:
                    write_parquet(
                        staged_df.drop(self._folder_per).limit(0),
                        f"{self._location}/{dir_name}",
                    )
            folders.mark(self._spark, f"{self._books}/done/{rewrite_id}")
            write_parquet(self._spark.range(0), f"{self._books}/staged")
