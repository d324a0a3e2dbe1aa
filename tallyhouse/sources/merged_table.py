"""A Parquet table with idempotent merges: each batch, identified by its delivery id, is applied exactly once.

A merge reads the table that it overwrites, so a failure midway could lose or double-count rows.
The merged rows are therefore staged before they are published, and the next merge completes an
interrupted publish. A single writer is assumed. The table directory contains:

    rows.parquet/  the table data, as plain Parquet
    staged/        the result of the latest merge, with a marker file in _ready/ once it is complete
    applied/       a marker file for each applied batch
"""

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.caching import held
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import read_parquet, write_parquet
from tallyhouse.sources.tables import create_literal_df


def get_data_location(table_dir: str) -> str:
    """Return the data path within a table directory that also holds metadata."""
    return f"{table_dir}/rows.parquet"


class UpsertTable:
    """A table with one row per unique combination of ``keys``.

    If ``folder_per`` names one of the keys, such as a date, the table is partitioned by that column
    and a merge reads and rewrites only the partitions present in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        folder_per: str | None = None,
    ) -> None:
        if folder_per and folder_per not in keys:
            raise ValueError(f"{folder_per} must be one of the keys {keys}")
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._folder_per = folder_per
        self._rows = get_data_location(location)
        self._staged = f"{location}/staged"
        self._ready = f"{location}/staged/_ready"
        self._applied = f"{location}/applied"

    def read(self) -> DataFrame:
        """Read the current table contents. Call again after a merge."""
        if self._is_new():
            return create_literal_df(self._spark, [], self._schema)
        return read_parquet(self._spark, self._rows, self._schema)

    def add(self, delivery_id: str, batch_df: DataFrame) -> bool:
        """Add the batch's non-key values to the stored totals for each key.

        The batch must have one row per key. Returns False if it was already applied.
        """

        def sum_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in self._schema.names
                if name not in self._keys
            ]
            return target_df.unionByName(source_df).groupBy(*self._keys).agg(*sum_exprs)

        return self._apply_once(delivery_id, batch_df, sum_by_key)

    def upsert(self, delivery_id: str, batch_df: DataFrame) -> bool:
        """Upsert the batch, replacing rows with matching keys and inserting the rest.

        The batch must have one row per key. Returns False if it was already applied.
        """

        def upsert_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            join_condition = [
                target_df[key].eqNullSafe(source_df[key]) for key in self._keys
            ]
            return target_df.join(source_df, join_condition, "left_anti").unionByName(
                source_df
            )

        return self._apply_once(delivery_id, batch_df, upsert_by_key)

    def _apply_once(
        self,
        delivery_id: str,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        marker = f"delivery-{quote(delivery_id, safe='')}"
        self._publish_staged()
        if folders.exists(self._spark, f"{self._applied}/{marker}"):
            return False
        batch_df = batch_df.select(*self._schema.names).to(self._schema)
        if self._is_new():
            # The initial load skips staging: there is no data to lose, so a retry can safely overwrite.
            write_parquet(batch_df, self._rows, self._folder_per, rebalance=True)
            folders.mark(self._spark, f"{self._applied}/{marker}")
            return True
        with held(batch_df, compact=True):
            write_parquet(merge_fn(self._touched_by(batch_df), batch_df), self._staged)
        folders.mark(self._spark, f"{self._ready}/{marker}")
        self._publish_staged()
        return True

    def _is_new(self) -> bool:
        return not any(folders.list_entry_names(self._spark, self._applied))

    def _touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Read the partitions affected by the batch, collecting one value per partition to the driver.

        Values are collected as strings because Python dates cannot represent some years and can shift
        when converted back to Spark.
        """
        if not self._folder_per:
            return self.read()
        partition_col = col(self._folder_per).cast("string")
        values = [
            value for (value,) in batch_df.select(partition_col).distinct().collect()
        ]
        return self.read().filter(
            partition_col.isin(values) | (partition_col.isNull() & lit(None in values))
        )

    def _publish_staged(self) -> None:
        for marker in folders.list_entry_names(self._spark, self._ready):
            if not folders.exists(self._spark, f"{self._applied}/{marker}"):
                staged_df = read_parquet(self._spark, self._staged, self._schema)
                write_parquet(
                    staged_df,
                    self._rows,
                    self._folder_per,
                    rebalance=True,
                    keep_other_folders=True,
                )
                folders.mark(self._spark, f"{self._applied}/{marker}")
