"""Cache a DataFrame for the duration of a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallyhouse.settings import overridden

_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def held(
    rows: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    *,
    compact: bool = False
) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` and unpersist on exit, even if the block raises.

    Lineage is preserved, so partitions lost with an executor are recomputed. If the DataFrame is
    already cached, it is left as is and not unpersisted.

    Spark caches an aggregate with one partition per shuffle partition, so every read runs that
    many tasks. With ``compact``, small partitions are coalesced first.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    with overridden(rows.sparkSession, _COALESCE_PARTITIONS_CONF if compact else {}):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
