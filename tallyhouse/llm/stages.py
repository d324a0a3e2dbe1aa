"""Run a resumable pipeline that materialises each stage, so a rerun only repeats incomplete or stale stages.

Each stage attempt writes to a new ``<output>/<number>-<name>/attempt-<k>``. On success, it gets a completion
marker containing a fingerprint of its input files. Output from failed attempts, and output built from
different input files, is ignored and never deleted.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from tallyhouse.llm.corpus import DOCUMENTS, materialise_at
from tallyhouse.sources.folders import exists, mark, require_disjoint_paths
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _fingerprint(spark: SparkSession, locations: list[str]) -> str:
    """Hash the paths, sizes and modification times of all data files under ``locations``, without reading them."""
    files = spark.read.load(locations, format="binaryFile", recursiveFileLookup=True)
    combined_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(zeroifnull(combined_hash))).first()[0]


def _resolve_attempt_path(spark: SparkSession, stage_dir: str, marker: str) -> str:
    attempt_paths = (f"{stage_dir}/attempt-{attempt}" for attempt in count(1))
    return next(
        path
        for path in attempt_paths
        if exists(spark, f"{path}/{marker}") or not exists(spark, path)
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str,
    side_tables: Mapping[str, Sequence[Table]] | None = None,
) -> DataFrame:
    """Run named stages on the ``documents`` in ``data_dir``, log each row count, and return the final result.

    ``side_tables`` maps a stage name to the additional tables it reads from ``data_dir``. A completed stage is
    reused as long as the files of its side tables and input documents are unchanged. Otherwise it reruns, along
    with all downstream stages. Code changes are not detected: rename the stage to force a rerun.
    """
    require_disjoint_paths(spark, [f"{data_dir}/*.parquet"], [output])
    docs = DOCUMENTS.read(spark, data_dir)
    location = DOCUMENTS.location(data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        inputs = [
            location,
            *(table.location(data_dir) for table in (side_tables or {}).get(name, ())),
        ]
        marker = f"_FINISHED-{_fingerprint(spark, inputs)}"
        location = _resolve_attempt_path(
            spark, f"{output}/{stage_number}-{name}", marker
        )
        if not exists(spark, location):
            materialise_at(stage(spark, docs, data_dir), location)
            mark(spark, f"{location}/{marker}")
        docs = spark.read.parquet(location)
        if log.isEnabledFor(logging.INFO):
            log.info("%d documents after %s, in %s", docs.count(), name, location)
    return docs
