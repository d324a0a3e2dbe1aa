"""Jobs that aggregate worker gradients for each training round."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.collectives import SUM, ReduceOp, reduce_rounds
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.parquet import publish_parquet
from tallyhouse.sources.tables import GRADIENTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CombinedRounds:
    """Valid rounds with their aggregated vectors, and the ids of rejected rounds."""

    rows: DataFrame
    refused: DataFrame


def combine_gradients(
    spark: SparkSession, gradients: str, output: str, ops: Mapping[str, ReduceOp]
) -> CombinedRounds:
    """Write one vector per round and named reduce operation. Invalid rounds go to the ``is_sound=false`` partition."""
    require_disjoint_paths(spark, [gradients], [output])
    gradients_df = spark.read.schema(GRADIENTS.schema).parquet(gradients)
    reduced_df = publish_parquet(reduce_rounds(gradients_df, ops), output, "is_sound")
    rejected_df = reduced_df.filter(~col("is_sound")).select("round_id", "num_workers")
    log.info(
        "%d unsound rounds refused; they are listed in %s/is_sound=false",
        rejected_df.count(),
        output,
    )
    return CombinedRounds(reduced_df.filter("is_sound").drop("is_sound"), rejected_df)


def sum_gradients(spark: SparkSession, gradients: str, output: str) -> CombinedRounds:
    """Write each valid round's element-wise sum as ``gradient_sum``, and list the invalid rounds."""
    return combine_gradients(spark, gradients, output, {"gradient_sum": SUM})
