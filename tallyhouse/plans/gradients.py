"""Reduce and distribute the gradient vectors sent by workers in each training round."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.gradients import combine_gradients, sum_gradients
from tallyhouse.operators import collectives
from tallyhouse.sources.tables import GRADIENTS
from tallyhouse.sources.workspace import new_scratch_dir

WITH_ROUNDS_SQL = """
WITH sent AS (
    SELECT DISTINCT ON (round_id, worker) * FROM gradients
), audit AS (
    SELECT round_id, count(*) AS num_workers, bool_or(worker = 0) AS has_root,
           min(len(gradient))::INT AS min_length, max(len(gradient))::INT AS max_length,
           count(*) FILTER (gradient IS NULL OR list_count(gradient) < len(gradient)) AS num_broken,
           num_broken = 0 AND min_length = max_length AS is_sound
    FROM sent
    GROUP BY round_id
), places AS (
    SELECT round_id, place, sum(element) AS total, max(element) AS highest, avg(element) AS mean,
           if(isnan(highest), highest, min(element)) AS lowest
    FROM (SELECT round_id, generate_subscripts(gradient, 1) AS place, unnest(gradient) AS element FROM sent)
    GROUP BY round_id, place
), reduced AS (
    SELECT round_id, num_workers,
           coalesce(list(total ORDER BY place) FILTER (place IS NOT NULL), []) AS gradient_sum,
           coalesce(list(lowest ORDER BY place) FILTER (place IS NOT NULL), []) AS gradient_min,
           coalesce(list(highest ORDER BY place) FILTER (place IS NOT NULL), []) AS gradient_max,
           coalesce(list(mean ORDER BY place) FILTER (place IS NOT NULL), []) AS gradient_mean
    FROM audit LEFT JOIN places USING (round_id)
    WHERE is_sound
    GROUP BY round_id, num_workers
)"""


def gradient_round_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each training round's gradients can be reduced.

    The result shows why the reductions reject a round: a null vector, a null element or mismatched lengths.
    """
    return collectives.audit_rounds(GRADIENTS.read(spark, data_dir))


GRADIENT_ROUND_AUDIT_SQL = f"{WITH_ROUNDS_SQL} SELECT * FROM audit"


def gradient_reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise gradient sum for each valid training round.

    A NaN affects only its own position. Invalid rounds are dropped; their count and the location where
    they are listed are logged.
    """
    return sum_gradients(
        spark, GRADIENTS.location(data_dir), new_scratch_dir(spark, "gradient-sums")
    ).rows


GRADIENT_REDUCE_SUM_SQL = (
    f"{WITH_ROUNDS_SQL} SELECT round_id, num_workers, gradient_sum FROM reduced"
)


def gradient_reduce_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise min, max and mean gradient for each valid training round.

    A wide range at any position indicates a worker diverging from the others. A NaN propagates to its
    position in all three results.
    """
    reduce_ops = {
        "gradient_min": collectives.MIN,
        "gradient_max": collectives.MAX,
        "gradient_mean": collectives.MEAN,
    }
    result = combine_gradients(
        spark,
        GRADIENTS.location(data_dir),
        new_scratch_dir(spark, "gradient-stats"),
        reduce_ops,
    )
    return result.rows.drop("num_workers")


GRADIENT_REDUCE_STATS_SQL = f"{WITH_ROUNDS_SQL} SELECT round_id, gradient_min, gradient_max, gradient_mean FROM reduced"


def gradient_from_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcast the root's gradient to every worker in its training round.

    The root is worker 0, and its gradient is not validated. Rounds without a root produce no rows.
    """
    return collectives.broadcast_from_root(GRADIENTS.read(spark, data_dir))


GRADIENT_FROM_ROOT_SQL = f"""{WITH_ROUNDS_SQL}
SELECT round_id, sent.worker, root.gradient AS root_gradient
FROM sent JOIN sent AS root USING (round_id)
WHERE root.worker = 0
"""


def gradient_allreduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-reduce each training round's gradients, so every worker receives the element-wise sum.

    This lets all workers apply the same update. Invalid rounds produce no rows.
    """
    sums_df = gradient_reduce_sum(spark, data_dir).drop("num_workers")
    return collectives.replicate_to_workers(sums_df, GRADIENTS.read(spark, data_dir))


GRADIENT_ALLREDUCE_SQL = f"""{WITH_ROUNDS_SQL}
SELECT round_id, worker, gradient_sum FROM sent JOIN reduced USING (round_id)
"""


def gradient_chunk_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each training round's gradient sum into one chunk per worker (reduce-scatter).

    This avoids sending a very long vector to a single recipient. The last chunk includes the remainder,
    so the others are empty if there are fewer elements than workers.
    """
    return collectives.split_into_chunks(
        gradient_reduce_sum(spark, data_dir), "gradient_sum", "chunk_sum"
    )


GRADIENT_CHUNK_SUMS_SQL = f"""{WITH_ROUNDS_SQL}, chunks AS (
    SELECT *, unnest(range(num_workers)) AS number, len(gradient_sum) // num_workers AS size FROM reduced
)
SELECT round_id, number::INT AS chunk, (number * size)::INT AS first_position,
       gradient_sum[number * size + 1:if(number = num_workers - 1, len(gradient_sum), (number + 1) * size)] AS chunk_sum
FROM chunks
"""
