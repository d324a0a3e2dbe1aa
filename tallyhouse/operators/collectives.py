"""Reduce, broadcast and all-reduce over a log of (round_id, worker, gradient) rows.

Duplicate rows are counted once. A training round is valid (``is_sound``) if all its gradients
are non-null, have the same length and contain no null elements.

No step collects a whole round. Vectors are split into segments and tree-reduced, a few workers
at a time and in worker order, so results are bitwise reproducible.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.functions.vectors import has_null_element

ROOT_WORKER = 0
# A tree node holds at most FAN_IN * SEGMENT_LENGTH doubles (1 MiB) per reduce op.
FAN_IN = 64
SEGMENT_LENGTH = 2048
# Results are replicated once per worker group so that separate tasks can process the groups.
WORKER_GROUP_SIZE = 8192


@dataclass(frozen=True)
class ReduceOp:
    """An element-wise reduction across the workers' vectors.

    ``combine`` must be associative. ``finish`` receives the reduced element and the number of workers.
    """

    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column, Column], Column] | None = None


SUM = ReduceOp(lambda left, right: left + right)
MEAN = ReduceOp(SUM.combine, lambda total, num_workers: total / num_workers)
# Spark sorts NaN above every number, so greatest propagates it but least does not. MIN negates to propagate it too.
MAX = ReduceOp(lambda left, right: greatest(left, right))
MIN = ReduceOp(lambda left, right: -greatest(-left, -right))


def _is_invalid_gradient() -> Column:
    return coalesce(has_null_element("gradient"), lit(True))


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return floor(dividend / divisor)


def audit_rounds(gradients: DataFrame) -> DataFrame:
    """Report each round's worker count, vector lengths, invalid vector count and validity. No vector is shuffled."""
    workers = gradients.select(
        "round_id",
        "worker",
        array_size("gradient").alias("length"),
        _is_invalid_gradient().alias("is_broken"),
    ).distinct()
    audit_df = workers.groupBy("round_id").agg(
        count("*").alias("num_workers"),
        bool_or(col("worker") == ROOT_WORKER).alias("has_root"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        count_if("is_broken").alias("num_broken"),
    )
    return audit_df.withColumn(
        "is_sound", (col("num_broken") == 0) & (col("min_length") == col("max_length"))
    )


def reduce_rounds(
    gradients: DataFrame,
    ops: Mapping[str, ReduceOp],
    *,
    fan_in: int = FAN_IN,
    segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Reduce each round to one row with ``is_sound``, ``num_workers`` and a vector for each entry in ``ops``.

    Invalid rounds get null vectors. The input is shuffled once; later stages shuffle only partially
    reduced vectors. An initial scan of the worker ID range determines the tree depth.
    """
    if fan_in < 2 or segment_length < 1:
        raise ValueError("fan_in must be at least 2 and segment_length at least 1")
    min_worker, max_worker = gradients.agg(
        zeroifnull(F.min("worker")), zeroifnull(F.max("worker"))
    ).first()
    nodes = _reduce_tree_level(
        _build_leaf_nodes(gradients, min_worker, segment_length),
        ops,
        dict.fromkeys(ops, "values"),
        fan_in,
    )
    workers_per_node = fan_in
    while workers_per_node <= max_worker - min_worker:
        nodes = _reduce_tree_level(nodes, ops, {name: name for name in ops}, fan_in)
        workers_per_node *= fan_in
    return _concat_segments(nodes, ops)


def _build_leaf_nodes(
    gradients: DataFrame, min_worker: int, segment_length: int
) -> DataFrame:
    """Build one leaf node per segment of each vector. Null and empty vectors still get one segment."""
    length = array_size("gradient")
    last_position = greatest(length - 1, lit(0))
    segments = gradients.select(
        "round_id",
        "gradient",
        (col("worker").cast("bigint") - min_worker).alias("node"),
        lit(1).cast("bigint").alias("num_workers"),
        length.alias("min_length"),
        length.alias("max_length"),
        explode(sequence(lit(0), last_position, lit(segment_length))).alias("segment"),
    )
    return (
        segments.withColumn(
            "gradient", F.slice("gradient", col("segment") + 1, segment_length)
        )
        .withColumn("is_broken", _is_invalid_gradient())
        .withColumnRenamed("gradient", "values")
    )


def _validity_aggregates() -> list[Column]:
    return [
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        bool_or("is_broken").alias("is_broken"),
    ]


def _reduce_tree_level(
    nodes: DataFrame,
    ops: Mapping[str, ReduceOp],
    input_cols: Mapping[str, str],
    fan_in: int,
) -> DataFrame:
    """Reduce ``nodes`` into their parents. ``input_cols`` maps each op name to the column it reads."""
    # collect_set deduplicates rows both before and after the shuffle.
    child = struct("node", "num_workers", *sorted(set(input_cols.values())))
    parents = nodes.groupBy(
        "round_id", "segment", _floor_div(col("node"), fan_in).alias("parent")
    ).agg(sort_array(collect_set(child)).alias("children"), *_validity_aggregates())
    children = col("children")
    reduced = {
        name: _reduce_vectors(children[input_cols[name]], op)
        for name, op in ops.items()
    }
    num_workers = aggregate(children["num_workers"], lit(0).cast("bigint"), SUM.combine)
    return parents.withColumns(
        {"node": col("parent"), "num_workers": num_workers, **reduced}
    ).drop("parent", "children")


def _reduce_vectors(vectors: Column, op: ReduceOp) -> Column:
    def merge(acc: Column, vector: Column) -> Column:
        return zip_with(acc, vector, lambda left, right: op.combine(left, right))

    return aggregate(F.slice(vectors, 2, size(vectors)), vectors[0], merge)


def _concat_segments(roots: DataFrame, ops: Mapping[str, ReduceOp]) -> DataFrame:
    rounds = roots.groupBy("round_id").agg(
        sort_array(collect_list(struct("segment", *ops))).alias("segments"),
        F.max("num_workers").alias("num_workers"),
        *_validity_aggregates(),
    )
    is_valid = ~col("is_broken") & (col("min_length") == col("max_length"))

    def assemble_vector(name: str, op: ReduceOp) -> Column:
        vector = flatten(col("segments")[name])
        if op.finish:
            vector = transform(
                vector, lambda element: op.finish(element, col("num_workers"))
            )
        return when(is_valid, vector).alias(name)

    vectors = [assemble_vector(name, op) for name, op in ops.items()]
    return rounds.select(
        "round_id", is_valid.alias("is_sound"), "num_workers", *vectors
    )


def replicate_to_workers(round_results: DataFrame, gradients: DataFrame) -> DataFrame:
    """Replicate each round's single row in ``round_results`` to every worker of that round in ``gradients``."""
    group_id = _floor_div(col("worker"), WORKER_GROUP_SIZE)
    groups = gradients.groupBy("round_id", group_id.alias("_team")).agg(
        collect_set("worker").alias("_workers")
    )
    # Most rounds have only worker group 0, so the scan for additional groups can skip most files.
    extra_groups = (
        gradients.filter(~col("worker").between(0, WORKER_GROUP_SIZE - 1))
        .groupBy("round_id")
        .agg(collect_set(group_id).alias("_further"))
    )
    replicated_df = round_results.join(
        extra_groups.hint("merge"), "round_id", "left"
    ).select(
        *round_results.columns,
        explode(array_append(coalesce("_further", array()), 0)).alias("_team"),
    )
    payload_cols = [name for name in round_results.columns if name != "round_id"]
    joined_df = groups.join(replicated_df.hint("merge"), ["round_id", "_team"])
    return joined_df.select(
        "round_id", explode("_workers").alias("worker"), *payload_cols
    )


def broadcast_from_root(gradients: DataFrame) -> DataFrame:
    """Copy the root worker's gradient, unchanged, to every worker in its round. Rounds without a root are dropped."""
    roots = gradients.filter(col("worker") == ROOT_WORKER).dropDuplicates(["round_id"])
    return replicate_to_workers(
        roots.select("round_id", col("gradient").alias("root_gradient")), gradients
    )


def split_into_chunks(
    reduced_df: DataFrame, vector_col: str, chunk_col: str
) -> DataFrame:
    """Split each round's ``vector_col`` into ``num_workers`` equal chunks, adding any remainder to the last."""
    last_chunk = col("num_workers") - 1
    chunk_size = _floor_div(size(vector_col), col("num_workers"))
    first_position = (col("chunk") * chunk_size).cast("int")
    length = (
        when(col("chunk") < last_chunk, chunk_size)
        .otherwise(size(vector_col) - first_position)
        .cast("int")
    )
    group_start = col("_team")
    return (
        reduced_df.withColumn(
            "_team", explode(sequence(lit(0), last_chunk, lit(WORKER_GROUP_SIZE)))
        )
        .repartition("round_id", "_team")
        .withColumn(
            "chunk",
            explode(
                sequence(
                    group_start, least(group_start + WORKER_GROUP_SIZE - 1, last_chunk)
                )
            ),
        )
        .select(
            "round_id",
            col("chunk").cast("int"),
            first_position.alias("first_position"),
            F.slice(vector_col, first_position + 1, length).alias(chunk_col),
        )
    )
