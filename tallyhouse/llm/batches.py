"""Compute columns in Python, processing Arrow batches in small slices to bound worker memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import temp_column_name

# With larger slices, temporary arrays would be released to the OS and page-faulted back in for every slice.
_SLICE_BYTES = 128 * 1024
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SliceFunction = Callable[[pa.Array], Mapping[str, Sequence]]


def iter_slices(values: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` bytes without splitting any value.

    Supports strings, numeric lists, and structs whose first field is one of those types.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    if pa.types.is_list(payload.type):
        byte_lengths = 8 * pc.list_value_length(payload).to_numpy().astype(np.int64)
    else:
        byte_lengths = pc.binary_length(payload).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(byte_lengths) - byte_lengths) // target_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def _limit_arrow_batch_size(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, str(2 * 1024 * 1024)))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_slice_fn: Callable[[], SliceFunction],
) -> DataFrame:
    """Add the columns in ``schema``, computed by an Arrow UDF from ``input_col``, which must not be null.

    ``make_slice_fn`` runs once per task. The function it returns processes one slice at a time, so its
    memory use is independent of Spark's Arrow batch size. Those batches are buffered several times
    off-heap, so their size is lowered to 2 MiB unless the session already configures it.
    """
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = make_slice_fn()
        for batch in batches:
            for columns in map(slice_fn, iter_slices(batch, _SLICE_BYTES)):
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # explode blocks predicate pushdown, so downstream filters do not make Spark evaluate the UDF twice.
    result_col = temp_column_name()
    computed_df = df.withColumn(
        result_col, explode(array(arrow_udf(compute, output_schema)(input_col)))
    )
    return (
        computed_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def flat_map_slices(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_slice_fn: Callable[[], SliceFunction],
) -> DataFrame:
    """Like ``with_computed_columns``, but map each slice to any number of rows with only the columns in ``schema``."""
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_fn = make_slice_fn()
        for batch in batches:
            for columns in map(slice_fn, iter_slices(batch.column(0), _SLICE_BYTES)):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.select(input_col.alias("value")).mapInArrow(compute, output_schema)
