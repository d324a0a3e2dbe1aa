"""Expressions over numeric arrays."""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    exists,
    lit,
    struct,
    when,
)


def is_finite_vector(column: str, width: int) -> Column:
    """Return whether the array consists of exactly ``width`` finite, non-null values. Never returns null."""
    # ``array_contains`` returns null if there is no match and the array contains a null, and NaN sorts
    # above infinity. Together these checks cover every element without an interpreted ``forall``.
    no_null_or_neg_inf = ~array_contains(column, lit(-math.inf).cast("float"))
    no_nan_or_pos_inf = array_max(column) < math.inf
    return coalesce(
        (array_size(column) == width) & no_null_or_neg_inf & no_nan_or_pos_inf,
        lit(False),
    )


def has_null_element(column: str) -> Column:
    """Return whether the array contains a null, or null if the array itself is null."""
    return exists(column, lambda value: value.isNull())


def one_hot(index: Column, width: Column) -> Column:
    """One-hot encode a zero-based ``index`` as an array of length ``width``; all zeros if ``index >= width``."""
    zero = lit(0)
    encoded = concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, width - index - 1)
    )
    return when(index < width, encoded).otherwise(array_repeat(zero, width))


def sparse_vector(width: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending ``indices`` and their ``values``.

    Spark has no function or cast for this, but an identity Arrow UDF can return the underlying struct as a VectorUDT.
    The batches pass through Python unchanged, so no numbers are converted to or from strings.
    """
    fields = {"type": lit(0), "size": lit(width), "indices": indices, "values": values}
    vector_struct = struct(*(field.alias(name) for name, field in fields.items()))
    typed_struct = vector_struct.cast(VectorUDT.sqlType().simpleString())
    return arrow_udf(lambda batch: batch, VectorUDT())(typed_struct)
