"""UDF wrappers for custom Python rules that built-in functions cannot express."""

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ValueRule = Callable[[Any], Any]
BatchRule = Callable[[pd.Series], pd.Series | Sequence[Any]]


def per_value(rule: ValueRule, column: str, return_type: str = "string") -> Column:
    """Apply ``rule`` to each value, including nulls (passed as None) and NaN.

    Values are transferred in Arrow batches, avoiding the per-row serialisation of a plain UDF.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_rule(values: pa.Array) -> pa.Array:
        return pa.array([rule(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(apply_rule, return_type)(column)


def per_batch(rule: BatchRule, column: str, return_type: str = "string") -> Column:
    """Apply ``rule`` as a pandas UDF. It receives a Series and must return one result per value.

    Numeric nulls are passed as NaN. Spark determines the batch boundaries, so a result must not
    depend on the other values in its batch.
    """

    def apply_rule(values: pd.Series) -> pd.Series:
        return pd.Series(rule(values))

    return pandas_udf(apply_rule, return_type)(column)
