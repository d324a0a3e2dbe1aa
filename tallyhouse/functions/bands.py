"""Named ranges of a number, such as fare tiers or distance categories."""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when


@dataclass(frozen=True)
class Bands:
    """Rising ``cuts`` that divide the number line into ranges, and one name for each range.

    A value that equals a cut belongs to the higher range. Null and NaN get the name
    ``missing``, or the last name if there is none.
    """

    cuts: Sequence[float]
    names: Sequence[str]
    missing: str | None = None

    def __post_init__(self) -> None:
        if not self.cuts or len(self.names) != len(self.cuts) + 1:
            raise ValueError("bands need at least one cut, and one name more than cuts")
        if not all(low < high for low, high in pairwise(self.cuts)):
            raise ValueError(f"cuts must rise strictly: {self.cuts}")

    @property
    def _missing_name(self) -> str:
        return self.names[-1] if self.missing is None else self.missing

    def of(self, column: str) -> Column:
        """The band name as a built-in expression: the fastest of the three forms."""
        value = col(column)
        band = when(value.isNull() | isnan(value), self._missing_name)
        for cut, name in zip(self.cuts, self.names):
            band = band.when(value < cut, name)
        return band.otherwise(self.names[-1])

    def value_rule(self) -> Callable[[float | None], str]:
        """The same banding as Python code for one value."""
        cuts = self.cuts
        names = self.names
        missing = self._missing_name

        def band(value: float | None) -> str:
            return (
                missing
                if value is None or math.isnan(value)
                else names[bisect_right(cuts, value)]
            )

        return band

    def batch_rule(self) -> Callable[[pd.Series], pd.Series]:
        """The same banding as vectorised code for many values."""
        cuts = self.cuts
        names = np.array(self.names, dtype=object)
        missing = self._missing_name

        def band(values: pd.Series) -> pd.Series:
            found = names[np.searchsorted(cuts, values, side="right")]
            return pd.Series(found, index=values.index).mask(values.isna(), missing)

        return band
