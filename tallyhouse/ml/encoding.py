"""Encode categorical and numeric columns as sparse feature vectors.

The vector holds the one-hot encoding of each categorical column, most frequent category first,
followed by the numeric columns. A null or unseen category is encoded as all zeros.

Fitting builds no vectors, because an indicator's mean and standard deviation follow from its count.
The fitted encoding is a lookup table applied with joins, so columns may have any cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    nvl2,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.vectors import one_hot, sparse_vector
from tallyhouse.operators.categories import unpivot_categories, frequency_order
from tallyhouse.operators.joins import fits_broadcast, join_per_key
from tallyhouse.operators.running_totals import with_row_number
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.tables import create_literal_df

FEATURES = "features"
_LAYOUT_SCHEMA = "categories array<string>, numbers array<string>, widths map<string,bigint>, num_records bigint"


@dataclass(frozen=True)
class FeatureEncoding:
    """An encoding fitted by ``fit_encoding``, applicable to any DataFrame with the same columns.

    ``slots`` has one row per vector position: ``slot``, its source ``column_name``, its ``category``
    (null for a numeric column), its ``category_index`` within the column, and its ``feature_mean``
    and sample ``feature_std``. ``widths`` maps each column to its number of slots.
    """

    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    slots: DataFrame
    widths: Mapping[str, int]
    num_records: int

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    def one_hot(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per record and categorical column, with the category index and one-hot encoding.

        A null or unseen category gets index ``width`` and is encoded as all zeros.
        """
        lookup = self.slots.select("column_name", "category", "category_index")
        width = coalesce(
            *(
                when(col("column_name") == name, self.widths[name])
                for name in self.categories
            )
        )
        unpivoted_df = unpivot_categories(df, self.categories, keep=[key]).withColumn(
            "width", width
        )
        return (
            join_per_key(unpivoted_df, lookup, ["column_name", "category"], "left")
            .select(
                key,
                "column_name",
                coalesce("category_index", "width").alias("category_index"),
                "width",
            )
            .withColumn("one_hot", one_hot(col("category_index"), col("width")))
        )

    def as_lists(self, df: DataFrame, key: str, *, scaled: bool) -> DataFrame:
        """Return each record's vector as plain columns: ``width``, non-zero ``slots`` and their ``slot_values``.

        If ``scaled``, values are divided by their slot's standard deviation, and constant slots become 0.
        """
        encoded_df = self._encode(df, scaled)
        return encoded_df.select(
            key, lit(self.width).alias("width"), "slots", "slot_values"
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the scaled MLlib vector ``features`` and ``num_unknown``, the count of null or unseen categories.

        Supports streaming DataFrames. Null numeric values are treated as 0.
        """
        vector = sparse_vector(self.width, col("slots"), col("slot_values"))
        return (
            self._encode(df, scaled=True)
            .withColumn(FEATURES, vector)
            .drop("slots", "slot_values")
        )

    def _encode(self, df: DataFrame, scaled: bool) -> DataFrame:
        divisor = col("feature_std") if scaled else lit(1.0)
        slots_df = self.slots.select(
            "column_name", "category", "slot", divisor.alias("divisor")
        )
        can_broadcast = fits_broadcast(slots_df)
        joined_df, entries = df, []
        for name in self.categories:
            slot, value = f"`_slot_{name}`", f"`_value_{name}`"
            lookup = slots_df.filter(col("column_name") == name)
            lookup = lookup.selectExpr(
                f"category AS `{name}`",
                f"slot AS {slot}",
                f"try_divide(1, divisor) AS {value}",
            )
            if can_broadcast:
                joined_df = joined_df.join(broadcast(lookup), name, "left")
            else:
                joined_df = join_per_key(joined_df, lookup, [name], "left")
            entries.append((slot, value))
        num_unknown_sql = " + ".join(
            ["0", *(f"int({slot} IS NULL)" for slot, _ in entries)]
        )
        numeric_slots = (
            slots_df.filter("category IS NULL AND divisor > 0")
            .select("slot", "column_name", "divisor")
            .collect()
        )
        entries += [
            (slot, f"`{name}` / double('{scale}')")
            for slot, name, scale in sorted(numeric_slots)
        ]
        # Use a sentinel with array_remove, which supports codegen; an array filter would be interpreted.
        slots_sql = ", ".join(
            f"if({value} <> 0, {slot}, -1)" for slot, value in entries
        )
        values_sql = ", ".join(f"coalesce({value}, 0)" for _, value in entries)
        return joined_df.selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"{num_unknown_sql} AS num_unknown",
            f"array_remove(array({slots_sql}), -1) AS slots",
            f"array_remove(array({values_sql}), 0D) AS slot_values",
        )

    def store(self, path: str) -> None:
        """Write the slots and the column layout as two Parquet tables under the directory ``path``."""
        layout = [(self.categories, self.numbers, dict(self.widths), self.num_records)]
        write_parquet(self.slots, f"{path}/slots.parquet")
        write_parquet(
            create_literal_df(self.slots.sparkSession, layout, _LAYOUT_SCHEMA),
            f"{path}/layout.parquet",
        )


def load_encoding(spark: SparkSession, path: str) -> FeatureEncoding:
    """Load an encoding saved by ``FeatureEncoding.store``. The slots are re-read from ``path`` on each use."""
    categorical_cols, numeric_cols, widths, num_records = (
        spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout.parquet").first()
    )
    slots = spark.read.parquet(f"{path}/slots.parquet")
    return FeatureEncoding(
        tuple(categorical_cols), tuple(numeric_cols), slots, widths, num_records
    )


def fit_encoding(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str] = ()
) -> FeatureEncoding:
    """Fit vocabularies and standard deviations on ``df``. The ``numeric_cols`` must not contain nulls."""
    columns = [*categorical_cols, *numeric_cols]
    # Nulls are counted too, so that each column's counts sum to the record count. They sort last.
    order = [isnull("category"), *frequency_order()]
    stats = with_row_number(
        _compute_column_stats(df, categorical_cols, numeric_cols),
        ["place"],
        order,
        "category_index",
    )
    is_slot = isnotnull("category") | (col("place") >= len(categorical_cols))

    widths, num_records = dict.fromkeys(columns, 0), 0
    for col_index, width, count in (
        stats.groupBy("place").agg(count_if(is_slot), F.sum("num_records")).collect()
    ):
        widths[columns[col_index]], num_records = width, count

    slot_offsets = lit([0, *accumulate(widths.values())])
    indicator_mean, indicator_std = _indicator_moments(num_records)
    slots = stats.filter(is_slot).select(
        (slot_offsets[col("place")] + col("category_index")).alias("slot"),
        lit(columns)[col("place")].alias("column_name"),
        "category",
        "category_index",
        nvl2("category", indicator_mean, "mean").alias("feature_mean"),
        nvl2("category", indicator_std, "std").alias("feature_std"),
    )
    return FeatureEncoding(
        tuple(categorical_cols), tuple(numeric_cols), slots, widths, num_records
    )


def _compute_column_stats(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row of statistics per category and per numeric column; ``place`` is the column index."""
    record_count = F.count("*").alias("num_records")
    categories = array(
        *(col(f"`{name}`").cast("string") for name in categorical_cols)
    ).cast("array<string>")
    stats = (
        df.select(posexplode(categories).alias("place", "category"))
        .groupBy("place", "category")
        .agg(record_count)
    )
    stats = stats.withColumns(dict.fromkeys(("mean", "std"), lit(None).cast("double")))
    if not numeric_cols:
        return stats
    moments = array(
        *(_moments(col(f"`{name}`").cast("double")) for name in numeric_cols)
    ).alias("moments")
    return stats.union(
        df.agg(record_count, moments)
        .filter(col("num_records") > 0)
        .select("num_records", posexplode("moments").alias("place", "own"))
        .select(col("place") + len(categorical_cols), lit(None), "num_records", "own.*")
    )


def _moments(column: Column) -> Column:
    """Return a struct of a numeric column's ``mean`` and sample standard deviation ``std``."""
    # Merging partial variances adds floating-point error that depends on the file layout, even for a constant column.
    rounded_std = format_string("%.11e", stddev_samp(column)).try_cast("double")
    std = when(F.min(column) < F.max(column), rounded_std).otherwise(0.0)
    return struct(avg(column).alias("mean"), std.alias("std"))


def _indicator_moments(num_records: int) -> tuple[Column, Column]:
    """Derive the mean and sample standard deviation of a 0/1 indicator from its category count."""
    category_count = col("num_records")
    mean = category_count / max(num_records, 1)
    return mean, sqrt(mean * (num_records - category_count) / max(num_records - 1, 1))
