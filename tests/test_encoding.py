"""Test feature encoding, in list and vector form, against the equivalent MLlib estimators."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from tallyhouse.functions.vectors import sparse_vector
from tallyhouse.ml.encoding import fit_encoding, load_encoding
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import assert_rows, get_physical_plan, collect_rows


def _build_mllib_pipeline(df, categorical_cols):
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "indicators")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=[*one_hot_cols, "size"], outputCol="assembled"),
            StandardScaler(inputCol="assembled", outputCol="features"),
        ]
    ).fit(df)


def _collect_sparse_vectors(encoded_df, vector_col):
    arrays = [
        (key, vector.toArray())
        for key, vector in encoded_df.select("id", vector_col).collect()
    ]
    return [
        (
            key,
            len(values),
            np.flatnonzero(values).tolist(),
            values[values != 0].tolist(),
        )
        for key, values in arrays
    ]


def test_encoding_matches_mllib_pipeline(spark):
    schema = "id int, colour string, size int"
    train_df = create_literal_df(
        spark,
        [(1, "red", 1), (2, "blue", 4), (3, "red", 0), (4, "amber", 9), (5, None, 2)],
        schema,
    )
    test_df = create_literal_df(
        spark,
        [(6, "blue", 3), (7, "amber", 0), (8, "unseen", -1), (9, None, 7)],
        schema,
    )
    encoding = fit_encoding(train_df, ["colour"], ["size"])
    mllib_df = _build_mllib_pipeline(train_df, ["colour"]).transform(test_df)

    actual_df = encoding.with_features(test_df).select(vector_to_array("features"))
    assert_rows(
        actual_df,
        collect_rows(mllib_df.select(vector_to_array("features"))),
        ordered=True,
    )
    assert_rows(
        encoding.as_lists(test_df, "id", scaled=False),
        _collect_sparse_vectors(mllib_df, "assembled"),
    )
    assert_rows(
        encoding.as_lists(test_df, "id", scaled=True),
        _collect_sparse_vectors(mllib_df, "features"),
    )


def test_encodes_full_vocabulary_above_broadcast_limit(spark, many_partitions):
    code_expr = "CASE id % 3 WHEN 0 THEN 'frequent' WHEN 1 THEN string(id) END AS code"
    df = spark.range(0, 3600, 1, 4).selectExpr(
        "id", code_expr, "string(id % 2) AS colour", "id % 5 AS size"
    )
    mllib_df = _build_mllib_pipeline(df, ["code", "colour"]).transform(df)
    with overridden(spark, {BROADCAST_LIMIT: "1000"}):
        encoding = fit_encoding(df, ["code", "colour"], ["size"])
        assert encoding.widths == {"code": 1201, "colour": 2, "size": 1}
        assert_rows(
            encoding.as_lists(df, "id", scaled=True),
            _collect_sparse_vectors(mllib_df, "features"),
        )


def test_save_load_round_trip_preserves_vectors_and_constant_categories(
    spark, tmp_path
):
    df = spark.range(9).selectExpr(
        "id", "nullif(string(id % 3), '0') AS code", "'x' AS same", "id / 7 AS size"
    )
    encoding = fit_encoding(df, ["code", "same"], ["size"])
    encoding.store(str(tmp_path))
    encoded_df = load_encoding(spark, str(tmp_path)).with_features(df)
    assert _collect_sparse_vectors(encoded_df, "features") == collect_rows(
        encoding.as_lists(df, "id", scaled=True)
    )
    assert_rows(
        encoded_df.select("id", "num_unknown"),
        [(key, int(key % 3 == 0)) for key in range(9)],
    )


def test_encodes_only_numeric_features_when_all_categories_are_null(spark):
    df = create_literal_df(spark, [(1, None, 3)], "id int, colour string, size int")
    encoding = fit_encoding(df, ["colour"], ["size"])
    assert collect_rows(encoding.as_lists(df, "id", scaled=False)) == [
        (1, 1, [0], [3.0])
    ]
    assert collect_rows(encoding.as_lists(df, "id", scaled=True)) == [(1, 1, [], [])]
    assert _collect_sparse_vectors(encoding.with_features(df), "features") == [
        (1, 1, [], [])
    ]


def test_sparse_vector_is_lossless_and_avoids_json_serialisation(spark):
    rows = [(1, 4, [0, 1, 3], [0.1 + 0.2, 5e-324, -np.inf]), (2, 4, [], [])]
    arrays_df = create_literal_df(
        spark, rows, "id int, width int, slots array<int>, amounts array<double>"
    ).repartition(2)
    vectors_df = arrays_df.withColumn(
        "features", sparse_vector(4, arrays_df.slots, arrays_df.amounts)
    )
    assert "json" not in get_physical_plan(vectors_df).lower()
    assert sorted(_collect_sparse_vectors(vectors_df, "features")) == rows
