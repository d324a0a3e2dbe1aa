"""Test Hilbert curve indexing, shard balance, and data skipping for filters on any dimension."""

import random
from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import DOCUMENTS
from tallyhouse.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import collect_rows
from tests.llm.corpora import (
    as_dicts,
    documents,
    make_document_rows,
    make_edge_case_rows,
    same_rows,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_index_is_bijective_and_preserves_locality(spark, dimensions, bits):
    grid = create_literal_df(
        spark, zip(product(range(2**bits), repeat=dimensions)), "cell array<int>"
    )
    indexes, path = zip(
        *sorted(
            collect_rows(
                grid.select(hilbert_index(col("cell"), dimensions, bits), "cell")
            )
        )
    )
    assert indexes == tuple(range(2 ** (bits * dimensions)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))
    subcubes = {
        (index >> dimensions, *(x >> 1 for x in cell))
        for index, cell in enumerate(path)
    }
    assert len(subcubes) == len(path) >> dimensions


def test_shards_are_balanced_contiguous_hilbert_ranges(
    spark, sample_dir, tmp_path, many_partitions
):
    rows = (
        read_sample_rows(sample_dir)
        + make_edge_case_rows()
        + [(7, "a crowded cell", "en", "src0", 14)] * 500
    )
    documents(spark, rows).write.parquet(DOCUMENTS.location(tmp_path))
    sharded_rows = sorted(
        as_dicts(queries.hilbert_shards(spark, str(tmp_path))),
        key=lambda row: (row["shard"], row["slot"]),
    )
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert list(slots_by_shard) == list(range(24))
    assert all(
        slots == list(range(len(slots))) and len(slots) - len(rows) // 24 in (0, 1)
        for slots in slots_by_shard.values()
    )
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(sharded_rows))
    encoded_texts = [(row[0], (row[1] or "").encode()) for row in rows]
    actual_metadata = [
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    ]
    assert same_rows(
        actual_metadata,
        [(doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded_texts],
    )


def test_filters_on_any_dimension_skip_most_shards_regardless_of_input_partitioning(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [
        (i, rng.expovariate(1) ** 4, f"site{rng.randrange(1000):04}")
        for i in range(6400)
    ]
    df = create_literal_df(spark, rows, "doc_id int, length double, site string")
    sharded_df = assign_shards(df, ["length", "site"], 64)
    assert same_rows(
        collect_rows(sharded_df),
        collect_rows(assign_shards(df.repartition(7), ["length", "site"], 64)),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["length", "site"]
    )
    assert {row["num_rows"] for row in as_dicts(bounds)} == {100}
    assert bounds.filter("0.5 BETWEEN min_length AND max_length").count() <= 16
    assert bounds.filter("'site0300' BETWEEN min_site AND max_site").count() <= 16


def test_assign_shards_handles_few_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, make_document_rows(["a", None, ""])),
        "shard",
        "slot",
        "curve_index",
        "axis",
        "n",
    )
    sharded_df = assign_shards(docs, ["n_chars", "count"], 24)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert sorted(collect_rows(sharded_df.select("shard", "slot", "text"))) == [
        (0, 0, None),
        (8, 0, ""),
        (16, 0, "a"),
    ]


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), ["lang"], 24).count() == 0
