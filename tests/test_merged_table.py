"""Tests that each batch is applied exactly once, even if a merge is interrupted at any step."""

import shutil
from datetime import date

import pytest

from tallyhouse.sources import folders, merged_table
from tallyhouse.sources.merged_table import UpsertTable
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import assert_rows

SCHEMA = "day date, shop string, sales bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)
FIRST_BATCH = [
    (MONDAY, "a", 1),
    (MONDAY, None, 2),
    (TUESDAY, "a", 4),
    (None, "a", 8),
    (None, "b", 16),
]
SECOND_BATCH = [(MONDAY, None, 100), (None, "a", 200), (FRIDAY, "a", 400)]
EXPECTED_MERGED_ROWS = [
    (MONDAY, "a", 1),
    (MONDAY, None, 102),
    (TUESDAY, "a", 4),
    (None, "a", 208),
    (None, "b", 16),
    (FRIDAY, "a", 400),
]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), SCHEMA, ["day", "shop"], "day")


@pytest.fixture
def delivery(spark):
    return lambda rows: create_literal_df(spark, rows, SCHEMA)


def _crash_before_step(monkeypatch, step):
    """Patch table and marker writes to raise ``SimulatedCrash`` before write number ``step`` (zero-based)."""
    completed_writes = []

    def inject_crash(write_fn):
        def wrapper(*args, **kwargs):
            if len(completed_writes) == step:
                raise SimulatedCrash
            completed_writes.append(write_fn(*args, **kwargs))

        return wrapper

    monkeypatch.setattr(
        merged_table, "write_parquet", inject_crash(merged_table.write_parquet)
    )
    monkeypatch.setattr(folders, "mark", inject_crash(folders.mark))


def test_batch_is_applied_once_without_rewriting_other_partitions(
    table, delivery, tmp_path
):
    assert table.read().isEmpty()
    assert table.add("first", delivery(FIRST_BATCH))
    unaffected_files = sorted(tmp_path.glob(f"*/day={TUESDAY}/*.parquet"))
    assert table.add("2024/01 late", delivery(SECOND_BATCH))
    assert not table.add("2024/01 late", delivery(SECOND_BATCH))
    assert not table.add("first", delivery(FIRST_BATCH))
    assert table.add("empty", delivery([]))
    assert_rows(table.read(), EXPECTED_MERGED_ROWS)
    assert sorted(tmp_path.glob(f"*/day={TUESDAY}/*.parquet")) == unaffected_files != []


def test_upsert_replaces_entire_rows(table, delivery):
    table.upsert("first", delivery(FIRST_BATCH))
    table.upsert("second", delivery([(MONDAY, None, None), (None, "a", 0)]))
    assert_rows(
        table.read(),
        [
            FIRST_BATCH[0],
            (MONDAY, None, None),
            FIRST_BATCH[2],
            (None, "a", 0),
            FIRST_BATCH[4],
        ],
    )


@pytest.mark.parametrize("step", range(6))
def test_rerun_recovers_from_crash_at_any_step(table, delivery, monkeypatch, step):
    def merge_batches():
        table.add("first", delivery(FIRST_BATCH))
        table.add("second", delivery(SECOND_BATCH))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        _crash_before_step(patch, step)
        merge_batches()
    merge_batches()
    assert_rows(table.read(), EXPECTED_MERGED_ROWS)


def test_interrupted_merge_is_completed_before_next_batch(
    table, delivery, monkeypatch, tmp_path
):
    table.add("first", delivery(FIRST_BATCH))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        _crash_before_step(patch, 2)
        table.add("second", delivery(SECOND_BATCH))
    # Simulate an overwrite that crashed after deleting one of the old partitions.
    shutil.rmtree(tmp_path / "rows.parquet" / f"day={MONDAY}")
    table.add("third", delivery([(MONDAY, "a", 1000)]))
    assert not table.add("second", delivery(SECOND_BATCH))
    assert_rows(table.read(), [(MONDAY, "a", 1001), *EXPECTED_MERGED_ROWS[1:]])


def test_merge_reads_only_affected_partitions(table, delivery, tmp_path):
    table.add("first", delivery(FIRST_BATCH))
    for file in tmp_path.glob(f"*/day={TUESDAY}/*.parquet"):
        file.write_text("made unreadable for the test")
    table.add("second", delivery(SECOND_BATCH))
    assert_rows(
        table.read().filter(f"day IS DISTINCT FROM '{TUESDAY}'"),
        [row for row in EXPECTED_MERGED_ROWS if row[0] != TUESDAY],
    )
