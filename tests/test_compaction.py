"""Test raw table compaction with synthetic responses."""

import json
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from chandlery.sources import compaction, loader
from chandlery.sources.compaction import compact_raw
from chandlery.sources.feeds import CINDER
from chandlery.sources.inputs import Inputs
from chandlery.storage.files import Location
from chandlery.storage.table import table_path
from tests.build import get_file_mtimes, payloads
from tests.compare import assert_rows_equal
from tests.faults import SimulatedCrash

EPOCHS_BY_LOAD = {"one": [9, 3, 3], "two": [None, 3, -1], "three": [2**62, 5]}
EPOCHS = [epoch for epochs in EPOCHS_BY_LOAD.values() for epoch in epochs]


def load(spark, folder, load_id, epochs):
    body = json.dumps([[epoch, 1, 1, 1, 1, None] for epoch in epochs])
    responses = payloads(spark, [{"venue": "cinder", "body": body}])
    loader.load_payloads(responses, folder, feeds=[CINDER], load_id=load_id)


def assert_epochs(spark, folder, epochs):
    assert_rows_equal(Inputs(spark, folder).raw(CINDER).select("time"), zip(epochs))


@pytest.fixture
def table(spark, folder):
    for load_id, epochs in EPOCHS_BY_LOAD.items():
        load(spark, folder, load_id, epochs)
    return table_path(folder, CINDER.table)


def test_compaction_writes_one_sorted_file_and_allows_later_appends(
    spark, folder, table
):
    assert len(get_file_mtimes(table)) == 3 and compact_raw(spark, folder) == 1
    (file,) = get_file_mtimes(table)
    assert pq.read_table(file, partitioning=None)["time"].to_pylist()[1:-1] == [
        -1,
        3,
        3,
        3,
        5,
        9,
    ]
    assert compact_raw(spark, folder) == 0

    load(spark, folder, "one", EPOCHS_BY_LOAD["one"])
    load(spark, folder, "four", [7])
    assert (
        compact_raw(spark, folder, file_bytes=3000) == 1
        and len(get_file_mtimes(table)) > 1
    )
    assert_epochs(spark, folder, [*EPOCHS, 7])


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_crash_at_any_rename_does_not_lose_or_duplicate_rows(
    spark, folder, table, stop
):
    original_move = Location.move_to
    move_counter = count()

    def move_or_crash(self, path):
        if next(move_counter) == stop:
            raise SimulatedCrash
        original_move(self, path)

    with patch.object(Location, "move_to", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        compact_raw(spark, folder)
    assert_epochs(spark, folder, EPOCHS)
    compact_raw(spark, folder)
    assert_epochs(spark, folder, EPOCHS)
    assert len(get_file_mtimes(table)) == 1


def test_highly_compressed_partition_is_sorted_by_multiple_tasks(spark, folder):
    epochs = [i % 7 for i in range(6000)]
    load(spark, folder, "one", epochs)
    path = table_path(folder, CINDER.table)
    assert Location(spark, path).size() < 100_000
    compact_raw(spark, folder, sort_bytes=400_000)
    times_per_file = [
        pq.read_table(file, partitioning=None)["time"].to_pylist()
        for file in get_file_mtimes(path)
    ]
    assert all(len(times) < 2500 and times == sorted(times) for times in times_per_file)
    assert_epochs(spark, folder, epochs)


def test_checksum_mismatch_leaves_original_files_unchanged(spark, folder, table):
    mtimes_before = get_file_mtimes(folder)
    with patch.object(compaction, "_checksum", side_effect=[1, 2]), pytest.raises(
        RuntimeError
    ):
        compact_raw(spark, folder)
    assert get_file_mtimes(folder) == mtimes_before


def test_compaction_skips_partition_with_incomplete_load(spark, folder, table):
    with patch.object(
        loader, "notice_change", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        load(spark, folder, "four", [7])
    assert compact_raw(spark, folder) == 0
    load(spark, folder, "four", [7])
    assert compact_raw(spark, folder) == 1
    assert_epochs(spark, folder, [*EPOCHS, 7])
