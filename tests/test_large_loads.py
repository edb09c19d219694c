"""Tests for loads large enough to be split across multiple tasks. All responses are synthetic."""

import json

import pytest

from chandlery.plans.build import run_refresh_cycle
from chandlery.plans.warehouse import Warehouse
from chandlery.sources import loader
from chandlery.sources.feeds import CINDER
from chandlery.sources.inputs import Inputs, InputStreams
from chandlery.storage.table import table_path
from chandlery.streaming.responses import start_landing
from tests.build import get_file_mtimes, pair_map, payloads
from tests.compare import assert_rows_equal

EPOCHS = range(0, 2400, 60)


@pytest.fixture
def inbox(spark, folder, monkeypatch):
    monkeypatch.setattr(loader, "BYTES_PER_TASK", 4000, raising=False)
    records = [
        {"venue": "cinder", "body": json.dumps([[epoch, 1, 1, 1, 1, 1]])}
        for epoch in EPOCHS
    ]
    payloads(spark, records).repartition(4).write.parquet(
        table_path(f"{folder}/inbox", "payloads")
    )
    return f"{folder}/inbox"


def assert_written_by_multiple_tasks(spark, raw_folder):
    for table in (CINDER.table, loader.REPORT_TABLE):
        assert len(get_file_mtimes(table_path(raw_folder, table))) > 1
    assert_rows_equal(Inputs(spark, raw_folder).raw(CINDER).select("time"), zip(EPOCHS))


def test_load_is_split_across_tasks_by_payload_size(spark, folder, inbox):
    loader.load_payloads(Inputs(spark, inbox).payloads(), f"{folder}/raw")
    assert_written_by_multiple_tasks(spark, f"{folder}/raw")


def test_refresh_cycle_splits_load_across_tasks(spark, folder, inbox):
    warehouse = Warehouse(spark, f"{folder}/house")
    run_refresh_cycle(warehouse, Inputs(spark, inbox).payloads(), pair_map(spark))
    assert_written_by_multiple_tasks(spark, warehouse.raw_folder)
    assert warehouse.fact.read().count() == len(EPOCHS)


def test_stream_splits_micro_batch_across_tasks(spark, folder, inbox):
    stream_df = InputStreams(spark, inbox).payloads()
    start_landing(stream_df, f"{folder}/raw", f"{folder}/checkpoint").awaitTermination()
    assert_written_by_multiple_tasks(spark, f"{folder}/raw")
