"""Streaming jobs end equal to their batch results, whatever the batching.

Each test splits a raw table into files, repeats some rows in a later file
(re-sent copies) and moves old rows to the last file (late arrivals). The
files reach the input folder in two waves with a stop in between; every
file is its own micro-batch. The final table must equal the batch job over
all rows.
"""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.operators import cleaning, couriers, loyalty, pricing
from orderlens.sources.tables import read_raw, read_table
from orderlens.streaming import jobs

from .compare import _key, _norm

N_FILES = 5


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _split(table: pa.Table, order_column: str) -> list[pa.Table]:
    """Chunks in time order, a re-sent copy of early rows, and late rows last."""
    table = table.sort_by(order_column)
    n = table.num_rows
    size = n // N_FILES + 1
    chunks = [table.slice(i * size, size) for i in range(N_FILES)]
    late = chunks[0].slice(0, max(1, chunks[0].num_rows // 10))
    copies = chunks[1].slice(0, max(1, chunks[1].num_rows // 10))
    chunks[2] = pa.concat_tables([chunks[2], copies])
    chunks[-1] = pa.concat_tables([chunks[-1], late])
    chunks[0] = chunks[0].slice(late.num_rows)
    return chunks


class Feed:
    """An input folder that receives the parts of one or two raw tables."""

    def __init__(self, source_root: str, scratch: str, names: list[str], order_columns: list[str]):
        self.scratch = scratch
        self.parts = {}
        self.whole = os.path.join(scratch, "whole")
        os.makedirs(self.whole)
        for name, col in zip(names, order_columns):
            table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
            self.parts[name] = _split(table, col)
            os.makedirs(os.path.join(scratch, "in", name))
            pq.write_table(pa.concat_tables(self.parts[name]), os.path.join(self.whole, f"{name}.parquet"))

    def folder(self, name: str) -> str:
        return os.path.join(self.scratch, "in", name)

    def deliver(self, name: str, first: int, last: int) -> None:
        for i in range(first, last):
            pq.write_table(self.parts[name][i], os.path.join(self.folder(name), f"part-{i:03d}.parquet"))

    def stream(self, spark, name: str):
        return jobs.read_stream(spark, self.folder(name), name, max_files_per_trigger=1)


def _two_waves(feed: Feed, names: list[str], run) -> None:
    for name in names:
        feed.deliver(name, 0, 2)
    run()
    for name in names:
        feed.deliver(name, 2, N_FILES)
    run()
    run()  # a restart with nothing new changes nothing


@pytest.fixture()
def out(scratch):
    return os.path.join(scratch, "out")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_order_lines_stream(spark, data_dir, dataset, scratch, out):
    feed = Feed(os.path.join(data_dir, dataset), scratch, ["customer_orders"], ["order_time"])
    _two_waves(feed, ["customer_orders"], lambda: jobs.run_clean_order_lines(
        feed.stream(spark, "customer_orders"), out, f"{scratch}/ck"))
    expected = cleaning.clean_order_lines(read_raw(spark, feed.whole, "customer_orders"))
    assert _rows(read_table(spark, out)) == _rows(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_deliveries_stream(spark, data_dir, dataset, scratch, out):
    feed = Feed(os.path.join(data_dir, dataset), scratch, ["runner_orders"], ["order_id"])
    _two_waves(feed, ["runner_orders"], lambda: jobs.run_clean_deliveries(
        feed.stream(spark, "runner_orders"), out, f"{scratch}/ck"))
    expected = cleaning.clean_deliveries(read_raw(spark, feed.whole, "runner_orders"))
    assert _rows(read_table(spark, out)) == _rows(expected)


def test_courier_success_stream(spark, small, scratch, out):
    feed = Feed(small, scratch, ["runner_orders"], ["order_id"])
    _two_waves(feed, ["runner_orders"], lambda: jobs.run_courier_success(
        feed.stream(spark, "runner_orders"), out, f"{scratch}/ck"))
    expected = couriers.delivery_success_rate(
        cleaning.clean_deliveries(read_raw(spark, feed.whole, "runner_orders")))
    assert _rows(read_table(spark, out)) == _rows(expected)


def test_customer_spend_stream(spark, small, scratch, out):
    feed = Feed(small, scratch, ["purchases"], ["order_date"])
    menu = cleaning.load_menu(read_raw(spark, small, "menu"))
    _two_waves(feed, ["purchases"], lambda: jobs.run_customer_spend(
        feed.stream(spark, "purchases"), menu, out, f"{scratch}/ck"))
    purchases = cleaning.load_purchases(read_raw(spark, feed.whole, "purchases"))
    assert _rows(read_table(spark, out)) == _rows(loyalty.customer_spend(purchases, menu))


def test_volume_by_hour_stream(spark, small, scratch, out):
    from pyspark.sql import functions as F
    feed = Feed(small, scratch, ["customer_orders"], ["order_time"])
    _two_waves(feed, ["customer_orders"], lambda: jobs.run_volume_by_hour(
        feed.stream(spark, "customer_orders"), out, f"{scratch}/ck"))
    lines = cleaning.clean_order_lines(read_raw(spark, feed.whole, "customer_orders"))
    expected = lines.groupBy(F.window("order_time", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("n_items"))
    assert _rows(read_table(spark, out)) == _rows(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_delivered_revenue_stream(spark, data_dir, dataset, scratch, out):
    root = os.path.join(data_dir, dataset)
    feed = Feed(root, scratch, ["customer_orders", "runner_orders"], ["order_time", "order_id"])
    products = cleaning.clean_products(read_raw(spark, root, "pizza_names"))

    def run():
        jobs.run_delivered_lines(feed.stream(spark, "customer_orders"), feed.stream(spark, "runner_orders"),
                                 f"{out}/delivered", f"{scratch}/ck_join")
        stream = spark.readStream.schema(read_table(spark, f"{out}/delivered").schema).parquet(f"{out}/delivered")
        jobs.run_revenue(stream, products, f"{out}/revenue", f"{scratch}/ck_revenue")

    _two_waves(feed, ["customer_orders", "runner_orders"], run)
    expected = pricing.revenue(
        cleaning.clean_order_lines(read_raw(spark, feed.whole, "customer_orders")),
        cleaning.clean_deliveries(read_raw(spark, feed.whole, "runner_orders")), products)
    assert _rows(read_table(spark, f"{out}/revenue")) == _rows(expected)


ARROW_SCHEMAS = {
    "customer_orders": pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()), ("pizza_id", pa.int64()),
                                  ("exclusions", pa.string()), ("extras", pa.string()), ("order_time", pa.timestamp("us"))]),
    "runner_orders": pa.schema([("order_id", pa.int64()), ("runner_id", pa.int64())]
                               + [(c, pa.string()) for c in ("pickup_time", "distance", "duration", "cancellation")]),
}
NOON = datetime.datetime(2021, 1, 1, 12)


def _deliver_rows(folder: str, name: str, part: int, rows: list[tuple]) -> None:
    schema = ARROW_SCHEMAS[name]
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), f"{folder}/{name}/part-{part}.parquet")


def _match(spark, folder: str) -> None:
    lines, rows = (jobs.read_stream(spark, f"{folder}/{name}", name, max_files_per_trigger=1)
                   for name in ("customer_orders", "runner_orders"))
    jobs.run_delivered_lines(lines, rows, f"{folder}/out", f"{folder}/checkpoint")


def _matched(spark, folder: str) -> list[tuple]:
    found = read_table(spark, f"{folder}/out").select("order_id", "pizza_id", "extras").collect()
    return sorted((r.order_id, r.pizza_id, tuple(r.extras)) for r in found)


def test_delivered_lines_come_once_and_need_no_state_store(spark, scratch):
    _deliver_rows(scratch, "customer_orders", 0, [
        (1, 7, 1, "", "4", NOON), (1, 7, 1, None, " 4 ", NOON), (1, 7, 2, None, None, NOON), (2, 7, 1, "", "", NOON)])
    _deliver_rows(scratch, "runner_orders", 0, [(1, 5, None, None, None, None), (3, 5, None, None, None, "null")])
    _match(spark, scratch)
    assert _matched(spark, scratch) == [(1, 1, (4,)), (1, 2, ())]
    # Copies of a line and of a delivery, a late delivery, a late line, a new line and a cancelled order.
    _deliver_rows(scratch, "customer_orders", 1, [
        (1, 7, 1, "null", "4", NOON), (3, 8, 1, "", "", NOON), (1, 7, 3, "", "", NOON), (4, 8, 1, "", "", NOON)])
    _match(spark, scratch)
    _deliver_rows(scratch, "runner_orders", 1, [
        (1, 6, None, None, None, ""), (2, 5, None, None, None, None), (4, 5, None, None, None, "Customer Cancellation")])
    _match(spark, scratch)
    assert _matched(spark, scratch) == [(1, 1, (4,)), (1, 2, ()), (1, 3, ()), (2, 1, ()), (3, 1, ())]
    assert not os.path.exists(f"{scratch}/checkpoint/state")


@pytest.mark.parametrize("written", [False, True])
def test_delivered_lines_after_a_failed_batch(spark, scratch, monkeypatch, written):
    """A batch that fails before or after its lines are written adds them once."""
    _deliver_rows(scratch, "customer_orders", 0, [(1, 7, 1, "", "", NOON)])
    _deliver_rows(scratch, "runner_orders", 0, [(1, 5, None, None, None, None)])
    write = jobs.write_table

    def fail(df, path):
        if written or not path.startswith(f"{scratch}/out"):
            write(df, path)
        if path.startswith(f"{scratch}/out"):
            raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(jobs, "write_table", fail)
        with pytest.raises(Exception, match="disk full"):
            _match(spark, scratch)
    files = set(glob.glob(f"{scratch}/out/*/*.parquet"))
    _match(spark, scratch)
    assert _matched(spark, scratch) == [(1, 1, ())]
    assert not written or set(glob.glob(f"{scratch}/out/*/*.parquet")) == files


def test_state_is_kept_in_rocksdb_on_any_session(spark, small, scratch):
    before = spark.conf.get(jobs.STATE_STORE)
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(jobs.STATE_STORE, plain)
    try:
        rows = jobs.read_stream(spark, small, "runner_orders", "runner_orders.parquet")
        jobs.run_courier_success(rows, f"{scratch}/out", f"{scratch}/checkpoint")
        assert spark.conf.get(jobs.STATE_STORE) == plain
    finally:
        spark.conf.set(jobs.STATE_STORE, before)
    # RocksDB snapshots are zip files or change logs; the other store writes delta files.
    files = [f for _, _, names in os.walk(f"{scratch}/checkpoint/state") for f in names]
    assert any(f.endswith((".zip", ".changelog")) for f in files) and not any(f.endswith(".delta") for f in files)
