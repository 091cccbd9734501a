"""Streams fed file by file, stopped part way and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from stockyard import schemas
from stockyard.operators import bars as B
from stockyard.operators import universe as U
from stockyard.plans.landing import Landing
from stockyard.sources.landed import stream_trades
from stockyard.plans.streams import STREAM_PRICE_CROSSINGS_SQL
from stockyard.streaming import crossings as SC
from stockyard.streaming import trades as ST
from stockyard.streaming.folds import replaced_folders
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck_views


@pytest.fixture(scope="module")
def trade_files(scratch_dir):
    """The odd trades cut into six landing files; trades land and land again months apart."""
    table = pq.read_table(os.path.join(data_dir("odd"), "trades.parquet"))
    folder = os.path.join(scratch_dir, "trade_files")
    os.makedirs(folder)
    step = (table.num_rows + 5) // 6
    for i in range(6):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def week_files(trade_files, scratch_dir):
    """The same files cut to one week, for tests that go through many batches."""
    folder = os.path.join(scratch_dir, "week_files")
    os.makedirs(folder)
    for name in sorted(os.listdir(trade_files)):
        table = pq.read_table(os.path.join(trade_files, name))
        week = [dt.datetime(2024, 11, 4) <= ts < dt.datetime(2024, 11, 9) for ts in table["ts"].to_pylist()]
        pq.write_table(table.filter(week), os.path.join(folder, name))
    return folder


def _run_in_two_legs(spark, start, folder, root):
    """Process the first files, stop, then restart from the same checkpoint."""
    first = start(stream_trades(spark, folder, files_per_trigger=1), root)
    first.processAllAvailable()
    first.stop()
    second = start(stream_trades(spark, folder, files_per_trigger=2), root)
    second.processAllAvailable()
    second.stop()


def test_latest_prices_survive_restart(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "latest")
    _run_in_two_legs(spark, lambda s, r: ST.start_latest_prices(s, f"{r}/sink", f"{r}/state"),
                     trade_files, root)
    expected = U.latest_trade(spark.read.parquet(trade_files))
    assert_same(spark_rows(ST.read_latest_prices(spark, f"{root}/sink")), spark_rows(expected))


def test_daily_bars_restart_without_double_counting(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "bars")
    _run_in_two_legs(spark, lambda s, r: ST.start_daily_bars(s, f"{r}/sink", f"{r}/state"),
                     trade_files, root)
    expected = B.daily_bars(spark.read.parquet(trade_files)).drop("day")
    assert_same(spark_rows(ST.read_daily_bars(spark, f"{root}/sink")), spark_rows(expected))


def test_daily_bars_keep_no_state(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "bar_state")
    query = ST.start_daily_bars(stream_trades(spark, trade_files, files_per_trigger=3),
                                f"{root}/sink", f"{root}/state")
    query.processAllAvailable()
    progress = query.recentProgress
    query.stop()
    assert progress and all(not p["stateOperators"] for p in progress)


def test_dedup_passes_each_trade_once(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "dedup")
    _run_in_two_legs(spark, lambda s, r: ST.start_dedup_trades(s, f"{r}/sink", f"{r}/state"),
                     trade_files, root)
    out = ST.read_trades(spark, f"{root}/sink")
    expected = spark.read.parquet(trade_files).dropDuplicates(["trade_id"])
    assert_same(spark_rows(out, expected.columns), spark_rows(expected))


def test_folds_keep_every_trade_once(spark, week_files, scratch_dir):
    """Folds part way, one stopped before it was complete, and one after the last batch."""
    root = os.path.join(scratch_dir, "folds")
    expected = spark_rows(spark.read.parquet(week_files).dropDuplicates(["trade_id"]))
    query = ST.start_dedup_trades(stream_trades(spark, week_files, files_per_trigger=1), f"{root}/sink", f"{root}/state")
    query.processAllAvailable()
    query.stop()
    assert_same(spark_rows(ST.read_trades(spark, f"{root}/sink")), expected)
    first = ST.fold_trades(spark, f"{root}/sink")
    os.rename(f"{first}/_SUCCESS", f"{first}/not_complete")
    assert_same(spark_rows(ST.read_trades(spark, f"{root}/sink")), expected)
    assert ST.fold_trades(spark, f"{root}/sink")
    assert ST.fold_trades(spark, f"{root}/sink") is None

    # All files land again, as copies: none passes, though their first copies were folded.
    again = os.path.join(scratch_dir, "trades_again")
    os.makedirs(again)
    for name in sorted(os.listdir(week_files)):
        shutil.copy(os.path.join(week_files, name), os.path.join(again, "later-" + name))
    batches = iter(range(6, 12))
    for name in sorted(os.listdir(again)):
        ST.land_new_trades(spark.read.schema(schemas.TRADES).parquet(os.path.join(again, name)), next(batches), f"{root}/sink")
    ST.fold_trades(spark, f"{root}/sink")
    stored = ST.read_trades(spark, f"{root}/sink")
    assert_same(spark_rows(stored), expected)
    dates = stored.selectExpr("to_date(ts)").distinct().count()
    assert len(stored.inputFiles()) <= 2 * dates
    assert not {os.path.dirname(f) for f in stored.inputFiles()} & set(replaced_folders(spark, f"{root}/sink"))


def test_crossings_follow_late_trades(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "crossings")
    _run_in_two_legs(spark, lambda s, r: SC.start_price_crossings(s, f"{r}/sink", f"{r}/state"), trade_files, root)
    expected = duck_rows(duck_views(data_dir("odd")), STREAM_PRICE_CROSSINGS_SQL, columns := [
        "trade_id", "symbol", "ts", "price", "previous_price", "direction"])
    assert sum(expected.values()) > 20
    assert_same(spark_rows(SC.read_price_crossings(spark, f"{root}/sink"), columns), expected)


def test_a_late_trade_withdraws_a_crossing(spark, scratch_dir):
    """Made-up prices: the third trade lands last and takes its place between the others."""
    root = os.path.join(scratch_dir, "late_crossing")

    def land(*trades):
        rows = [(i, "A", dt.datetime(2024, 1, day), price, 1, "X", None, "A", dt.datetime(2024, 2, 1)) for i, day, price in trades]
        spark.createDataFrame(rows, schemas.TRADES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = SC.start_price_crossings(stream_trades(spark, f"{root}/landing"), f"{root}/sink", f"{root}/state", once=True)
        query.awaitTermination()
        return {(r.trade_id, r.previous_price, r.direction) for r in SC.read_price_crossings(spark, f"{root}/sink").collect()}

    assert land((1, 2, 6.0), (2, 9, 4.0)) == {(2, 6.0, "down")}
    assert land((3, 5, 3.0)) == {(3, 6.0, "down")}
    assert land((4, 5, 7.0), (5, 9, None)) == {(3, 6.0, "down"), (4, 3.0, "up"), (2, 7.0, "down")}


def test_quarantine_split_is_exact(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "quarantine")
    _run_in_two_legs(
        spark, lambda s, r: ST.start_trade_quarantine(s, f"{r}/clean", f"{r}/q", f"{r}/state"),
        trade_files, root)
    clean = spark.read.parquet(f"{root}/clean").drop("batch_id")
    quarantine = ST.read_batches_union(spark, f"{root}/q", ST.QUARANTINE)
    total = spark.read.parquet(trade_files)
    assert clean.count() + quarantine.count() == total.count()
    assert clean.where("price is null or price <= 0").count() == 0


def test_ticker_info_refresh_matches_batch(spark, trade_files, scratch_dir):
    root = os.path.join(scratch_dir, "refresh")
    assets = Landing(spark, data_dir("odd")).assets
    _run_in_two_legs(
        spark, lambda s, r: ST.start_ticker_info_refresh(s, assets, f"{r}/sink", f"{r}/state"),
        trade_files, root)
    expected = U.ticker_info(assets, spark.read.parquet(trade_files))
    assert_same(spark_rows(ST.read_ticker_info(spark, f"{root}/sink")), spark_rows(expected))


def test_history_landing_prefers_newer_fetch_over_later_arrival(spark, scratch_dir):
    """Pages land newest fetch first, older fetch last; the newer bars must still win."""
    from stockyard.plans.history import stock_history
    from stockyard.streaming import bars as SB

    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "bar_pages.parquet"))
    table = table.sort_by([("fetched_at", "descending")])
    folder = os.path.join(scratch_dir, "page_files")
    os.makedirs(folder)
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.parquet"))
    land = Landing(spark, base)
    screened = B.screened_symbols(U.ticker_info(land.assets, land.trades))
    root = os.path.join(scratch_dir, "history_stream")
    for per_trigger in (1, 3):
        query = SB.start_history_landing(SB.stream_bar_pages(spark, folder, files_per_trigger=per_trigger),
                                         screened, f"{root}/sink", f"{root}/state")
        query.processAllAvailable()
        query.stop()
    assert_same(spark_rows(SB.read_history(spark, f"{root}/sink")),
                spark_rows(stock_history(spark, base)))


def test_quarantine_never_holds_a_batch_in_memory(spark, week_files, scratch_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch was kept in memory")

    root = os.path.join(scratch_dir, "unkept")
    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    ST.start_trade_quarantine(stream_trades(spark, week_files), f"{root}/clean", f"{root}/bad", f"{root}/state",
                              once=True).awaitTermination()
    kept = [spark.read.parquet(f"{root}/{side}").count() for side in ("clean", "bad")]
    assert sum(kept) == spark.read.parquet(week_files).count() and min(kept) > 0
