"""The staged load: counts, lineage, and restart after a stop."""

from __future__ import annotations

from stockyard.plans import fundamentals as PF
from stockyard.plans import history as PH
from stockyard.plans import stages as ST
from stockyard.plans import universe as PU
from stockyard.plans.stage_log import read_log
from tests.conftest import data_dir


def test_lineage_check_is_empty_for_a_clean_load(spark):
    assert ST.stage_lineage_check(spark, data_dir("sf0.01"), database="lineage_demo").count() == 0


def test_lineage_check_reports_orphans(spark):
    # made-up child rows whose symbols no parent holds
    universe = spark.createDataFrame([("AAA", 1.0)], "symbol string, price double")
    children = {
        "ticker_info": spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol string"),
        "stock_history": spark.createDataFrame([("AAA",), ("YYY",)], "symbol string"),
        "financials": spark.createDataFrame([("XXX",)], "ticker string"),
    }
    parents = {"eligible": universe, "screened": universe,
               "stock_history": children["stock_history"]}
    found = {tuple(r) for r in ST.lineage_violations(children, parents).collect()}
    assert found == {("ticker_info", "eligible", "ZZZ"), ("stock_history", "screened", "YYY"),
                     ("financials", "stock_history", "XXX")}


def test_stage_counts_agree_with_the_jobs(spark):
    base = data_dir("sf0.01")
    counts = {r["stage"]: r["rows"] for r in ST.stage_counts(spark, base, database="counts_demo").collect()}
    info = PU.ticker_info(spark, base)
    history = PH.stock_history(spark, base)
    assert counts["priced"] == info.count()
    assert counts["screened"] == info.where("price < 5").count()
    assert counts["bars"] == history.count()
    assert counts["history_symbols"] == history.select("symbol").distinct().count()
    assert counts["financials"] == PF.financials(spark, base)[0].count()
    assert counts["eligible"] == PU.attach_latest_price(spark, base).count()


def test_run_and_resume(spark):
    base = data_dir("sf0.01")
    run_id, _ = ST.run_stages(spark, base, database="resume_demo", stages=ST.STAGES[:3])
    first = {r["table_name"]: r["rerun"] for r in ST.resume_stages(spark, base, run_id, "resume_demo").collect()}
    assert first == {"ticker_info": False, "stock_history": False, "financials": True,
                     "quarterly_income_sheets": True, "quarterly_balance_sheets": True,
                     "quarterly_cash_flow": True}
    again = ST.resume_stages(spark, base, run_id, "resume_demo").collect()
    assert not any(r["rerun"] for r in again)
    # a table that another run replaced since is written again, and so is all that reads it
    ST.run_stages(spark, base, database="resume_demo", stages=("build_ticker_info",))
    third = {r["table_name"]: r["rerun"] for r in ST.resume_stages(spark, base, run_id, "resume_demo").collect()}
    assert third["stock_history"] and third["financials"] and third["ticker_info"]


def test_row_counts_are_logged_by_single_loads(spark):
    PU.build_ticker_info(spark, data_dir("sf0.01"), "log_demo")
    bars = PH.load_stock_history(spark, data_dir("sf0.01"), "log_demo").count()
    logged = {row.stage: row.counts for row in read_log(spark, "log_demo").collect()}
    assert logged["load_stock_history"] == {"bars": bars}
    info = logged["build_ticker_info"]
    assert info["active"] > info["eligible"] > info["priced"] == PU.ticker_info(spark, data_dir("sf0.01")).count()


def test_lineage_check_compares_distinct_symbols(spark):
    symbols = spark.range(1000).selectExpr("concat('S', id % 7) ticker", "concat('S', id % 7) symbol")
    found = ST.lineage_violations({"financials": symbols.select("ticker")}, {"stock_history": symbols.select("symbol")})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2, plan  # one below each side of the join
