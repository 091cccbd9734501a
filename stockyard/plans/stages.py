"""The staged bronze load, run in dependency order, with restart after a stop.

Stages: create_layers, build_ticker_info, load_stock_history, load_financials
and load_quarterly_financials.  Each later stage reads the table the earlier
one wrote.  When a stage finishes, a record (its output tables' versions and
row counts, and the versions of the tables it read) is appended to a stage
log.  A restart of the same run skips a stage only if it finished and the
tables it read and wrote are still those versions; a stage whose input was
rewritten, or whose output was replaced since, is redone.  Tables are replaced through the safe writer, so a stop
never leaves a partial table visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard import schemas
from stockyard.operators import bars as B
from stockyard.operators import universe as U
from stockyard.plans.fundamentals import write_financials
from stockyard.plans.history import write_stock_history
from stockyard.plans.landing import Landing
from stockyard.plans.stage_log import StageRecord, append_record, read_run
from stockyard.plans.statements import write_statement_tables
from stockyard.plans.universe import write_ticker_info
from stockyard.sources.tables import current_location, ensure_layers, observed_count, read_table

DATABASE = "bronze"
STAGES = ("create_layers", "build_ticker_info", "load_stock_history", "load_financials",
          "load_quarterly_financials")
STAGE_INPUTS = {
    "create_layers": (),
    "build_ticker_info": (),
    "load_stock_history": ("ticker_info",),
    "load_financials": ("stock_history",),
    "load_quarterly_financials": ("stock_history",),
}
STAGE_OUTPUTS = {
    "create_layers": (),
    "build_ticker_info": ("ticker_info",),
    "load_stock_history": ("stock_history",),
    "load_financials": ("financials",),
    "load_quarterly_financials": tuple(schemas.STATEMENT_TABLES.values()),
}
TABLE_ORDER = ("ticker_info", "stock_history", "financials", "quarterly_income_sheets",
               "quarterly_balance_sheets", "quarterly_cash_flow")

def _run_stage(spark: SparkSession, land: Landing, stage: str, database: str,
               all_counts: dict[str, int] | None = None) -> StageRecord:
    record = StageRecord(stage)
    counts = record.counts
    for table in STAGE_INPUTS[stage]:
        record.inputs[table] = current_location(spark, f"{database}.{table}")
    if stage == "create_layers":
        ensure_layers(spark)
    elif stage == "build_ticker_info":
        universe = write_ticker_info(land.assets, land.trades, database)
        name = f"{database}.ticker_info"
        record.outputs["ticker_info"] = (current_location(spark, name), universe.priced)
        counts.update(active=universe.active, eligible=universe.eligible, priced=universe.priced)
    elif stage == "load_stock_history":
        universe = read_table(spark, f"{database}.ticker_info", schemas.TICKER_INFO)
        observed = {"screened": Observation("screened"), "history_symbols": Observation("symbols")}
        result = write_stock_history(B.stock_history(universe, land.bar_pages, observations=observed), database)
        record.outputs["stock_history"] = (result.location, result.rows)
        written = spark.table(f"{database}.stock_history").select("symbol").distinct()
        counts.update(screened=observed_count(observed["screened"], B.screened_symbols(universe)),
                      bars=result.rows, history_symbols=observed_count(observed["history_symbols"], written))
    elif stage == "load_financials":
        history = read_table(spark, f"{database}.stock_history", schemas.STOCK_HISTORY)
        result, _ = write_financials(land.profiles, history.select("symbol").distinct(), database)
        record.outputs["financials"] = (result.location, result.rows)
        counts["financials"] = result.rows
    elif stage == "load_quarterly_financials":
        history = read_table(spark, f"{database}.stock_history", schemas.STOCK_HISTORY)
        results = write_statement_tables(land.cells, history.select("symbol").distinct(), database)
        failed = {t: r for t, r in results.items() if isinstance(r, Exception)}
        for table, result in results.items():
            if not isinstance(result, Exception):
                record.outputs[table] = (result.location, result.rows)
                counts[table] = result.rows
        if failed:
            raise RuntimeError(f"statement tables failed: {failed}")
    else:
        raise ValueError(f"unknown stage {stage}")
    if all_counts is not None:
        all_counts.update(counts)
    return record


def _report(records: dict[str, StageRecord], rerun: set[str] | None = None) -> list[tuple]:
    rows = []
    for stage in STAGES:
        record = records.get(stage)
        if record is None:
            continue
        for table in STAGE_OUTPUTS[stage]:
            if table in record.outputs:
                row = (table, record.outputs[table][1])
                rows.append(row + ((stage in rerun),) if rerun is not None else row)
    order = {t: i for i, t in enumerate(TABLE_ORDER)}
    return sorted(rows, key=lambda r: order[r[0]])


def run_stages(spark: SparkSession, base_dir: str, database: str = DATABASE,
               run_id: str | None = None, stages=STAGES,
               counts: dict[str, int] | None = None) -> tuple[str, dict[str, StageRecord]]:
    """Run ``stages`` in dependency order, logging each finished stage under ``run_id``.

    A failing stage stops the run; the tables of finished stages stay.
    """
    run_id = run_id or uuid.uuid4().hex
    land = Landing(spark, base_dir)
    records = {}
    for stage in STAGES:
        if stage not in stages:
            continue
        record = _run_stage(spark, land, stage, database, counts)
        append_record(spark, database, record, run_id)
        records[stage] = record
    return run_id, records


def run_all_stages(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Run every stage; one row per written table with its row count."""
    _, records = run_stages(spark, base_dir, database)
    return spark.createDataFrame(_report(records), "table_name string, row_count bigint")


def resume_stages(spark: SparkSession, base_dir: str, run_id: str,
                  database: str = DATABASE) -> DataFrame:
    """Finish a stopped run: redo only stages that did not finish or whose tables changed since.

    Returns one row per table with its row count and ``rerun``, true for the
    stages executed by this restart.
    """
    land = Landing(spark, base_dir)
    logged = read_run(spark, run_id, database)
    records, rerun = {}, set()
    for stage in STAGES:
        record = logged.get(stage)
        done = record is not None and all(
            current_location(spark, f"{database}.{table}") == location
            for table, location in [*record.inputs.items(), *((t, v) for t, (v, _) in record.outputs.items())])
        if done:
            records[stage] = record
            continue
        record = _run_stage(spark, land, stage, database)
        append_record(spark, database, record, run_id)
        records[stage] = record
        rerun.add(stage)
    return spark.createDataFrame(_report(records, rerun),
                                 "table_name string, row_count bigint, rerun boolean")


COUNTED_STAGES = ("active", "eligible", "priced", "screened", "bars", "history_symbols",
                  "financials", "quarterly_income_sheets", "quarterly_balance_sheets",
                  "quarterly_cash_flow")


def stage_counts(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Run the load and report rows entering and leaving each stage.

    Every count is an observation taken while the stage writes its table, so
    no stage is read a second time for counting.
    """
    counts: dict[str, int] = {}
    run_stages(spark, base_dir, database, counts=counts)
    return spark.createDataFrame([(s, counts[s]) for s in COUNTED_STAGES if s in counts],
                                 "stage string, rows bigint")


# Child table -> (parent stage, symbol column of the child), for the lineage check.
LINEAGE = {
    "ticker_info": ("eligible", "symbol"),
    "stock_history": ("screened", "symbol"),
    "financials": ("stock_history", "ticker"),
    "quarterly_income_sheets": ("stock_history", "ticker"),
    "quarterly_balance_sheets": ("stock_history", "ticker"),
    "quarterly_cash_flow": ("stock_history", "ticker"),
}


def lineage_violations(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """Child symbols missing from their parent stage: child, parent, symbol.

    ``children`` maps table names to the written tables, ``parents`` maps
    parent stage names to frames with a ``symbol`` column.  Each pair is one
    anti-join of distinct symbols: a history has thousands of rows for each.
    """
    parts = []
    for child, frame in children.items():
        parent, column = LINEAGE[child]
        symbols = frame.select(F.col(column).alias("symbol")).distinct()
        orphans = symbols.join(parents[parent].select("symbol").distinct(), "symbol", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"),
                                    "symbol"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def stage_lineage_check(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Run the load, then check every written table's symbols against its parent stage.

    A correct load returns no rows.
    """
    run_stages(spark, base_dir, database)
    land = Landing(spark, base_dir)
    tables = {name: spark.table(f"{database}.{name}") for name in LINEAGE}
    universe = tables["ticker_info"]
    parents = {
        "eligible": U.eligible_assets(land.assets),
        "screened": universe.where(F.col("price") < 5),
        "stock_history": tables["stock_history"],
    }
    return lineage_violations(tables, parents)
