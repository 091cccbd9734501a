"""Property tests on generated trades: brute-force equality, invariants and
independence from partitioning.  All trades here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockyard import schemas
from stockyard.operators import bars as B
from stockyard.operators import universe as U

NY = ZoneInfo("America/New_York")
BASE = dt.datetime(2024, 11, 1, 0, 0)

trade = st.tuples(
    st.sampled_from(["AAA", "BBB", "CCC"]),
    st.integers(min_value=0, max_value=6 * 24 * 4),          # quarter hours over six days
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 2.25, 7.0])),
    st.integers(min_value=1, max_value=500),
)
trade_sets = st.lists(trade, min_size=1, max_size=40)


def build(rows, copies):
    out = []
    for i, (symbol, quarter, price, size) in enumerate(rows):
        ts = BASE + dt.timedelta(minutes=15 * quarter)
        row = (i + 1, symbol, ts, price, size, "Q", None, "C", ts)
        out.append(row)
        if i in copies:
            out.append(row)                                    # redelivered copy
    return out


def brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[2], r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r[3])
    return {s: v[1] for s, v in best.items()}


def brute_bars(rows):
    once = {r[0]: r for r in rows if r[3] is not None}
    groups = {}
    for r in once.values():
        day = r[2].replace(tzinfo=dt.timezone.utc).astimezone(NY).date()
        groups.setdefault((r[1], day), []).append(r)
    bars = {}
    for key, members in groups.items():
        members.sort(key=lambda r: (r[2], r[0]))
        prices = [m[3] for m in members]
        bars[key] = (members[0][3], max(prices), min(prices), members[-1][3], sum(m[4] for m in members))
    return bars


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(trade_sets, st.sets(st.integers(min_value=0, max_value=39), max_size=5))
def test_latest_trade_matches_brute_force(spark, rows, copies):
    data = build(rows, copies)
    expected = brute_latest(data)
    for parts in (1, 5):
        df = spark.createDataFrame(data, schemas.TRADES).repartition(parts)
        got = {r["symbol"]: r["price"] for r in U.latest_trade(df).collect()}
        assert got == expected


@SETTINGS
@given(trade_sets, st.sets(st.integers(min_value=0, max_value=39), max_size=5))
def test_daily_bars_match_brute_force(spark, rows, copies):
    data = build(rows, copies)
    expected = brute_bars(data)
    for parts in (1, 5):
        df = spark.createDataFrame(data, schemas.TRADES).repartition(parts)
        got = {(r["symbol"], r["day"]): (r["o"], r["h"], r["l"], r["c"], r["v"])
               for r in B.daily_bars(df).collect()}
        assert got == expected
        for o, h, low, c, _ in got.values():
            assert low <= o <= h and low <= c <= h
