"""Landed tables read back through other formats give the same results."""

from __future__ import annotations

import os

from stockyard import schemas
from stockyard.operators import bars as B
from stockyard.operators import universe as U
from stockyard.plans.landing import Landing
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def test_json_landing_round_trip(spark, scratch_dir):
    source = Landing(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "json_landing")
    for table in schemas.LANDED:
        # the JSON writer keeps only milliseconds unless told otherwise
        frame = getattr(source, {"statement_cells": "cells"}.get(table, table))
        frame.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
            os.path.join(folder, f"{table}.json"))
    copy = Landing(spark, folder, fmt="json")
    for table in schemas.LANDED:
        frame = getattr(copy, {"statement_cells": "cells"}.get(table, table))
        original = getattr(source, {"statement_cells": "cells"}.get(table, table))
        assert frame.schema == schemas.LANDED[table]
        assert_same(spark_rows(frame), spark_rows(original), table)
    expected = B.stock_history(U.ticker_info(source.assets, source.trades), source.bar_pages)
    got = B.stock_history(U.ticker_info(copy.assets, copy.trades), copy.bar_pages)
    assert_same(spark_rows(got), spark_rows(expected), "stock_history")
