"""Text files written by Python's csv module, read back bar by bar."""

from __future__ import annotations

import csv
import os
from collections import Counter

from stockyard.plans.history import import_bar_files
from tests.compare import norm, spark_rows

#: Symbols, prices and broken records made up for the test.
SYMBOLS = ["AAA", "B,B", 'C"C', '"', "D\nD", "E\r\nE", " F ", "", "\\", "a\\\"b", "é", "N/A", "null"]


def test_bars_come_back_exactly_and_rejects_keep_their_text(spark, scratch_dir):
    folders, expected = [], Counter()
    for year in (2020, 2021):
        folders.append(os.path.join(scratch_dir, f"bar_files_{year}"))
        os.makedirs(folders[-1])
        with open(os.path.join(folders[-1], "bars.csv"), "w", newline="") as file:
            write = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerow
            for number, symbol in enumerate(SYMBOLS):
                price = 0.1 + number / 3
                write([symbol, f"{year}-01-02 04:30:00", price, None, "NaN", 1e-300, 2 ** 62])
                expected[norm((symbol, f"{year}-01-01", price, None, float("nan"), 1e-300, 2 ** 62))] += 1
            write(["GGG", None, 1, 1, 1, 1, 0])
            expected[norm(("GGG", None, 1.0, 1.0, 1.0, 1.0, 0))] += 1
            write(["H,H", f"{year}-01-02", 1, 1, 1, "n/a", 1.5])
            file.write("III,2020-01-02,1\n")
    bars = import_bar_files(spark, folders, "import_demo")
    assert spark_rows(bars) == expected
    assert dict(bars.dtypes)["open"] == "double" and dict(bars.dtypes)["volume"] == "bigint"
    rejects = spark.table("import_demo.imported_bars_rejects").collect()
    assert Counter(row.unreadable for row in rejects) == {"c,v": 2, "fields": 2}
    assert {row.record for row in rejects if row.unreadable == "fields"} == {"III,2020-01-02,1"}
    assert all(row.record.startswith('"H,H",') and "n/a" in row.record for row in rejects if row.unreadable == "c,v")
