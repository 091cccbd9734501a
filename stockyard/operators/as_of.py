"""Joining rows with what was known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import qcol


def with_latest_before(rows: DataFrame, snapshots: DataFrame, key: str, time: str, taken: str) -> DataFrame:
    """Each row with the columns of its key's latest snapshot taken strictly before the row's time.

    Rows without an earlier snapshot get nulls; none is lost or repeated.  A
    snapshot is taken whole, nulls included, and holds until the next one.

    Rows and snapshots of a key are put in one order and the last snapshot is
    carried forward, so rows are never multiplied by the snapshots before them,
    as in a join on a time range.  A key's rows are sorted by one task, which
    spills to disk if need be.
    """
    values = [c for c in snapshots.columns if c != key]
    ours = rows.select(qcol(key).alias("key"), qcol(time).alias("at"), F.lit(0).alias("kind"),
                       F.struct(*[qcol(c) for c in rows.columns]).alias("row"))
    theirs = snapshots.where(qcol(key).isNotNull() & qcol(taken).isNotNull()).select(
        qcol(key).alias("key"), qcol(taken).alias("at"), F.lit(1).alias("kind"),
        F.struct(*[qcol(c) for c in values]).alias("snapshot"))
    # At equal times rows come before snapshots, so they don't see them.
    order = Window.partitionBy("key").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (ours.unionByName(theirs, allowMissingColumns=True)
             .withColumn("known", F.last("snapshot", ignorenulls=True).over(order)).where("kind = 0"))
    return known.select("row.*", *[F.col("known").getField(c).alias(c) for c in values])
