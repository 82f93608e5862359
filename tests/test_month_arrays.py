"""Months held in arrays: what follows from other values is left out, and all of it comes back."""

import datetime as dt

from pyspark.sql import functions as F

from arrmotion.operators.month_arrays import packed, unpacked

LAGS = {"before": ("value", 1)}


def _rows(spark):
    """Made-up months: "a" without a gap, "b" with one, "c" with an earlier value that is not that of its own months."""
    months = {"a": [(1, 5, 0), (2, 6, 5), (3, 7, 6)], "b": [(1, 5, 0), (4, 6, 5)], "c": [(1, 5, 9), (2, 6, 5)]}
    rows = [(key, dt.date(2024, m, 1), value, before) for key, held in months.items() for m, value, before in held]
    return rows, spark.createDataFrame(rows, "key string, month_roll date, value int, before int")


def test_nothing_is_lost(spark):
    rows, table = _rows(spark)
    whole = unpacked(packed(table, ("key",), ("value", "before"), LAGS), LAGS)
    assert sorted(map(tuple, whole.select("key", F.inline(F.arrays_zip("month_roll", "value", "before"))).collect())) == rows


def test_what_follows_is_left_out(spark):
    held = {r.key: r for r in packed(_rows(spark)[1], ("key",), ("value", "before"), LAGS).collect()}
    assert {k for k, r in held.items() if r.month_roll is None} == {"a", "c"}
    assert {k for k, r in held.items() if r.before is None} == {"a", "b"}
