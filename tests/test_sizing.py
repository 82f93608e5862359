"""Tables are marked for broadcast only within both bounds."""

from __future__ import annotations

import pytest

from arrmotion.functions.sizing import bounded_broadcast, tasks_for


@pytest.mark.parametrize(("rows", "size", "marked"), [(3, 12, True), (2, 12, False), (3, 11, False)])
def test_bounds(spark, rows, size, marked):
    df = spark.createDataFrame([(1, "aé"), (22, None), (333, "abc")], "key long, `level.1` string")
    plan = bounded_broadcast(df, rows, size)._jdf.queryExecution().analyzed().toString()
    assert ("broadcast" in plan) == marked


def test_empty_table(spark):
    assert bounded_broadcast(spark.createDataFrame([], "key long")).isEmpty()


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr("arrmotion.functions.sizing.LINES_PER_TASK", 10)
    assert [tasks_for(spark.range(n)) for n in (0, 10, 95)] == [1, 1, 10]


def test_small_tables_use_all_cores(spark, monkeypatch):
    monkeypatch.setattr("arrmotion.functions.sizing.LEAST_LINES_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark.range(n)) for n in (5, 10 * cores, 1000 * cores)] == [1, cores, cores]
