"""The latest version of each billing line, and how little has to move to find it."""

import datetime as dt

from arrmotion.operators.intake import current_lines, with_repeats_marked


def _lines(spark, versions):
    """Made-up lines: (id, day of loading, revenue)."""
    rows = [(i, dt.datetime(2024, 1, day), revenue) for i, day, revenue in versions]
    return spark.createDataFrame(rows, "line_id long, loaded_at timestamp_ntz, revenue int")


def test_latest_version_of_each_line(spark):
    versions = [(i, 1, i) for i in range(500)] + [(i, 2, -i) for i in range(0, 500, 7)] + [(3, 1, 3), (None, 1, 5), (None, 3, 6)]
    got = {r.line_id: r.revenue for r in current_lines(_lines(spark, versions)).collect()}
    expected = {i: i if i % 7 else -i for i in range(500)} | {None: 6}
    assert got == expected
    assert current_lines(_lines(spark, versions)).count() == len(expected)


def test_only_repeated_lines_are_brought_together(spark):
    lines = _lines(spark, [(i, 1, i) for i in range(500)] + [(i, 2, -i) for i in range(0, 500, 7)])
    assert {r.line_id for r in with_repeats_marked(lines).where("_again").collect()} == set(range(0, 500, 7))
