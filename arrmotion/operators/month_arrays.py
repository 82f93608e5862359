"""Months of a subscription, product family or parent held in arrays, in one row.

Such a row carries its keys once instead of once a month. Arrays that follow from
others are left out (NULL): months without a gap follow from the first and the
last, and a lag that repeats the values of an earlier month follows from these
values. :func:`unpacked` puts them back, so no value is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = "month_roll"


def _later(values: str, months: int, kind) -> Column:
    """An array moved so many places on, with 0 in front."""
    return F.slice(F.concat(F.array_repeat(F.lit(0).cast(kind), months), F.col(values)), F.lit(1), F.size(values))


def _every_month(first: str, last: str) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def packed(rows: DataFrame, keys: tuple, values: tuple, lags: dict | None = None, *others: Column) -> DataFrame:
    """One row per ``keys`` with an array of months and of each of ``values``, in the order of months.

    ``lags`` maps a column to the column it follows and the number of months between them.
    ``others`` are further aggregates.
    """
    months = F.sort_array(F.collect_list(F.struct(MONTH, *values)))
    grouped = rows.groupBy(*keys).agg(months.alias("_months"), *others)
    names = [c for c in grouped.columns if c != "_months"]
    arrays = grouped.select(
        *names, F.element_at("_months", 1)[MONTH].alias("first_month"), F.element_at("_months", -1)[MONTH].alias("last_month"),
        *[F.col("_months")[c].alias(c) for c in (MONTH, *values)],
    )
    kept = {MONTH: F.when(F.col(MONTH) != _every_month("first_month", "last_month"), F.col(MONTH))}
    for lag, (source, n) in (lags or {}).items():
        kept[lag] = F.when(F.col(lag) != _later(source, n, rows.schema[source].dataType), F.col(lag))
    return arrays.withColumns(kept)


def unpacked(rows: DataFrame, lags: dict | None = None, prefix: str = "") -> DataFrame:
    """Rows of :func:`packed` with all their arrays; ``prefix`` stands before the names of the columns."""
    first, last = f"{prefix}first_month", f"{prefix}last_month"
    full = {prefix + MONTH: F.coalesce(prefix + MONTH, _every_month(first, last))}
    for lag, (source, n) in (lags or {}).items():
        if prefix + lag in rows.columns:
            kind = rows.schema[prefix + source].dataType.elementType
            full[prefix + lag] = F.coalesce(prefix + lag, _later(prefix + source, n, kind))
    return rows.withColumns(full).drop(first, last)


def in_months_of(months: str, held: str, values: str) -> Column:
    """The part of ``values``, an array over the months ``held``, that belongs to ``months``; empty if there is none.

    Both cover every calendar month between two of ``months``.
    """
    start = F.array_position(held, F.element_at(months, 1))
    return F.coalesce(F.when(start > 0, F.slice(values, F.greatest(start, F.lit(1)).cast("int"), F.size(months))), F.array())
