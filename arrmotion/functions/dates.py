"""Month arithmetic on first-of-month DATE columns.

Months are compared through a running month number (``year * 12 + month``)
so that differences and window ranges are plain integer arithmetic that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: first month of the fiscal year (April)
FISCAL_START_MONTH = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(c) -> Column:
    """Running month number of a date: ``year * 12 + month``."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def months_between(a, b) -> Column:
    """Whole months from ``a`` to ``b`` (calendar months, day ignored)."""
    return month_index(b) - month_index(a)


def is_first_of_month(c) -> Column:
    return F.dayofmonth(_col(c)) == 1


def fiscal_position(c, start_month: int = FISCAL_START_MONTH) -> Column:
    """Position of a month in its fiscal year: the start month is 1, the month before it 12."""
    return F.month(F.add_months(_col(c), -(start_month - 1)))


def fiscal_year(c, start_month: int = FISCAL_START_MONTH) -> Column:
    """Calendar year in which the month's fiscal year ends."""
    return F.year(F.add_months(_col(c), 13 - start_month))
