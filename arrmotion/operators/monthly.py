"""Monthly revenue layer: hierarchy joins, segments, gap-free month grid, MRR and ARR.

Plan shape (one shuffle of the line data, one of the much smaller monthly sums):

1. current valid lines are summed per (subscription, type, month), combining
   map-side, so a subscription with very many lines never lands whole in one task;
2. the monthly sums are hash-partitioned by ``revenue_key`` and folded per segment
   (subscription and revenue type) into first month, last month and a
   month -> (revenue, volume) map. A segment holds at most one entry per month,
   so the map is bounded by the calendar span, not by the number of lines;
3. hierarchy levels are attached per segment (not per line) by size-checked
   broadcast joins, and each segment is expanded into its month grid with
   ``sequence`` + ``explode`` and matched to the calendar by a broadcast
   equi-join, instead of a range join of every line with every month;
4. the grid stays partitioned by ``revenue_key``, so the trailing twelve-month
   ARR and the lag windows that follow add no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrmotion.functions.dates import fiscal_position, fiscal_year, month_index
from arrmotion.functions.sizing import bounded_broadcast, tasks_for
from arrmotion.operators.intake import valid_lines

AMOUNT = T.DecimalType(38, 2)

#: revenue types whose ARR is twelve times the month's MRR (exact text)
ANNUALISED_TYPES = ("1", "Recurring")

#: months of grid kept after a segment's last revenue month
GRID_TAIL_MONTHS = 12

#: row bound for broadcasting the calendar
CALENDAR_BROADCAST_ROWS = 100_000

CARRIED_KEYS = ("customer_key", "product_key", "entity_key", "other_key")


def level_lookups(dim_customer: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, DataFrame]:
    cust = bounded_broadcast(dim_customer.select("customer_key", "customer_level_1", "customer_level_2"))
    prod = bounded_broadcast(dim_product.select("product_key", "product_level_1"))
    return cust, prod


def date_joins(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Valid current lines with customer and product level 1 attached (NULL where unmatched)."""
    cust, prod = level_lookups(dim_customer, dim_product)
    return (
        valid_lines(fact)
        .join(cust.drop("customer_level_2"), "customer_key", "left")
        .join(prod, "product_key", "left")
        .select(
            "line_id", "revenue_key", "customer_key", "customer_level_1", "product_key", "product_level_1",
            "entity_key", "other_key", "revenue_type", "month", "revenue", "volume",
        )
    )


def segment_bounds(fact: DataFrame) -> DataFrame:
    """First and last revenue month per (revenue_key, revenue_type) over valid current lines."""
    return (
        valid_lines(fact)
        .groupBy("revenue_key", "revenue_type")
        .agg(F.min("month").alias("segment_start_month"), F.max("month").alias("segment_end_month"))
    )


def monthly_sums(lines: DataFrame) -> DataFrame:
    """Revenue and volume per (revenue_key, revenue_type, month) with the subscription's keys."""
    return lines.groupBy("revenue_key", "revenue_type", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("volume").alias("volume"),
        *[F.max(k).alias(k) for k in CARRIED_KEYS],
    )


def segments(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per segment with its bounds, keys and a month -> (revenue, volume) map.

    Partitioned by ``revenue_key``; every later per-subscription window reuses it.
    When lines of one subscription disagree on a carried key (for example a
    channel that is NULL on some lines), the largest non-NULL value is kept so
    the grid stays one row per segment and month. ``tasks`` fixes the number of partitions.
    """
    sums = monthly_sums(lines).repartition(*([tasks] if tasks else []), "revenue_key")
    return sums.groupBy("revenue_key", "revenue_type").agg(
        F.min("month").alias("segment_start_month"),
        F.max("month").alias("segment_end_month"),
        *[F.max(k).alias(k) for k in CARRIED_KEYS],
        F.map_from_entries(
            F.collect_list(F.struct("month", F.struct("revenue", "volume")))
        ).alias("by_month"),
    )


def calendar_from_lines(lines: DataFrame) -> DataFrame:
    """A calendar of every month from the first line month to twelve months after the last.

    Used when no calendar table is given; one aggregate row, expanded.
    """
    bounds = lines.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    return bounds.select(
        F.explode(
            F.sequence(F.trunc("_lo", "MM"), F.add_months(F.trunc("_hi", "MM"), GRID_TAIL_MONTHS), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_roll")
    )


def calendar_months(dim_calendar: DataFrame) -> DataFrame:
    cal = (
        dim_calendar.select("month_roll")
        .where(F.col("month_roll").isNotNull())
        .distinct()
        .withColumn("_grid_month", F.trunc("month_roll", "MM"))
    )
    return bounded_broadcast(cal, CALENDAR_BROADCAST_ROWS)


def month_grid(segs: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Expand each segment to every calendar month from its start to 12 months past its end."""
    last = F.add_months("segment_end_month", GRID_TAIL_MONTHS)
    expanded = segs.withColumn(
        "_grid_month",
        F.explode(F.sequence(F.trunc("segment_start_month", "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))),
    )
    return expanded.join(calendar_months(dim_calendar), "_grid_month").where(
        (F.col("month_roll") >= F.col("segment_start_month")) & (F.col("month_roll") <= last)
    ).drop("_grid_month")


def date_scaffolding(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    grid = month_grid(segments(valid_lines(fact), tasks_for(fact)), dim_calendar)
    cell = F.try_element_at(F.col("by_month"), F.col("month_roll"))
    return grid.select(
        "revenue_key", "revenue_type", "month_roll",
        F.coalesce(cell.getField("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
        F.coalesce(cell.getField("volume"), F.lit(0)).cast(AMOUNT).alias("volume"),
    )


def aggregated_grid(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_calendar: DataFrame,
    *,
    last_month=None,
    tasks: int | None = None,
) -> DataFrame:
    """Gap-free grid of segments with hierarchy levels, mrr and volume.

    ``last_month`` (a Column or None) drops lines after that month, for
    builds restricted to closed books. Without a calendar table
    (``dim_calendar`` None) the months come from the lines themselves.
    ``tasks`` is the number of partitions, by default one that suits the lines.
    """
    lines = valid_lines(fact)
    if last_month is not None:
        lines = lines.where(F.col("month") <= last_month)
    cust, prod = level_lookups(dim_customer, dim_product)
    segs = segments(lines, tasks or tasks_for(fact)).join(cust, "customer_key", "left").join(prod, "product_key", "left")
    grid = month_grid(segs, dim_calendar if dim_calendar is not None else calendar_from_lines(lines))
    cell = F.try_element_at(F.col("by_month"), F.col("month_roll"))
    return grid.select(
        "revenue_key", "customer_key", "customer_level_1", "customer_level_2", "product_key", "product_level_1",
        "entity_key", "other_key", "revenue_type", "month_roll",
        F.coalesce(cell.getField("revenue"), F.lit(0)).cast(AMOUNT).alias("mrr"),
        F.coalesce(cell.getField("volume"), F.lit(0)).cast(AMOUNT).alias("volume"),
    )


def with_arr(grid: DataFrame) -> DataFrame:
    """Add ``arr`` and ``ytd_helper``.

    ARR is twelve times MRR for annualised types, otherwise the trailing sum of
    MRR over the month and the eleven before it for the same subscription and type (a
    RANGE frame on the month number, so months before the grid count as 0).
    """
    w = Window.partitionBy("revenue_key", "revenue_type").orderBy("_mi").rangeBetween(-11, 0)
    return (
        grid.withColumn("_mi", month_index("month_roll"))
        .withColumn(
            "arr",
            F.when(F.col("revenue_type").isin(*ANNUALISED_TYPES), F.col("mrr") * 12)
            .otherwise(F.sum("mrr").over(w))
            .cast(AMOUNT),
        )
        .withColumn("ytd_helper", fiscal_position("month_roll"))
    )


MONTHLY_REVENUE_COLUMNS = (
    "monthly_revenue_key", "customer_key", "entity_key", "customer_level_1", "product_key", "product_level_1",
    "other_key", "revenue_type", "month_roll", "arr", "mrr", "volume", "ytd_helper",
)


def fiscal_offset(dim_calendar: DataFrame) -> DataFrame:
    """Fiscal position (April = 1 … March = 12) and fiscal year of each calendar month."""
    return (
        dim_calendar.select("month_roll")
        .where(F.col("month_roll").isNotNull())
        .distinct()
        .select(
            "month_roll",
            fiscal_position("month_roll").alias("ytd_helper"),
            fiscal_year("month_roll").alias("fiscal_year"),
        )
    )
