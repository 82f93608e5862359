"""Period comparison layer: lagged ARR and volume, fiscal-year-end ARR and deltas.

The four comparison periods are last month (lm), three months ago (l3m),
twelve months ago (ltm) and the end of the previous fiscal year (ytd).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrmotion.functions.dates import fiscal_position
from arrmotion.operators.month_arrays import packed, unpacked
from arrmotion.operators.monthly import AMOUNT

PERIODS = ("lm", "l3m", "ltm", "ytd")

#: fixed month offsets of the lagged periods
LAG_MONTHS = {"lm": 1, "l3m": 3, "ltm": 12}


def with_lags(arr_grid: DataFrame) -> DataFrame:
    """Add ARR and volume of the same subscription 1, 3 and 12 months earlier (0 if none).

    Each lag is a one-month RANGE frame on the month number, so it reads the
    month itself rather than the n-th earlier row. The frames share the
    ``revenue_key`` partitioning of the grid and sort once.
    """
    w = Window.partitionBy("revenue_key").orderBy("_mi")
    out = arr_grid
    for p, n in LAG_MONTHS.items():
        frame = w.rangeBetween(-n, -n)
        out = out.withColumn(f"arr_{p}", F.coalesce(F.sum("arr").over(frame), F.lit(0)).cast(AMOUNT))
        out = out.withColumn(f"volume_{p}", F.coalesce(F.sum("volume").over(frame), F.lit(0)).cast(AMOUNT))
    return out


#: keys matching a row to the fiscal-year-end rows: the customer and product keys
YTD_KEYS = ("customer_key", "product_key")


#: what stays the same over the months of a subscription and revenue type
SUBSCRIPTION_COLUMNS = (
    "revenue_key", "customer_key", "customer_level_1", "customer_level_2", "product_key", "product_level_1",
    "entity_key", "other_key", "revenue_type",
)
MONTH_COLUMNS = ("mrr", "arr", "volume", *[f"{m}_{p}" for p in LAG_MONTHS for m in ("arr", "volume")])
#: lagged column -> its measure and the months between them
LAGS = {f"{m}_{p}": (m, n) for p, n in LAG_MONTHS.items() for m in ("arr", "volume")}


def packed_months(lagged: DataFrame) -> DataFrame:
    """One row per subscription and revenue type, with its months in arrays.

    The grid is already partitioned by ``revenue_key``, so packing moves nothing.
    """
    months = packed(lagged, SUBSCRIPTION_COLUMNS, MONTH_COLUMNS, LAGS)
    return months.withColumn("arr", F.when(F.col("arr") != _annualised("mrr"), F.col("arr")))


def _annualised(mrr: str) -> F.Column:
    return F.transform(mrr, lambda m: (m * 12).cast(AMOUNT))


def _with_arr(subscriptions: DataFrame) -> DataFrame:
    """Packed subscriptions with the ARR that was left out because it is twelve times the MRR."""
    return subscriptions.withColumn("arr", F.coalesce("arr", _annualised("mrr")))


def with_year_ends(subscriptions: DataFrame, keys: tuple = YTD_KEYS) -> DataFrame:
    """Add the fiscal-year-end ARR and volume of the same customer and product key, as a map by month.

    The values are summed per (customer_key, product_key, month) over
    fiscal-year-end months only. Rows with a NULL key match nothing.
    ``keys=("revenue_key",)`` matches by subscription instead.
    """
    ends = (
        unpacked(_with_arr(subscriptions.dropna(subset=list(keys))))
        .select(*keys, F.inline(F.arrays_zip("month_roll", "arr", "volume")))
        .where(fiscal_position("month_roll") == 12)
        .groupBy(*keys, "month_roll")
        .agg(F.sum("arr").alias("arr"), F.sum("volume").alias("volume"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("month_roll", F.struct("arr", "volume")))).alias("year_ends"))
    )
    return subscriptions.join(ends, list(keys), "left").select(*subscriptions.columns, "year_ends")


def month_rows(subscriptions: DataFrame, carried: tuple = (), arrays: dict | None = None) -> DataFrame:
    """One row per subscription and month, with the values at the previous fiscal-year end (0 if none) and the deltas.

    ``carried`` columns are repeated; ``arrays`` have one value for each month of the subscription.
    """
    whole = unpacked(_with_arr(subscriptions), LAGS).withColumns(arrays or {})
    months = F.inline(F.arrays_zip("month_roll", *MONTH_COLUMNS, *(arrays or {})))
    rows = whole.select(*SUBSCRIPTION_COLUMNS, "year_ends", *carried, months).withColumn("ytd_helper", fiscal_position("month_roll"))
    end = F.try_element_at("year_ends", F.add_months("month_roll", -F.col("ytd_helper")))
    rows = rows.withColumns({f"{m}_ytd": F.coalesce(end[m], F.lit(0)).cast(AMOUNT) for m in ("arr", "volume")})
    return with_deltas(rows.drop("year_ends"))


def with_deltas(df: DataFrame) -> DataFrame:
    return df.withColumns({f"arr_{p}_delta": (F.col("arr") - F.col(f"arr_{p}")).cast(AMOUNT) for p in PERIODS})
