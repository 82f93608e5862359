"""Customer and product-family movement features, computed on aggregates.

Everything in the lifecycle and gap logic depends on the parent customer
(``customer_level_1``), the product family (``product_level_1``), the revenue
type and the month, never on the single subscription. So it is computed on
the family aggregate (one row per parent, family, type and month), and on the
customer-month aggregate derived from it, then joined back to the subscription
rows once, on a key that includes the month.

Bounds that keep this safe under skew: a parent with a third of all
subscriptions still has at most one customer-month row per calendar month,
so the per-customer windows (nearest non-zero months, cumulative value) run
over at most the calendar's length; and the join back spreads a large parent
over its months and families.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrmotion.functions.dates import fiscal_position, months_between
from arrmotion.operators.month_arrays import packed, unpacked
from arrmotion.operators.monthly import AMOUNT
from arrmotion.operators.periods import LAG_MONTHS, PERIODS

FAMILY = ("customer_level_1", "product_level_1", "revenue_type")
FAMILY_KEYS = (*FAMILY, "month_roll")

#: offsets of the non-LM periods; ytd uses the month's fiscal position
PERIOD_WINDOW = {"lm": 1, "l3m": 3, "ltm": 12, "ytd": None}


def period_n(p: str):
    n = PERIOD_WINDOW[p]
    return F.col("ytd_helper") if n is None else F.lit(n)


def _nz(c: str):
    return F.max(F.when(F.col(c) != 0, 1).otherwise(0))


#: ARR and volume sums of a family for now and each period
FAMILY_ARR = ("sum_arr", *[f"sum_arr_{p}" for p in PERIODS])
FAMILY_VOLUME = ("sum_volume", *[f"sum_volume_{p}" for p in PERIODS])
FAMILY_VALUES = ("sum_mrr", *FAMILY_ARR, *FAMILY_VOLUME, "nz_mrr", "nz_arr", *[f"nz_arr_{p}" for p in PERIODS])
#: lagged column -> its measure and the months between them
FAMILY_LAGS = {f"{m}_{p}": (m, n) for p, n in LAG_MONTHS.items() for m in ("sum_arr", "sum_volume", "nz_arr")}


def family_aggregate(period_rows: DataFrame) -> DataFrame:
    """Sums per (customer_level_1, product_level_1, revenue_type), NULLs in their own groups, with the months in arrays.

    ``first_active`` and ``last_active`` are the first and last month with non-zero MRR.
    Nothing is shuffled if the rows are partitioned by these three keys.
    """
    aggs = [
        F.sum("mrr").alias("sum_mrr"),
        F.sum("arr").alias("sum_arr"),
        F.sum("volume").alias("sum_volume"),
        _nz("mrr").alias("nz_mrr"),
        _nz("arr").alias("nz_arr"),
    ]
    for p in PERIODS:
        aggs += [
            F.sum(f"arr_{p}").alias(f"sum_arr_{p}"),
            F.sum(f"volume_{p}").alias(f"sum_volume_{p}"),
            _nz(f"arr_{p}").alias(f"nz_arr_{p}"),
        ]
    active = F.when(F.col("nz_mrr") == 1, F.col("month_roll"))
    ends = F.min(active).alias("first_active"), F.max(active).alias("last_active")
    return packed(period_rows.groupBy(*FAMILY_KEYS).agg(*aggs), FAMILY, FAMILY_VALUES, FAMILY_LAGS, *ends)


def delta_sums() -> dict[str, F.Column]:
    """ARR change of a family's month per period."""
    return {f"sum_arr_{p}_delta": (F.col("sum_arr") - F.col(f"sum_arr_{p}")).cast(AMOUNT) for p in PERIODS}


def family_months(families: DataFrame, *carried: str) -> DataFrame:
    """One row per family and month."""
    months = F.inline(F.arrays_zip("month_roll", *FAMILY_VALUES))
    rows = unpacked(families, FAMILY_LAGS).select(*FAMILY, *carried, months)
    return rows.withColumn("ytd_helper", fiscal_position("month_roll")).withColumns(delta_sums())


def customer_contract(family: DataFrame) -> DataFrame:
    """Join, last active and churn month per parent customer over months with non-zero MRR."""
    return (
        family.where(F.col("nz_mrr") == 1)
        .groupBy("customer_level_1")
        .agg(F.min("month_roll").alias("customer_join_month"), F.max("month_roll").alias("customer_end_month"))
        .withColumn("customer_churn_month", F.add_months("customer_end_month", 1))
    )


def contract_at_levels(monthly: DataFrame, levels: tuple, prefix: str = "customer") -> DataFrame:
    """Join, last active and churn month per combination of hierarchy ``levels``.

    Over monthly rows with non-zero MRR; NULL values form their own groups.
    Used for extra hierarchy levels (for example parent account and segment);
    the aggregate combines map-side.
    """
    return (
        monthly.where(F.col("mrr") != 0)
        .groupBy(*levels)
        .agg(F.min("month_roll").alias(f"{prefix}_join_month"), F.max("month_roll").alias(f"{prefix}_end_month"))
        .withColumn(f"{prefix}_churn_month", F.add_months(f"{prefix}_end_month", 1))
    )


def running_contract(monthly: DataFrame, levels: tuple) -> DataFrame:
    """Per combination of ``levels`` and month: its contract months and the MRR up to and including the month.

    The windows run over one row a month, so their size is bounded by the calendar.
    """
    per_month = monthly.groupBy(*levels, "month_roll").agg(F.sum("mrr").alias("mrr"), _nz("mrr").alias("active"))
    active = F.when(F.col("active") == 1, F.col("month_roll"))
    whole = Window.partitionBy(*levels)
    so_far = whole.orderBy("month_roll").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        *levels, "month_roll",
        F.min(active).over(whole).alias("customer_join_month"),
        F.add_months(F.max(active).over(whole), 1).alias("customer_churn_month"),
        F.sum("mrr").over(so_far).alias("customer_cum_mrr"),
    )


def customer_product_contract(family: DataFrame) -> DataFrame:
    """Start, last active and churn month per (parent, product family) over months with non-zero MRR."""
    return (
        family.where(F.col("nz_mrr") == 1)
        .groupBy("customer_level_1", "product_level_1")
        .agg(F.min("month_roll").alias("product_start_month"), F.max("month_roll").alias("product_end_month"))
        .withColumn("product_churn_month", F.add_months("product_end_month", 1))
    )


def customer_flags() -> dict[str, F.Column]:
    """New / churn / existing flags of the parent for each period, from its contract months."""
    m, join, churn = F.col("month_roll"), F.col("customer_join_month"), F.col("customer_churn_month")
    jd = months_between(join, m)
    cd = months_between(churn, m)
    flags = {
        "lm_customer_new_flag": m == join,
        "lm_customer_churn_flag": m == churn,
        "lm_customer_existing_flag": (join < m) & (m < churn),
    }
    for p in ("l3m", "ltm", "ytd"):
        n = period_n(p)
        flags[f"{p}_customer_new_flag"] = jd < n
        flags[f"{p}_customer_churn_flag"] = (cd >= 0) & (cd < n)
        flags[f"{p}_customer_existing_flag"] = (jd >= n) & (m < churn)
    return {k: F.coalesce(v, F.lit(False)).cast("int") for k, v in flags.items()}


def product_flags() -> dict[str, F.Column]:
    """Product-family churn / existing flags within an existing parent, per period."""
    m, start, churn = F.col("month_roll"), F.col("product_start_month"), F.col("product_churn_month")
    sd = months_between(start, m)
    pcd = months_between(churn, m)

    def e(p):
        return F.col(f"{p}_customer_existing_flag") == 1

    flags = {
        "lm_product_churn_flag": e("lm") & (m == churn),
        "lm_product_existing_flag": e("lm") & (start < m) & (m < churn),
    }
    for p in ("l3m", "ltm", "ytd"):
        n = period_n(p)
        flags[f"{p}_product_churn_flag"] = e(p) & (pcd >= 0) & (pcd < n)
        flags[f"{p}_product_existing_flag"] = e(p) & (sd >= n) & (m < churn)
    return {k: F.coalesce(v, F.lit(False)).cast("int") for k, v in flags.items()}


def with_contracts(families: DataFrame) -> DataFrame:
    """Families with the contract months of their parent and of their product family; NULL where a level is NULL.

    Both windows use one shuffle by parent. A parent has at most one row per family and type.
    """
    out, known = families, F.lit(True)
    for keys, start, churn in (
        (("customer_level_1",), "customer_join_month", "customer_churn_month"),
        (("customer_level_1", "product_level_1"), "product_start_month", "product_churn_month"),
    ):
        known, w = known & F.col(keys[-1]).isNotNull(), Window.partitionBy(*keys)
        out = out.withColumns({
            start: F.when(known, F.min("first_active").over(w)),
            churn: F.when(known, F.add_months(F.max("last_active").over(w), 1)),
        })
    return out.drop("first_active", "last_active").withColumn("is_event", F.col("product_start_month").isNotNull())


def customer_month_totals(features: DataFrame) -> DataFrame:
    """Per (parent, month): ARR totals for the four measures and non-zero markers over event rows, and the MRR of all rows.

    Months without an event row have ``has_event`` false and no totals.
    """
    event = lambda c: F.when(F.col("is_event"), F.col(c))
    aggs = [
        F.max("is_event").alias("has_event"),
        F.sum("sum_mrr").alias("month_mrr"),
        F.sum(event("sum_arr")).cast(AMOUNT).alias("total_arr"),
        F.max(event("nz_arr")).alias("any_nonzero_arr"),
        F.max("ytd_helper").alias("ytd_helper"),
        F.max("customer_join_month").alias("customer_join_month"),
    ]
    for p in ("l3m", "ltm", "ytd"):
        aggs += [
            F.sum(event(f"sum_arr_{p}")).cast(AMOUNT).alias(f"total_arr_{p}"),
            F.max(event(f"nz_arr_{p}")).alias(f"any_nonzero_arr_{p}"),
        ]
    return features.where(F.col("customer_level_1").isNotNull()).groupBy("customer_level_1", "month_roll").agg(*aggs)


GAP_HELPERS = (
    "deactivation_helper", "reactivation_helper", "intermittent_churn_helper", "winback_helper",
    "l3m_reactivation_helper", "l3m_winback_helper", "ltm_reactivation_helper", "ltm_winback_helper",
    "ytd_reactivation_helper", "ytd_winback_helper",
)


def nonzero_neighbors(totals: DataFrame) -> DataFrame:
    """Nearest earlier / later month with a non-zero row, per parent and month, for each measure.

    Two growing frames per measure over the customer-month table: ascending for
    the previous month, descending for the next, so each is a single pass.
    ``next`` is cleared where the period's customer-new flag is set.
    """
    asc = Window.partitionBy("customer_level_1").orderBy("month_roll").rowsBetween(Window.unboundedPreceding, -1)
    desc = (
        Window.partitionBy("customer_level_1")
        .orderBy(F.col("month_roll").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    m = F.col("month_roll")
    jd = months_between("customer_join_month", m)
    new_flag = {"lm": m == F.col("customer_join_month"), "l3m": jd < 3, "ltm": jd < 12, "ytd": jd < F.col("ytd_helper")}
    out = totals
    for p in PERIODS:
        sfx = "" if p == "lm" else f"_{p}"
        nz = F.col(f"any_nonzero_arr{sfx}") == 1
        out = out.withColumn(f"prev_nonzero_month{sfx}", F.max(F.when(nz, m)).over(asc))
        nxt = F.min(F.when(nz, m)).over(desc)
        out = out.withColumn(f"next_nonzero_month{sfx}", F.when(F.coalesce(new_flag[p], F.lit(False)), None).otherwise(nxt))
    return out


def gap_helpers(neighbors: DataFrame) -> DataFrame:
    """Deactivation, reactivation, intermittent churn and winback markers from gap lengths."""
    m = F.col("month_roll")
    t = F.col("total_arr")
    d_pn = months_between("prev_nonzero_month", "next_nonzero_month")
    d_pm = months_between(F.col("prev_nonzero_month"), m)
    flags = {
        "deactivation_helper": (t == 0) & (d_pn == 3),
        "intermittent_churn_helper": (t == 0) & (d_pn >= 5),
        "reactivation_helper": (t != 0) & (d_pm == 3),
        "winback_helper": (t != 0) & (d_pm >= 5),
    }
    for p in ("l3m", "ltm", "ytd"):
        d = months_between(f"prev_nonzero_month_{p}", f"next_nonzero_month_{p}")
        tp = F.col(f"total_arr_{p}")
        flags[f"{p}_reactivation_helper"] = (t != 0) & (tp == 0) & (d == 3)
        flags[f"{p}_winback_helper"] = (t != 0) & (tp == 0) & (d >= 5)
    return neighbors.withColumns({k: F.coalesce(v, F.lit(False)).cast("int") for k, v in flags.items()})


def packed_customer_months(months: DataFrame) -> DataFrame:
    """Per parent, arrays over its months: the gap markers, and the MRR up to and including the month.

    The markers of a month are the bits of one number, NULL for months without an event row.
    """
    w = Window.partitionBy("customer_level_1").orderBy("month_roll").rowsBetween(Window.unboundedPreceding, 0)
    markers = reduce(Column.bitwiseOR, [F.shiftleft(g, i) for i, g in enumerate(GAP_HELPERS)])
    rows = months.select(
        "customer_level_1", "month_roll",
        F.when(F.col("has_event"), markers).alias("gaps"), F.sum("month_mrr").over(w).cast(AMOUNT).alias("customer_cum_mrr"),
    )
    return packed(rows, ("customer_level_1",), ("gaps", "customer_cum_mrr"))


def gap_markers() -> dict[str, Column]:
    """The gap markers of a month from the number that holds them."""
    return {g: F.shiftright("gaps", i).bitwiseAND(1) for i, g in enumerate(GAP_HELPERS)}


def price_volume_columns() -> dict[str, F.Column]:
    """Price and volume effect of the family-level ARR change, per period.

    With A, Ap the ARR now and then, V, Vp the volumes: price effect
    (A/V - Ap/Vp) * V and volume effect (V - Vp) * Ap / Vp when both volumes
    are non-zero; otherwise all of the change is volume. The share is the
    price part of the change, NULL when there is no change.
    """
    out = {}
    for p in PERIODS:
        a = F.col("sum_arr").cast("double")
        ap = F.col(f"sum_arr_{p}").cast("double")
        v = F.col("sum_volume").cast("double")
        vp = F.col(f"sum_volume_{p}").cast("double")
        s = (F.col("sum_arr") - F.col(f"sum_arr_{p}")).cast("double")
        both = (v != 0) & (vp != 0)
        price = F.when(both, (a / v - ap / vp) * v).otherwise(F.lit(0.0))
        volume = F.when(both, (v - vp) * ap / vp).otherwise(s)
        out[f"{p}_price_effect"] = price
        out[f"{p}_volume_effect"] = volume
        out[f"{p}_price_share"] = F.when(s != 0, price / s)
    return out


def price_volume_flags() -> dict[str, F.Column]:
    """Whether price and volume took part in the family-level ARR change, per period (1 or 0).

    Unit prices are compared by cross-multiplied decimals, so no rounding
    error makes equal prices differ.
    """
    exact = lambda name: F.col(name).cast("decimal(18,2)")
    out = {}
    for p in PERIODS:
        a, ap, v, vp = (exact(c) for c in ("sum_arr", f"sum_arr_{p}", "sum_volume", f"sum_volume_{p}"))
        both = (v != 0) & (vp != 0)
        price = both & (a * vp != ap * v)
        volume = F.when(both, (v != vp) & (ap != 0)).otherwise(F.col("sum_arr") != F.col(f"sum_arr_{p}"))
        out[f"price_change_{p}"] = F.when(price, 1).otherwise(0)
        out[f"volume_change_{p}"] = F.when(volume, 1).otherwise(0)
    return out
