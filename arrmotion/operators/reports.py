"""Report layers: revenue report, ARR bridge and the long KPI (waterfall) table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.functions.dates import months_between
from arrmotion.operators.monthly import AMOUNT
from arrmotion.operators.periods import PERIODS

#: revenue types that enter the bridge (exact text)
BRIDGE_TYPES = ("Recurring", "Re-occurring")

BRIDGE_COLUMNS = (
    "snowball_key", "customer_key", "product_key", "entity_key", "other_key", "revenue_type", "month_roll",
    "period_type", "bop_arr", "customer_churn", "product_churn", "deactivation", "Intermittent_churn", "downsell",
    "grr", "upsell", "cross_sell", "nrr", "new_customer", "reactivation", "winback", "eop_arr", "volume",
)

#: bridge measure -> bucket name of the delta layer
BRIDGE_BUCKETS = {
    "customer_churn": "delta_customer_churn",
    "product_churn": "delta_downgrade",
    "deactivation": "deactivation",
    "Intermittent_churn": "Intermittent_churn",
    "downsell": "delta_downsell",
    "upsell": "delta_upsell",
    "cross_sell": "delta_cross_sell",
    "new_customer": "delta_customer_new",
    "reactivation": "reactivation",
    "winback": "winback",
}

#: KPIs of the waterfall: name -> bridge column, in report order
WATERFALL_KPIS = (
    "ltm_recurring_revenue", "ltm_re-occurring_revenue", "ltm_non_recurring_revenue", "Total_ltm_revenue",
    "eop_arr", "bop_arr", "customer_churn", "new_customer", "cross_sell", "product_churn", "upsell", "downsell",
    "grr", "nrr",
)

#: revenue type that each typed LTM revenue KPI reports (exact text)
TYPED_REVENUE_KPIS = {
    "ltm_recurring_revenue": "Recurring",
    "ltm_re-occurring_revenue": "Re-occurring",
    "ltm_non_recurring_revenue": "Non-Recurring",
}

EXTRA_KPIS = ("deactivation", "Intermittent_churn", "reactivation", "winback")

WATERFALL_COLUMNS = (
    "waterfall_key", "customer_key", "product_key", "entity_key", "other_key", "month_roll", "period_type", "kpi",
    "kpi_value", "revenue_type",
)


def rpt_revenue(rows: DataFrame, *, levels: tuple = ()) -> DataFrame:
    """Monthly revenue with cohort, tenure, cumulative lifetime value and new/churn indicators.

    ``rows`` carries the parent's contract months and its running MRR per month.
    ``levels`` names hierarchy columns to keep.
    """
    m = F.col("month_roll")
    matched = F.col("customer_join_month").isNotNull()
    return rows.select(
        F.col("revenue_key"), "customer_key", *levels, "product_key", "entity_key", "other_key", "revenue_type",
        "month_roll", "arr", "mrr",
        F.col("customer_join_month").alias("customer_cohort"),
        months_between("customer_join_month", m).cast("int").alias("customer_tenure"),
        F.when(matched & (m <= F.col("customer_churn_month")), F.col("customer_cum_mrr"))
        .otherwise(F.lit(0))
        .cast(AMOUNT)
        .alias("cltv"),
        "volume",
        F.coalesce((m == F.col("customer_join_month")), F.lit(False)).cast("int").alias("is_customer_new"),
        F.coalesce((m == F.col("customer_churn_month")), F.lit(False)).cast("int").alias("is_customer_churn"),
    )


def _grr_nrr(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumn(
        "grr",
        (c("bop_arr") + c("customer_churn") + c("product_churn") + c("downsell") + c("deactivation")
         + c("Intermittent_churn")).cast(AMOUNT),
    ).withColumn(
        "nrr",
        (c("bop_arr") + c("customer_churn") + c("product_churn") + c("downsell") + c("upsell")
         + c("cross_sell")).cast(AMOUNT),
    )


#: optional bridge measures splitting upsell and downsell into price and volume parts
PRICE_VOLUME_MEASURES = ("downsell_price", "downsell_volume", "upsell_price", "upsell_volume")


def bridge_from_deltas(delta_rows: DataFrame, carry: tuple = (), price_volume: bool = False) -> DataFrame:
    """Four bridge rows (lm, l3m, ltm, ytd) per recurring delta row, in one pass.

    The periods are laid out as an array of structs and exploded, so the delta
    rows are read once instead of once per period.
    """
    rows = delta_rows.where(F.col("revenue_type").isin(*BRIDGE_TYPES))
    structs = []
    for p in PERIODS:
        fields = [F.lit(p).alias("period_type"), F.col(f"arr_{p}").cast(AMOUNT).alias("bop_arr")]
        fields += [F.col(f"{p}_{b}").cast(AMOUNT).alias(m) for m, b in BRIDGE_BUCKETS.items()]
        if price_volume:
            fields += [
                F.col(f"{p}_delta_{kind}_{part}").alias(f"{kind}_{part}")
                for kind in ("downsell", "upsell") for part in ("price", "volume")
            ]
        structs.append(F.struct(*fields))
    exploded = rows.select(
        F.col("revenue_key").alias("snowball_key"), "customer_key", "product_key", "entity_key", "other_key",
        "revenue_type", "month_roll", F.col("arr").cast(AMOUNT).alias("eop_arr"),
        F.col("volume").cast(AMOUNT).alias("volume"), *carry, F.inline(F.array(*structs)),
    )
    return exploded


def bridge_from_non_recurring(nr: DataFrame, carry: tuple = (), price_volume: bool = False) -> DataFrame:
    """Every non-recurring row once, as an LTM bridge row with only bop, cross-sell, new and eop."""
    zero = F.lit(0).cast(AMOUNT)
    return nr.select(
        F.col("revenue_key").alias("snowball_key"), "customer_key", "product_key", "entity_key", "other_key",
        "revenue_type", "month_roll", F.lit("ltm").alias("period_type"),
        F.col("arr_ltm").cast(AMOUNT).alias("bop_arr"),
        zero.alias("customer_churn"), zero.alias("product_churn"), zero.alias("deactivation"),
        zero.alias("Intermittent_churn"), zero.alias("downsell"), zero.alias("upsell"),
        F.col("cross_sell").cast(AMOUNT).alias("cross_sell"),
        F.col("new_customer").cast(AMOUNT).alias("new_customer"),
        zero.alias("reactivation"), zero.alias("winback"),
        F.col("arr").cast(AMOUNT).alias("eop_arr"), zero.alias("volume"), *carry,
        *([F.lit(0.0).alias(m) for m in PRICE_VOLUME_MEASURES] if price_volume else []),
    )


def rpt_revenue_bridge(
    delta_rows: DataFrame, non_recurring: DataFrame, carry: tuple = (), price_volume: bool = False
) -> DataFrame:
    """Bridge rows of both parts; ``carry`` names extra columns of both inputs passed through.

    With ``price_volume`` the delta rows must carry the price / volume split of
    upsell and downsell, which is added as four more measures (0 for the
    non-recurring rows); the parts sum to upsell and downsell.
    """
    both = bridge_from_deltas(delta_rows, carry, price_volume).unionByName(
        bridge_from_non_recurring(non_recurring, carry, price_volume)
    )
    extra = PRICE_VOLUME_MEASURES if price_volume else ()
    return _grr_nrr(both).select(*BRIDGE_COLUMNS, *extra, *carry)


def _kpi_values(extra: bool) -> list:
    vals = []
    for kpi in WATERFALL_KPIS:
        if kpi in TYPED_REVENUE_KPIS:
            v = F.when(F.col("revenue_type") == TYPED_REVENUE_KPIS[kpi], F.col("eop_arr"))
        elif kpi == "Total_ltm_revenue":
            v = F.col("eop_arr")
        else:
            v = F.col(kpi)
        vals.append(F.struct(F.lit(kpi).alias("kpi"), v.cast(AMOUNT).alias("kpi_value")))
    if extra:
        vals += [F.struct(F.lit(k).alias("kpi"), F.col(k).cast(AMOUNT).alias("kpi_value")) for k in EXTRA_KPIS]
    return vals


def rpt_waterfall(bridge: DataFrame, *, extra_kpis: bool = False, carry: tuple = ()) -> DataFrame:
    """Long KPI table: one row per non-NULL, non-zero KPI value of each bridge row (single pass unpivot)."""
    long = bridge.select(
        F.col("snowball_key").alias("waterfall_key"), "customer_key", "product_key", "entity_key", "other_key",
        "month_roll", "period_type", "revenue_type", *carry, F.inline(F.array(*_kpi_values(extra_kpis))),
    )
    return long.where(F.col("kpi_value").isNotNull() & (F.col("kpi_value") != 0)).select(*WATERFALL_COLUMNS, *carry)
