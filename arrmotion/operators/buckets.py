"""Row-level movement flags and the ten ARR movement buckets per period.

These are pure projections over subscription rows that already carry the
family and customer-month features, so they run inside one code-generated
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrmotion.operators.monthly import AMOUNT
from arrmotion.operators.periods import PERIODS

BUCKETS = (
    "delta_customer_new", "delta_customer_churn", "deactivation", "Intermittent_churn", "reactivation",
    "winback", "delta_cross_sell", "delta_downgrade", "delta_upsell", "delta_downsell",
)


def _flag(c: str) -> Column:
    return F.col(c) == 1


def _int(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def product_grew_columns() -> dict[str, Column]:
    out = {}
    for p in PERIODS:
        s = F.col(f"sum_arr_{p}_delta")
        out[f"{p}_product_grew"] = _int(s > 0)
        out[f"{p}_product_declined"] = _int(s < 0)
    return out


def ranked_product_columns() -> dict[str, Column]:
    """Ungated cross-sell, upsell and downsell flags (needs the product_grew columns)."""
    out = {
        "lm_cross_sell_flag": _int(_flag("lm_customer_existing_flag") & (F.col("product_start_month") == F.col("month_roll"))),
    }
    for p in ("l3m", "ltm", "ytd"):
        out[f"{p}_cross_sell_flag"] = _int(_flag(f"{p}_customer_existing_flag") & (F.col(f"{p}_product_existing_flag") == 0))
    for p in PERIODS:
        existing = _flag(f"{p}_product_existing_flag")
        out[f"{p}_upsell_flag"] = _int(_flag(f"{p}_product_grew") & existing)
        out[f"{p}_downsell_flag"] = _int(_flag(f"{p}_product_declined") & existing)
    return out


def gate_condition(p: str) -> Column:
    """Cross-sell / upsell / downsell stand only when no gap marker of the period is set."""
    if p == "lm":
        markers = ("winback_helper", "deactivation_helper", "reactivation_helper", "intermittent_churn_helper")
    else:
        markers = (f"{p}_winback_helper", f"{p}_reactivation_helper", "deactivation_helper", "intermittent_churn_helper")
    cond = F.lit(True)
    for m in markers:
        cond = cond & (F.col(m) == 0)
    return cond


def gated_flag_columns() -> dict[str, Column]:
    out = {}
    for p in PERIODS:
        gate = gate_condition(p)
        for kind in ("cross_sell", "upsell", "downsell"):
            c = f"{p}_{kind}_flag"
            out[c] = F.when(gate, F.col(c)).otherwise(F.lit(0))
    return out


def bucket_columns() -> dict[str, Column]:
    """Ten movement buckets per period (value when the rule holds, else 0)."""
    out = {}
    zero = F.lit(0).cast(AMOUNT)
    arr = F.col("arr")
    for p in PERIODS:
        arr_p = F.col(f"arr_{p}")
        delta = F.col(f"arr_{p}_delta")
        react = "reactivation_helper" if p == "lm" else f"{p}_reactivation_helper"
        winb = "winback_helper" if p == "lm" else f"{p}_winback_helper"
        rules = {
            "delta_customer_new": (_flag(f"{p}_customer_new_flag"), arr),
            "delta_customer_churn": (_flag(f"{p}_customer_churn_flag"), -arr_p),
            "deactivation": (_flag("deactivation_helper"), -arr_p),
            "Intermittent_churn": (_flag("intermittent_churn_helper"), -arr_p),
            "reactivation": (_flag(react), arr),
            "winback": (_flag(winb), arr),
            "delta_cross_sell": (_flag(f"{p}_cross_sell_flag"), arr),
            "delta_downgrade": (
                (F.col("deactivation_helper") == 0)
                & (F.col("intermittent_churn_helper") == 0)
                & _flag(f"{p}_product_churn_flag"),
                -arr_p,
            ),
            "delta_upsell": (_flag(f"{p}_upsell_flag"), delta),
            "delta_downsell": (_flag(f"{p}_downsell_flag"), delta),
        }
        for name in BUCKETS:
            cond, value = rules[name]
            out[f"{p}_{name}"] = F.when(cond, value).otherwise(zero).cast(AMOUNT)
    return out


def bucket_names(p: str) -> list[str]:
    return [f"{p}_{b}" for b in BUCKETS]
