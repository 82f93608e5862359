"""The revenue movement model: every layer from the revenue fact to the KPI table.

:class:`RevenueModel` builds the layers lazily as DataFrames over its inputs.
Each public layer keeps the column names and grain of its stand-alone form
(``monthly_revenue``, ``period_revenue``, ``customer_lifecycle_events``, …),
but they all come from one fused plan: the subscription month grid, a
family-level aggregate and a customer-month aggregate, joined back to the
subscriptions once (see :mod:`arrmotion.operators.movement`). Between these steps
the months of a subscription or family travel packed in one row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrmotion.functions.sizing import tasks_for
from arrmotion.functions.storage import state_of, written, written_once
from arrmotion.operators import buckets as B
from arrmotion.operators import movement as M
from arrmotion.operators import reports as R
from arrmotion.operators.month_arrays import in_months_of, unpacked
from arrmotion.operators.monthly import (
    AMOUNT,
    MONTHLY_REVENUE_COLUMNS,
    aggregated_grid,
    with_arr,
)
from arrmotion.operators.periods import PERIODS, YTD_KEYS, month_rows, packed_months, with_lags, with_year_ends
from arrmotion.session import ensure_checkpoint_dir
from arrmotion.sources.tables import read_table, table_path

REVENUE_TABLES = ("fact_revenue", "dim_customer", "dim_product", "dim_calendar")

_JOIN_KEYS = ("customer_level_1", "product_level_1", "revenue_type", "month_roll")

CUSTOMER_FLAGS = tuple(f"{p}_customer_{k}_flag" for p in PERIODS for k in ("new", "churn", "existing"))
PRODUCT_FLAGS = tuple(f"{p}_product_{k}_flag" for p in PERIODS for k in ("churn", "existing"))
GREW_FLAGS = tuple(f"{p}_product_{k}" for p in PERIODS for k in ("grew", "declined"))
RANKED_FLAGS = tuple(f"{p}_{k}_flag" for p in PERIODS for k in ("cross_sell", "upsell", "downsell"))


def _period_revenue_columns() -> list:
    return [
        F.col("revenue_key").alias("period_revenue_key"), "customer_key", "customer_level_1", "product_key",
        "product_level_1", "entity_key", "other_key", "month_roll", "revenue_type", "mrr", "arr", "volume",
        *[f"arr_{p}" for p in PERIODS], *[f"arr_{p}_delta" for p in PERIODS],
        *[f"sum_arr_{p}_delta" for p in PERIODS],
    ]


class RevenueModel:
    """All movement layers over one set of inputs.

    ``closed_only`` restricts the calendar to closed months and leaves out
    lines after the last closed month, so nobody churns into future months.
    ``legacy_type_as_recurring`` reads the legacy revenue type '1' as
    'Recurring' (so it also enters the bridge); ``ytd_by_subscription`` takes the
    previous fiscal-year-end ARR of the same subscription instead of the same
    customer and product key. ``dim_calendar`` may be None: the months then
    run from the first line month to twelve months after the last.
    ``materialise`` writes the shared layers (packed subscriptions, family
    aggregate) to the shared checkpoint folder, once for each model, because
    every later layer reads them with different columns. A new model reads its
    inputs anew, so reports follow the tables. With ``layers``, a folder for one state
    of the inputs, layers found there are read instead of written again.
    """

    def __init__(
        self,
        fact: DataFrame,
        dim_customer: DataFrame,
        dim_product: DataFrame,
        dim_calendar: DataFrame,
        non_recurring: DataFrame | None = None,
        *,
        closed_only: bool = False,
        materialise: bool = True,
        legacy_type_as_recurring: bool = False,
        ytd_by_subscription: bool = False,
        layers: str | None = None,
    ):
        if legacy_type_as_recurring:
            fact = fact.withColumn(
                "revenue_type", F.when(F.col("revenue_type") == "1", F.lit("Recurring")).otherwise(F.col("revenue_type"))
            )
        self.fact = fact
        self.ytd_keys = ("revenue_key",) if ytd_by_subscription else YTD_KEYS
        self.dim_customer = dim_customer
        self.dim_product = dim_product
        self.dim_calendar = dim_calendar
        self.non_recurring = non_recurring
        self.closed_only = closed_only
        self.materialise = materialise
        self.layers = layers

    @classmethod
    def from_rows(cls, rows: DataFrame, non_recurring: DataFrame | None = None) -> "RevenueModel":
        """A model whose feature rows were already computed (for example read back from a table)."""
        m = cls.__new__(cls)
        m.non_recurring = non_recurring
        m.ytd_keys = YTD_KEYS
        m.__dict__["rows"] = m.__dict__["movements"] = m.__dict__["period_sums"] = rows
        return m

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, *, with_non_recurring: bool = True, **kw) -> "RevenueModel":
        t = {n: read_table(spark, base, n) for n in REVENUE_TABLES}
        nr = read_table(spark, base, "non_recurring_revenue") if with_non_recurring else None
        return cls(t["fact_revenue"], t["dim_customer"], t["dim_product"], t["dim_calendar"], nr, **kw)

    @classmethod
    def shared(cls, spark: SparkSession, base: str, **kw) -> "RevenueModel":
        """The model of a folder's present tables; all such models of a session share their written layers."""
        names = [n for n in (*REVENUE_TABLES, "non_recurring_revenue") if kw.get("with_non_recurring", True) or n in REVENUE_TABLES]
        state = state_of(spark, *(table_path(base, n) for n in names))
        options = "-".join(f"{k}={v}" for k, v in sorted(kw.items()))
        return cls.from_folder(spark, base, layers=f"{ensure_checkpoint_dir(spark)}/layers/{state}{options}", **kw)

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        return written_once(df, f"{self.layers}/{name}") if self.layers else written(df, name)

    def table(self, name: str) -> DataFrame:
        """A public layer, written as a table that later layers read."""
        return self._written(getattr(self, name)(), name)

    # ---- subscription grid -------------------------------------------------

    @cached_property
    def tasks(self) -> int:
        """Number of partitions for steps whose rows are much larger in memory than when shuffled."""
        return tasks_for(self.fact)

    @cached_property
    def arr_grid(self) -> DataFrame:
        cal = self.dim_calendar
        last = None
        if self.closed_only and cal is not None:
            cal = cal.where(F.col("closed"))
            last = cal.select(F.max("month_roll")).scalar()
        grid = aggregated_grid(self.fact, self.dim_customer, self.dim_product, cal, last_month=last, tasks=self.tasks)
        return with_arr(grid)

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        return self._written(df, name) if self.materialise else df

    @cached_property
    def subscriptions(self) -> DataFrame:
        """One row per subscription and type, its months with ARR and lags packed in arrays, and its fiscal-year-end values.

        Written: every later layer reads it.
        """
        packed = self._kept(packed_months(with_lags(self.arr_grid)), "lagged-grid")
        return self._kept(with_year_ends(packed, self.ytd_keys), "subscriptions")

    @cached_property
    def period_rows(self) -> DataFrame:
        """The grid with lags, fiscal-year-end values and deltas."""
        return month_rows(self.subscriptions)

    # ---- family and customer aggregates ------------------------------------

    @cached_property
    def families(self) -> DataFrame:
        """One row per family with its months packed, written once: contracts, features and totals all read it."""
        together = self.subscriptions.repartition(self.tasks, *M.FAMILY)
        return self._kept(M.family_aggregate(month_rows(together)), "family")

    @cached_property
    def contracted_families(self) -> DataFrame:
        """Families with their contract months, partitioned by parent.

        Their arrays of sums take some forty times more memory than room in a shuffle, so
        partitions sized by the shuffle would be sorted on disk.
        """
        return M.with_contracts(self.families.repartition(self.tasks, "customer_level_1"))

    @cached_property
    def family(self) -> DataFrame:
        return M.family_months(self.families)

    @cached_property
    def customer_contract(self) -> DataFrame:
        return M.customer_contract(self.family)

    @cached_property
    def customer_product_contract(self) -> DataFrame:
        return M.customer_product_contract(self.family)

    @cached_property
    def all_customer_months(self) -> DataFrame:
        contracts = M.family_months(self.contracted_families, "customer_join_month", "is_event")
        return M.gap_helpers(M.nonzero_neighbors(M.customer_month_totals(contracts)))

    @cached_property
    def customer_months(self) -> DataFrame:
        """Per (parent, month) over event rows: totals, nearest non-zero months and gap markers."""
        return self.all_customer_months.where("has_event")

    def _beside_family(self, families: DataFrame, values: tuple, carried: tuple = (), of_parent: tuple = ()) -> DataFrame:
        """Subscription months with the ``values`` of their family's month, matched null-safely.

        ``carried`` columns of the family are repeated; ``of_parent`` are values of the parent's month.
        """
        lags = {k: v for k, v in M.FAMILY_LAGS.items() if k in values}
        own = families.select(
            *[F.col(c).alias(f"_f_{c}") for c in (*M.FAMILY, "first_month", "last_month", "month_roll", *values)],
            *carried, *([f"_p_{c}" for c in ("first_month", "last_month", "month_roll", *of_parent)] if of_parent else []),
        )
        same = [self.subscriptions[k].eqNullSafe(own[f"_f_{k}"]) for k in M.FAMILY]
        joined = unpacked(self.subscriptions.join(own, same, "left"), lags, "_f_")
        joined = unpacked(joined, prefix="_p_") if of_parent else joined
        months = F.coalesce("month_roll", F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")))
        joined = joined.withColumn("_months", months)
        arrays = {c: in_months_of("_months", "_f_month_roll", f"_f_{c}") for c in values}
        return month_rows(joined, carried, arrays | {c: in_months_of("_months", "_p_month_roll", f"_p_{c}") for c in of_parent})

    # ---- subscription rows with every feature ------------------------------

    def _featured(self, *, volumes: bool = False, running: bool = False) -> DataFrame:
        """Subscription month rows with their family and customer-month features.

        NULL levels are matched null-safely, then the family sums are cleared
        for rows with a NULL level or type (such rows have no family in the movement
        layers). ``volumes`` adds the price shares, ``running`` the parent's running MRR.
        """
        parents = M.packed_customer_months(self.all_customer_months)
        parents = parents.withColumnsRenamed({c: f"_p_{c}" for c in parents.columns if c != "customer_level_1"})
        families = self.contracted_families.join(parents, "customer_level_1", "left")
        values = (*M.FAMILY_ARR, *(M.FAMILY_VOLUME if volumes else ()))
        carried = ("customer_join_month", "customer_churn_month", "product_start_month", "product_churn_month", "is_event")
        rows = self._beside_family(families, values, carried, ("gaps", *(["customer_cum_mrr"] if running else [])))
        levels = F.col("customer_level_1").isNotNull() & F.col("product_level_1").isNotNull() & F.col("revenue_type").isNotNull()
        shares = {k: v for k, v in M.price_volume_columns().items() if k.endswith("_price_share")} if volumes else {}
        rows = rows.withColumns({k: F.when(levels, v) for k, v in M.delta_sums().items()} | shares | M.gap_markers())
        rows = rows.drop("gaps", *values)
        rows = rows.withColumns(M.customer_flags()).withColumns(M.product_flags())
        rows = rows.withColumns(B.product_grew_columns())
        rows = rows.withColumns(B.ranked_product_columns())
        rows = rows.withColumns(B.gated_flag_columns())
        return rows.withColumns(B.bucket_columns())

    @cached_property
    def rows(self) -> DataFrame:
        """Subscription month rows with every feature."""
        return self._featured(volumes=True, running=True)

    @cached_property
    def movements(self) -> DataFrame:
        """Subscription month rows without price shares and running MRR, which most layers don't need."""
        return self._featured()

    @cached_property
    def event_rows(self) -> DataFrame:
        return self.movements.where("is_event")

    # ---- stand-alone layer views -------------------------------------------

    def monthly_revenue(self, grid: DataFrame | None = None) -> DataFrame:
        """Gap-free monthly revenue; ``grid`` may be ``period_rows``, which are read from a written layer."""
        grid = self.arr_grid if grid is None else grid
        return grid.withColumnRenamed("revenue_key", "monthly_revenue_key").select(*MONTHLY_REVENUE_COLUMNS)

    def revenue_lags(self) -> DataFrame:
        return self.period_rows.select(
            F.col("revenue_key").alias("monthly_revenue_key"), "month_roll", "arr", "arr_lm", "arr_l3m", "arr_ltm"
        )

    def volume_lags(self) -> DataFrame:
        return self.period_rows.select(
            F.col("revenue_key").alias("monthly_revenue_key"), "month_roll", "volume",
            "volume_lm", "volume_l3m", "volume_ltm", "volume_ytd",
        )

    def ytd_lag(self) -> DataFrame:
        return self.period_rows.select(
            F.col("revenue_key").alias("monthly_revenue_key"), "month_roll", "ytd_helper", "arr_ytd"
        )

    def delta_by_period(self) -> DataFrame:
        return self.period_rows.select(
            F.col("revenue_key").alias("monthly_revenue_key"), "month_roll", *[f"arr_{p}_delta" for p in PERIODS]
        )

    def product_delta_sums(self) -> DataFrame:
        return self.family.select(*_JOIN_KEYS, *[f"sum_arr_{p}_delta" for p in PERIODS])

    def _with_family_values(self, values: tuple) -> DataFrame:
        """Subscription months with sums of their family's month; NULL where a level is NULL."""
        return self._beside_family(self.families.dropna(subset=list(M.FAMILY)), values)

    @cached_property
    def period_sums(self) -> DataFrame:
        """Subscription months with the delta sums of their family; NULL where a level is NULL."""
        return self._with_family_values(M.FAMILY_ARR).withColumns(M.delta_sums())

    def period_revenue(self) -> DataFrame:
        return self.period_sums.select(*_period_revenue_columns())

    def period_price_volume(self) -> DataFrame:
        """Period revenue with the price effect, price shares and change flags of its family."""
        rows = self._with_family_values((*M.FAMILY_ARR, *M.FAMILY_VOLUME)).withColumns(M.delta_sums())
        effects = M.price_volume_columns()
        found = F.col("sum_arr").isNotNull()
        return rows.select(
            *_period_revenue_columns(), F.when(found, effects["lm_price_effect"]).alias("abs_price_lm_delta"),
            *[effects[f"{p}_price_share"].alias(f"percentage_price_change_{p}") for p in PERIODS],
            *[F.when(found, v).alias(k) for k, v in M.price_volume_flags().items()],
        )

    def customer_lifecycle_events(self) -> DataFrame:
        return self.movements.where(
            F.col("customer_level_1").isNotNull() & F.col("customer_join_month").isNotNull()
        ).select(
            F.col("revenue_key").alias("customer_lifecycle_events_key"), "customer_level_1", "month_roll",
            *CUSTOMER_FLAGS,
        )

    def customer_product_lifecycle_events(self) -> DataFrame:
        return self.event_rows.select(
            F.col("revenue_key").alias("customer_product_lifecycle_events_key"), "customer_level_1",
            "product_level_1", "month_roll", *PRODUCT_FLAGS,
        )

    def product_grew(self) -> DataFrame:
        return self.movements.select(F.col("revenue_key").alias("period_revenue_key"), "month_roll", *GREW_FLAGS)

    def ranked_product(self) -> DataFrame:
        ranked = self.movements.drop(*RANKED_FLAGS).withColumns(B.ranked_product_columns())
        return ranked.where("is_event").select(
            F.col("revenue_key").alias("period_revenue_key"), "month_roll", *RANKED_FLAGS
        )

    def customer_month_totals(self) -> DataFrame:
        return self.customer_months.select(
            "customer_level_1", "month_roll", "total_arr", "total_arr_l3m", "total_arr_ltm", "total_arr_ytd",
            "any_nonzero_arr",
        )

    def nonzero_neighbors(self, period: str) -> DataFrame:
        sfx = "" if period == "lm" else f"_{period}"
        return self.customer_months.select(
            "customer_level_1", "month_roll", f"prev_nonzero_month{sfx}", f"next_nonzero_month{sfx}"
        )

    def gap_helpers(self) -> DataFrame:
        return self.customer_months.select(
            "customer_level_1", "month_roll", "deactivation_helper", "reactivation_helper",
            "intermittent_churn_helper", "winback_helper", "l3m_reactivation_helper", "l3m_winback_helper",
            "ltm_reactivation_helper", "ltm_winback_helper", "ytd_reactivation_helper", "ytd_winback_helper",
        )

    def customer_product_revenue_events(self) -> DataFrame:
        return self.event_rows.select(
            F.col("revenue_key").alias("customer_product_revenue_events_key"), "customer_key", "customer_level_1",
            "product_key", "product_level_1", "entity_key", "other_key", "month_roll", "revenue_type",
            "winback_helper", "deactivation_helper", "reactivation_helper", "intermittent_churn_helper",
            "l3m_reactivation_helper", "l3m_winback_helper", "ltm_reactivation_helper", "ltm_winback_helper",
            "ytd_reactivation_helper", "ytd_winback_helper", *RANKED_FLAGS,
        )

    def delta_revenue(self) -> DataFrame:
        cols = [c for p in PERIODS for c in B.bucket_names(p)]
        return self.event_rows.select(F.col("revenue_key").alias("delta_revenue_key"), "month_roll", *cols)

    def rpt_revenue(self, *, with_level: bool = False) -> DataFrame:
        return R.rpt_revenue(self._featured(running=True), levels=("customer_level_1",) if with_level else ())

    def two_level_rpt_revenue(self) -> DataFrame:
        """The revenue report with (parent account, segment) as the customer.

        Contract months and running MRR come from one aggregate per pair and month;
        a pair with a NULL part matches nothing.
        """
        levels = ("customer_level_1", "customer_level_2")
        grid = self._written(self.arr_grid, "arr-grid") if self.materialise else self.arr_grid
        return R.rpt_revenue(grid.join(M.running_contract(grid, levels), [*levels, "month_roll"], "left"), levels=levels)

    def non_recurring_default(self) -> DataFrame:
        """Non-recurring LTM bridge input derived from the movement layers."""
        return self.event_rows.where(F.col("revenue_type") == "Non-Recurring").select(
            "revenue_key", "customer_key", "product_key", "entity_key", "other_key", "revenue_type", "month_roll",
            "arr", "arr_ltm", F.col("ltm_delta_cross_sell").alias("cross_sell"),
            F.col("ltm_delta_customer_new").alias("new_customer"),
        )

    def rpt_revenue_bridge(self, *, price_volume: bool = False) -> DataFrame:
        """The ARR bridge; ``price_volume`` adds upsell / downsell split into price and volume parts."""
        nr = self.non_recurring if self.non_recurring is not None else self.non_recurring_default()
        rows = self._priced_rows() if price_volume else self.event_rows
        return R.rpt_revenue_bridge(rows, nr, price_volume=price_volume)

    def two_level_bridge(self) -> DataFrame:
        """The ARR bridge with (parent account, segment) as the customer and (family, line) as the product in every layer.

        Each pair of levels becomes one level, NULL if either part is, so all layers work
        on pairs as they do on single levels. Rows carry their four levels.
        """
        pair = lambda a, b: F.concat(F.octet_length(a), F.lit(":"), a, F.lit("/"), b)  # the length tells where the first level ends
        customers = self.dim_customer.withColumn("customer_level_1", pair("customer_level_1", "customer_level_2"))
        products = self.dim_product.withColumn("product_level_1", pair("product_level_1", "product_level_2"))
        bridge = RevenueModel(self.fact, customers, products, self.dim_calendar, self.non_recurring, closed_only=self.closed_only).rpt_revenue_bridge()
        levels = lambda dim, name: dim.select(f"{name}_key", f"{name}_level_1", f"{name}_level_2")
        found = bridge.join(levels(self.dim_customer, "customer"), "customer_key", "left").join(levels(self.dim_product, "product"), "product_key", "left")
        return found.select(*R.BRIDGE_COLUMNS, "customer_level_1", "customer_level_2", "product_level_1", "product_level_2")

    def _priced_rows(self) -> DataFrame:
        """Event rows with the price and volume parts of upsell and downsell."""
        return self._featured(volumes=True).where("is_event").withColumns(self._price_volume_parts())

    def _price_volume_parts(self) -> dict:
        share = {p: F.coalesce(F.col(f"{p}_price_share"), F.lit(0.0)) for p in PERIODS}
        parts = {}
        for p in PERIODS:
            for kind in ("upsell", "downsell"):
                amount = F.col(f"{p}_delta_{kind}").cast("double")
                parts[f"{p}_delta_{kind}_price"] = amount * share[p]
                parts[f"{p}_delta_{kind}_volume"] = amount * (1 - share[p])
        return parts

    def rpt_waterfall(self, *, extra_kpis: bool = False) -> DataFrame:
        bridge = self.table("rpt_revenue_bridge") if self.layers else self.rpt_revenue_bridge()
        return R.rpt_waterfall(bridge, extra_kpis=extra_kpis)

    def bridge_tie_out(self) -> DataFrame:
        """Rows where the ten buckets of a period do not add up to ``arr - arr_p`` (report only)."""
        structs = []
        for p in PERIODS:
            total = F.lit(0).cast(AMOUNT)
            for c in B.bucket_names(p):
                total = total + F.col(c)
            gap = (F.col("arr") - F.col(f"arr_{p}") - total).cast(AMOUNT)
            structs.append(F.struct(F.lit(p).alias("period_type"), gap.alias("gap")))
        return (
            self.event_rows.select(
                F.col("revenue_key").alias("delta_revenue_key"), "month_roll", "revenue_type",
                F.inline(F.array(*structs)),
            )
            .where(F.col("gap") != 0)
            .select("delta_revenue_key", "month_roll", "period_type", "revenue_type", "gap")
        )

    def price_volume_effects(self) -> DataFrame:
        pv = M.price_volume_columns()
        return self.family.select(*_JOIN_KEYS, *[v.alias(k) for k, v in pv.items()])

    def price_volume_split(self) -> DataFrame:
        cols = [
            F.col(f"{p}_delta_{kind}_{part}").alias(f"{p}_delta_{part}_{kind}")
            for p in PERIODS for kind in ("upsell", "downsell") for part in ("price", "volume")
        ]
        return self._priced_rows().select(F.col("revenue_key").alias("delta_revenue_key"), "month_roll", *cols)
