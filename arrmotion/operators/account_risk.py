"""Risk that a parent account stops paying, learned from accounts that stopped before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrmotion.functions.dates import month_index

#: an account is lost when it pays in none of this many following months
LOSS_MONTHS = 3
#: months before the latest paid one that are scored
SCORED_MONTHS = 14
#: the newest months learned from lie this far back, so their outcomes precede every scored month
LEARNED_MONTHS_BACK = SCORED_MONTHS + LOSS_MONTHS + 1

SIGNALS = ("log_subscriptions", "log_tenure", "paid_share", "subscriptions_kept", "revenue_kept")


def account_months(monthly: DataFrame) -> DataFrame:
    """Each month in which a parent account pays, with its signals and whether the account is then lost.

    Signals look only at the month and those before it. An account has at most one row
    for each calendar month, which bounds the windows.
    """
    paid = (
        monthly.filter("customer_level_1 IS NOT NULL AND mrr != 0")
        .groupBy("customer_level_1", "month_roll")
        .agg(F.count("*").alias("subscriptions"), F.sum("mrr").cast("double").alias("mrr"))
        .withColumn("at", month_index("month_roll"))
    )
    ordered = Window.partitionBy("customer_level_1").orderBy("at")
    year = ordered.rangeBetween(-11, 0)
    tenure = F.col("at") - F.min("at").over(ordered) + 1
    best = F.max("mrr").over(year)
    return paid.select(
        "customer_level_1", "month_roll", "at",
        F.log("subscriptions").alias("log_subscriptions"),
        F.log(tenure).alias("log_tenure"),
        (F.count("*").over(year) / F.least(tenure, F.lit(12))).alias("paid_share"),
        (F.col("subscriptions") / F.max("subscriptions").over(year)).alias("subscriptions_kept"),
        F.when(best > 0, F.greatest(F.col("mrr") / best, F.lit(0.0))).otherwise(0.0).alias("revenue_kept"),
        F.coalesce(F.lead("at").over(ordered) > F.col("at") + LOSS_MONTHS, F.lit(True)).cast("int").alias("lost"),
    )


def account_loss_risk(months: DataFrame) -> DataFrame:
    """Score the latest months of every paying account; ``months`` comes from :func:`account_months`.

    ``lost`` is NULL where the following months are still open. Without both lost and kept
    accounts to learn from, every score is the smoothed share of lost ones.
    """
    latest = months.agg(F.max("at")).first()[0]
    if latest is None:
        return months.select("customer_level_1", "month_roll", F.lit(0.0).alias("score"), "lost")
    rows = VectorAssembler(inputCols=list(SIGNALS), outputCol="signals").transform(months)
    past = rows.filter(F.col("at") <= latest - LEARNED_MONTHS_BACK)
    scored = rows.filter(F.col("at") >= latest - SCORED_MONTHS)
    n, lost = past.agg(F.count("*"), F.coalesce(F.sum("lost"), F.lit(0))).first()
    if 0 < lost < n:
        model = LogisticRegression(featuresCol="signals", labelCol="lost", probabilityCol="chances", regParam=1e-4).fit(past)
        scored = model.transform(scored).withColumn("score", vector_to_array("chances")[1])
    else:
        scored = scored.withColumn("score", F.lit((lost + 0.5) / (n + 1)))
    return scored.select(
        "customer_level_1", "month_roll", "score", F.when(F.col("at") <= latest - LOSS_MONTHS, F.col("lost")).alias("lost")
    )
