"""Quality filter: a text classifier whose verdicts are shrunk towards what is known of the document's site."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import give_back_memory, join_group_totals, stored

#: labelled documents the classifier is fitted on, at most; the fit runs on the driver
TRAINING_DOCS = 4000
#: documents of the sample that must hold a feature before it gets a weight
LEAST_DOCS = 4
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
STEPS = 80


def features(token: str) -> list[str]:
    """A token and, for words, its beginnings, which inflected and joined forms share."""
    return [token, f"{token[:4]}-", f"{token[:5]}-"] if len(token) > 5 else [token]


def tokens(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower()))


def fit(texts: list[str], unwanted: list[bool]) -> tuple[dict[str, float], float]:
    """Logistic regression on the presence of features: weights and intercept."""
    held = lambda text: {f for t in tokens(text) for f in features(t)}
    frequency = Counter()
    for text in texts:
        frequency.update(held(text))
    column = {f: i for i, f in enumerate(sorted(f for f, n in frequency.items() if n >= LEAST_DOCS))}
    y = np.array(unwanted, dtype=float)
    if not column or y.min() == y.max():
        return {}, 0.0
    del frequency
    columns = [np.array([column[f] for f in held(text) if f in column], dtype=np.int64) for text in texts]
    row, col = np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate(columns)
    weights, bias = np.zeros(len(column)), math.log(y.mean() / (1 - y.mean()))
    slope, bias_slope = np.full(len(column), 1e-8), 1e-8
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[col], len(texts)), -30, 30))) - y
        gradient = np.bincount(col, error[row], len(column)) + 0.1 * weights
        slope += gradient**2
        bias_slope += error.sum() ** 2
        weights -= 0.3 * gradient / np.sqrt(slope)
        bias -= 0.3 * error.sum() / math.sqrt(bias_slope)
    return {f: float(weights[i]) for f, i in column.items()}, float(bias)


def _logit(p):
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Probability that each document is unwanted (low quality or toxic), and whether it is kept.

    ``docs`` has doc_id, text and the two columns that name a document's site:
    ``host`` and, below it, ``path``; ``labels`` has doc_id, quality and toxic.
    Returns for each row of ``docs`` doc_id, text_score (log odds from the text),
    host_rate and path_rate (posterior shares of unwanted documents), p_unwanted
    and kept. Null texts are empty, null sites form a site of their own. Without
    labels of both kinds, nothing is known and every document is kept.

    The classifier is fitted on ``training_docs`` labelled documents, chosen by a
    hash of their id. The site rates come from all documents: a host's rate is
    shrunk towards the overall rate, a path's towards its host's, the more so the
    fewer documents they have.
    """
    known = labels.filter("quality IS NOT NULL OR toxic IS NOT NULL").select(
        F.col("doc_id"), (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("unwanted")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").collect()
    weights, bias = fit([r.text for r in rows], [r.unwanted for r in rows]) if rows else ({}, 0.0)
    if not weights:
        bias = -math.inf
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        known = shared.value
        sums: dict[str, float] = {}
        for batch in batches:
            if len(sums) > 300_000:
                sums.clear()
            scores = []
            for text in batch.column("text"):
                total = bias
                for token in tokens(text.as_py()):
                    if (value := sums.get(token)) is None:
                        value = sums[token] = sum(known.get(f, 0.0) for f in features(token))
                    total += value
                scores.append(max(-30.0, min(30.0, total)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(scores, pa.float64())], ["doc_id", "host", "path", "text_score"])
        del sums
        give_back_memory()

    read = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
    )
    scored = stored(read.mapInArrow(score, "doc_id long, host string, path string, text_score double"), "quality-scores")
    scored = scored.withColumn("p", 1 / (1 + F.exp(-F.col("text_score"))))
    hosts = scored.groupBy("host").agg(F.count("*").alias("n"), F.sum("p").alias("s"))
    overall = hosts.agg(F.sum("s") / F.sum("n"), F.sum("n"), F.sum(F.col("s") * F.col("s") / F.col("n")), F.count("*")).first()
    mean = min(1 - 1e-6, max(1e-6, overall[0] or 0.0))
    # spread of the hosts' rates beyond that of chance gives the weight of the prior, in documents
    spread = ((overall[2] or 0.0) - (overall[1] or 0) * mean**2 - overall[3] * mean * (1 - mean)) / max(1, overall[1] or 0)
    prior = min(1e4, max(2.0, mean * (1 - mean) / max(spread, 1e-9)))
    rated = join_group_totals(scored, ["host"], "doc_id", host_n=(F.count("*"), "sum"), host_s=(F.sum("p"), "sum"))
    rated = join_group_totals(rated, ["host", "path"], "doc_id", path_n=(F.count("*"), "sum"), path_s=(F.sum("p"), "sum"))
    bounded = lambda rate: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    return (
        rated.withColumn("host_rate", bounded((F.col("host_s") + prior * mean) / (F.col("host_n") + prior)))
        .withColumn("path_rate", bounded((F.col("path_s") + prior * F.col("host_rate")) / (F.col("path_n") + prior)))
        .withColumn("p_unwanted", 1 / (1 + F.exp(-(F.col("text_score") + _logit(F.col("path_rate")) - math.log(mean / (1 - mean))))))
        .select("doc_id", "text_score", "host_rate", "path_rate", "p_unwanted", (F.col("p_unwanted") < threshold).alias("kept"))
    )
