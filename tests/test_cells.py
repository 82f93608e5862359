"""Search by cells against the full search, on made-up clusters of vectors."""

import numpy as np
import pytest

from arrmotion.plans import retrieval_jobs as RJ
from conftest import data_dir

K = 5


@pytest.fixture(scope="module")
def clusters(spark):
    """3,000 blocks in 30 clusters, a third of them with one and the same vector, and 90 queries near the clusters."""
    random = np.random.default_rng(3)
    middles = random.normal(0, 10, (30, 64))
    vectors = [middles[i % 30] + random.normal(0, 0.3, 64) for i in range(3_090)]
    vectors[:1_000] = [vectors[0]] * 1_000
    rows = [(f"v{i:05}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    blocks = spark.createDataFrame(rows[:3_000], "block_id string, vec array<float>")
    queries = spark.createDataFrame([*rows[3_000:], ("same", rows[0][1])], "qid string, vec array<float>")
    return queries, blocks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_questions_get_the_hits_of_the_full_search(spark, scale):
    full = RJ.filtered_topk(spark, data_dir(scale)).select("request_id", "rank", "block_id", "distance")
    assert sorted(RJ.approx_topk_similarity(spark, data_dir(scale)).collect()) == sorted(full.collect())
