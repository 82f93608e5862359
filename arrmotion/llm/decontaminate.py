"""Search for short test items inside long documents, by containment of word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import stored

WORDS = 5
CONTAINED = 0.8


def words(text: Column) -> Column:
    """Lower-cased words between white space."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _hashes(words: str) -> Column:
    """Hash of the shingle that starts at each word but the last four."""
    run = ", ".join([f"get({words}, i + {k})" for k in range(1, WORDS)])
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - {WORDS - 1}, 0)), (w, i) -> xxhash64(w, {run}))")


def _texts(words: str, length: int = WORDS) -> Column:
    """Text of each run of ``length`` words."""
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - {length - 1}, 0)), (w, i) -> array_join(slice({words}, i + 1, {length}), ' '))")


def contaminated(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs of a document and a test item of which it holds a share of ``contained`` or more.

    ``docs`` has doc_id and text, ``items`` item_id and text. The share is that of
    the item's distinct shingles of five lower-cased words that the document has
    too. An item of fewer than five words is one shingle, found wherever these words
    follow each other. Returns doc_id, item_id, n_item, n_shared and containment. Null
    and empty texts match nothing. Rows that repeat an id count once. Other columns are
    ignored.

    MinHash sketches are sized by the item: of n shingles, those with the smallest
    hashes, one more than may be missing. A document that holds enough of the item
    has at least one of them, whatever the document's length, so the search loses
    no pair. The pairs it finds are verified on the texts of all shingles.
    """
    listed = items.select("item_id", words(F.col("text")).alias("words"))
    sized = (
        listed.select("item_id", _texts("words").alias("held"), _hashes("words").alias("hashes")).filter(F.size("held") > 0)
        .select("item_id", F.array_distinct("held").alias("held"), F.array_sort(F.array_distinct("hashes")).alias("hashes"))
        .withColumn("missing", (F.size("held") - F.ceil(F.size("held") * contained - 1e-9)).cast("int"))
    )
    sized = stored(sized, "test-items")
    sketch = stored(sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), F.col("missing") + 1)).alias("hash")).distinct(), "item-sketches")
    read = docs.select("doc_id", words(F.col("text")).alias("words"))
    # the sketches are read back from files, so Spark broadcasts them only if they are small enough
    pairs = read.select("doc_id", F.explode(_hashes("words")).alias("hash")).join(sketch, "hash").select("doc_id", "item_id").distinct()
    pairs = stored(pairs, "contamination-pairs")
    suspects = pairs.join(sized.select("item_id", "held"), "item_id")
    texts = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words(F.col("text")).alias("words"))
    found = (
        texts.select("doc_id", F.array_distinct(_texts("words")).alias("own")).join(suspects, "doc_id")
        .select("doc_id", "item_id", F.size("held").alias("n_item"), F.size(F.array_intersect("held", "own")).alias("n_shared"))
        .filter(F.col("n_shared") >= F.ceil(F.col("n_item") * contained - 1e-9))
        .withColumn("containment", F.col("n_shared") / F.col("n_item")).distinct()
    )
    short = listed.filter(F.size("words").between(1, WORDS - 1)).select("item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("run")).distinct()
    for length in sorted(r.length for r in short.select("length").distinct().collect()):
        runs = read.select("doc_id", F.explode(F.array_distinct(_texts("words", length))).alias("run"))
        held = runs.join(stored(short.filter(F.col("length") == length).drop("length"), "short-items"), "run").select("doc_id", "item_id").distinct()
        found = found.unionByName(held.select("*", F.lit(1).alias("n_item"), F.lit(1).alias("n_shared"), F.lit(1.0).alias("containment")))
    return found
