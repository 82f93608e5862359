"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates, an exact search for what these leave, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.components import components
from arrmotion.llm.hashing import STEP, mix, sequence_hashes, word_hashes
from arrmotion.llm.shared import give_back_memory, join_group_totals, salt, stored

#: at a similarity of 0.8, two documents share none of the buckets once in twenty million pairs
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: rounds of candidates; from the second on, only buckets whose documents are not linked yet take part
ROUNDS = 2
#: centres of such a bucket in each later round; the exact search finds what they miss with fewer comparisons than more centres
CENTRES = 3
#: slots, at most, of the table that tells rare shingles from common ones
SLOTS = 1 << 22
SLOTS_PER_PART = 1 << 16
#: rows of a common shingle that one task joins to the others
ROWS_PER_PART = 512
#: limit of the bitmap by which tasks find the documents to compare
FILTER_BITS = 1 << 27
#: the bins an empty bin borrows from, in order; a filled bin comes first in its own row
BORROW = np.stack([np.append(i, np.delete(order, np.flatnonzero(order == i))) for i, order in enumerate(np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1))])


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, words compared without case of A-Z."""

    def split(group: list[bytes]) -> Iterator[np.ndarray]:
        starts, hashes = word_hashes(np.frombuffer(b"\n".join(group), dtype=np.uint8))
        edges = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in group]))
        for a, b in zip(edges[:-1], edges[1:]):
            yield np.unique(sequence_hashes(hashes[a:b], min(length, b - a))) if b > a else np.zeros(0, np.uint64)

    group, size = [], 0
    for text in texts.cast(pa.binary()):
        group.append((text.as_py() or b"").lower())
        size += len(group[-1])
        if size > 1 << 21:
            yield from split(group)
            group, size = [], 0
    if group:
        yield from split(group)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket of each band: the smallest hash of each bin, empty bins filled from others, hashed in groups of ROWS."""
    values = np.sort(mix(shingles))
    bins = (values >> np.uint64(57)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    least = np.zeros(BINS, dtype=np.uint64)
    least[filled] = values[first]
    has = np.zeros(BINS, dtype=bool)
    has[filled] = True
    source = BORROW[np.arange(BINS), has[BORROW].argmax(axis=1)]
    rows = least[source].reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * STEP + rows[:, i])
    return keys


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the whole set, and the buckets of every row."""

    def run(batches):
        for batch in batches:
            sizes, sets, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), length):
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(band_keys(shingles).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "buckets"],
            )
        give_back_memory()

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


def sets_of(wanted: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """doc_id and shingle set of the wanted documents.

    Their ids are marked in a bitmap of FILTER_BITS bits at most, by which tasks skip
    other texts before anything is shuffled. A few more documents may pass.
    """
    bits = min(FILTER_BITS, max(1 << 15, 1 << (64 * wanted.count()).bit_length()))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    parts = wanted.select((spot + 1).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("marks"))
    marks = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * len(row.marks)
        marks[start : start + len(row.marks)] = np.frombuffer(row.marks, np.uint8)
    lookup = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches):
        for batch in batches:
            spots = batch.column("spot").to_numpy()
            batch = batch.filter(pa.array((lookup.value[spots >> 3] >> (spots & 7).astype(np.uint8) & 1).astype(bool)))
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])
        give_back_memory()

    found = docs.select("doc_id", "text", spot.alias("spot")).mapInArrow(run, "doc_id long, shingles binary")
    return stored(found, "shingle-sets").repartition("doc_id").dropDuplicates()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8")
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                similar.append(100 * both >= percent * (len(a) + len(b) - both))
            chosen = pa.array(similar, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(chosen), batch.column("b").filter(chosen)], ["a", "b"])
        give_back_memory()

    # many documents may be compared with one: its set goes to a few parts
    spread = pairs.withColumn("_salt", salt("a", 8))
    left = spread.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    right = spread.select("b", "_salt").distinct().join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return left.join(right, ["b", "_salt"]).select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def shingle_counts(sets: DataFrame, slots: int) -> np.ndarray:
    """How many shingles of the sets fall into each slot."""

    def count(batches):
        seen = np.zeros(slots, dtype=np.uint32)
        for batch in batches:
            for shingles in batch.column("shingles"):
                at, hits = np.unique(np.frombuffer(shingles.as_buffer(), "<u8") % np.uint64(slots), return_counts=True)
                seen[at] += hits.astype(np.uint32)
        for part in range(slots // SLOTS_PER_PART):
            own = seen[part * SLOTS_PER_PART : (part + 1) * SLOTS_PER_PART]
            if len(at := np.flatnonzero(own)):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "slots": pa.array([at.astype("<u4").tobytes()], pa.binary()), "counts": pa.array([own[at].tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS_PER_PART, dtype=np.uint32)
        for at, hits in zip(table["slots"].to_pylist(), table["counts"].to_pylist()):
            total[np.frombuffer(at, "<u4")] += np.frombuffer(hits, np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counts = np.zeros(slots, dtype=np.uint32)
    parts = sets.select("shingles").mapInArrow(count, "part int, slots binary, counts binary")
    for row in parts.groupBy("part").applyInArrow(add, "part int, counts binary").toLocalIterator():
        counts[row.part * SLOTS_PER_PART : (row.part + 1) * SLOTS_PER_PART] = np.frombuffer(row.counts, np.uint32)
    return counts


def pairs_by_rare_shingles(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different groups, with all that are similar enough among them.

    ``left`` has doc_id, n_shingles and group. With every set in one order, rare
    shingles first, the first shingle that two similar sets share stands near the
    start of both, as all they share comes from there on. So only the starts are
    joined. ``reach`` is the size of the largest set that can still be similar if
    nothing before the shingle is shared.
    """
    known = join_group_totals(left, ["group"], "doc_id", members=(F.count("*"), "sum")).join(sets, "doc_id")
    total = left.agg(F.sum("n_shingles")).first()[0]
    slots = min(SLOTS, max(SLOTS_PER_PART, 1 << (2 * total).bit_length()))
    lookup = left.sparkSession.sparkContext.broadcast(shingle_counts(known, slots))

    def starts(batches):
        for batch in batches:
            found, reach = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in batch.column("shingles"):
                own = np.frombuffer(shingles.as_buffer(), "<u8")
                counts = lookup.value[own % np.uint64(slots)]
                order = np.lexsort((own, counts))[: len(own) - -(-percent * len(own) // 100) + 1]
                shared = np.flatnonzero(counts[order] > 1)
                found.append(own[order[shared]])
                reach.append((100 + percent) * (len(own) - shared) // percent - len(own))
            at = np.repeat(np.arange(len(batch)), [len(f) for f in found[1:]])
            rows = batch.select(["doc_id", "n_shingles", "group", "members"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(reach))], [*rows.schema.names, "shingle", "reach"])
        give_back_memory()

    rows = known.select("doc_id", "n_shingles", "group", "members", "shingles").mapInArrow(starts, "doc_id long, n_shingles long, group long, members long, shingle long, reach long")
    rows = join_group_totals(
        stored(rows, "rare-shingles"), ["shingle"], "doc_id", holders=(F.count("*"), "sum"), least=(F.min("n_shingles"), "min"),
        low=(F.min("group"), "min"), high=(F.max("group"), "max"), largest=(F.max(F.struct("members", "group")), "max"),
    ).filter("low != high AND reach >= least")
    rows = stored(rows.withColumn("parts", F.expr(f"holders div {ROWS_PER_PART} + 1")), "shared-shingles")
    # one document of each pair is outside the shingle's largest group; the rows of a common shingle go to several parts
    one = rows.filter("group != largest.group").select("shingle", F.expr("pmod(xxhash64(doc_id), parts)").alias("part"), F.struct("doc_id", "n_shingles", "group", "reach").alias("a"))
    other = rows.select("shingle", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.struct("doc_id", "n_shingles", "group", "reach").alias("b"))
    met = one.join(other, ["shingle", "part"]).filter("a.group != b.group AND a.reach >= b.n_shingles AND b.reach >= a.n_shingles")
    return met.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word shingles.

    Two documents are linked if their sets share ``percent`` % of their union.
    Words stand between white space and are compared without case of A-Z; a text of
    fewer than ``shingle_words`` words is one shingle. Returns for each row of
    ``docs`` (doc_id, text) doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (it is that document). Null, empty and blank texts have no
    shingles and are linked to nothing. Rows that repeat a doc_id share its group.
    Rows without doc_id are linked to nothing either: they have no component_id and
    are kept. Other columns are ignored.

    Documents with equal sets are first taken together, so copies make no pairs. In
    each bucket, every document is compared with one other, the bucket's centre, so
    candidates grow with the rows. Buckets that still hold documents of several
    groups get new centres at random in the next round. What is still mixed after
    the last round is searched for all similar pairs by rare shingles. Confirmation
    reads the full sets, so no wrong link is made; a right one is lost only if the
    pair, and all paths around it, have no bucket in common.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(signatures(docs, shingle_words), "signatures")
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").select("doc_id", "set_key")
    copies = join_group_totals(filled, ["set_key"], "doc_id", first=(F.min("doc_id"), "min")).select("doc_id", "first").distinct()
    copies = stored(copies, "set-copies")
    twice = copies.groupBy("doc_id").agg(F.min("first").alias("b"), F.max("first").alias("high")).filter("b != high").drop("high")
    twice = stored(copies.join(twice, "doc_id").select(F.col("first").alias("a"), "b"), "repeated-ids")
    single = copies.filter("doc_id = first").select("doc_id")
    rows = signed.join(single, "doc_id", "left_semi").select("doc_id", "n_shingles", F.col("doc_id").alias("group"), F.explode("buckets").alias("bucket"))
    links = named = sets = None
    if not twice.isEmpty():
        links = twice
        named = components(links).select(F.col("node").alias("doc_id"), "component")
    fits = lambda size, other: 100 * F.least(size, other) >= percent * F.greatest(size, other)  # else too unlike in size to be linked
    for number in range(ROUNDS):
        # the smallest id after flipping bits names a centre; buckets that hold much the same documents agree on theirs
        flips = [F.xxhash64(F.lit(number), F.lit(i)) for i in range(CENTRES)] if number else [F.lit(0).cast("long")]
        open_buckets = rows.groupBy("bucket").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"),
            F.array(*(F.struct(F.min(order).bitwiseXOR(flip).alias("id"), F.min_by("n_shingles", order).alias("size")) for flip in flips for order in [F.col("doc_id").bitwiseXOR(flip)])).alias("centres"),
        ).filter("low != high").filter(F.col("size") > (2 if number else 1))
        met = stored(rows.join(open_buckets.select("bucket", "centres"), "bucket"), "open-buckets")
        rows = met.drop("centres")
        if sets is None:
            sets = sets_of(rows.select("doc_id").distinct(), docs.filter("doc_id IS NOT NULL"), shingle_words)
        # a document has BANDS buckets at most, so its list of centres is short
        pairs = met.groupBy("doc_id", "group", "n_shingles").agg(F.array_distinct(F.flatten(F.collect_set("centres"))).alias("centres"))
        others = F.filter("centres", lambda c: (c["id"] != F.col("doc_id")) & fits(c["size"], F.col("n_shingles")))
        pairs = pairs.select("doc_id", "group", F.explode(others["id"]).alias("centre"))
        if named is not None:
            pairs = pairs.join(named.select(F.col("doc_id").alias("centre"), "component"), "centre", "left")
            pairs = pairs.filter(F.col("group") != F.coalesce("component", "centre"))
        pairs = stored(pairs.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct(), "candidates")
        if pairs.isEmpty():
            break
        found = stored(confirmed(pairs, sets, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        named = components(links).select(F.col("node").alias("doc_id"), "component")
        rows = rows.join(named, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "group").alias("group"), "bucket")
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    left = stored(rows.join(mixed, "bucket", "left_semi").select("doc_id", "n_shingles", "group").distinct(), "mixed-documents")
    if not left.isEmpty():
        pairs = stored(pairs_by_rare_shingles(left, sets, percent), "candidates")
        found = stored(confirmed(pairs, sets, percent), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            named = components(links).select(F.col("node").alias("doc_id"), "component")
    if named is not None:
        copies = copies.join(named.select(F.col("doc_id").alias("first"), "component"), "first", "left")
        copies = copies.select("doc_id", F.coalesce("component", "first").alias("first")).distinct()
    return signed.join(copies, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"), F.coalesce("first", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept")
    )
