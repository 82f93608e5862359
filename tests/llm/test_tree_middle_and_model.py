"""Fill-in-the-middle examples, conversation trees and the language model against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import SparkSession

from arrmotion.llm import conversation_tree, ngram_model
from arrmotion.llm.conversation_tree import NODE, prefix_tree
from arrmotion.llm.fill_middle import Widths, fill_in_middle, restored
from arrmotion.llm.ngram_model import score, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def spark():
    session = (
        SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-tests-"))
    return session


def documents(spark, rows):
    """A table with columns that no job asks for, one of them named like a helper column."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n long").repartition(3)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: empty, blank, with marks, with characters of one to four bytes, repeated ids and a very long one."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choices("abé漢😀x\x85", k=pick.randint(1, 6)))
    rows = [(i, "".join(word() + pick.choice([" ", "\n\t ", "  "]) for _ in range(pick.randint(0, 30))).removesuffix(" ")) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, " \n"), (303, "a <S> b c d"), (303, "second text of this id"), (None, "a b c d"), (304, "é 漢 " * 200_000)]


def test_widths():
    text = "aé漢b😀😀c"
    widths = Widths(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        place = len(text[:i].encode())
        assert (widths.chars(place), widths.bytes(i)) == (i, place)


@pytest.mark.parametrize("unit", ["word", "character"])
def test_fill_in_middle(spark, unit):
    got = Counter(tuple(r) for r in fill_in_middle(documents(spark, odd_texts()), unit=unit).withColumn("restored", restored()).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored").collect())
    expected = Counter()
    for i, text in odd_texts():
        text = text or ""
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        units = UNIT.findall(text) if unit == "word" else list(text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected[i, len(units), "plain", None, None, text, text] += 1
        elif h[3] % 100 < 80:
            expected[i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text] += 1
        else:
            expected[i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text] += 1
    assert got == expected and len({key[2] for key in got}) == 3


def chats() -> list[tuple]:
    """Made-up chat turns that share beginnings; with copies, one long conversation, nulls, ties and repeated rows."""
    pick, rows = random.Random(3), []
    for c in range(120):
        for turn in range(pick.randint(1, 5)):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["hello", "hé", ""])))
    rows += [(200, t, "user", "hello") for t in range(60)]
    rows += [(201, None, None, None), (201, 1, "user", "b"), (201, 1, "user", "a"), (201, 1, "user", "a"), (None, 1, "user", "x")]
    return rows


@pytest.mark.parametrize("part_bits", [12, 2])
def test_prefix_tree(spark, monkeypatch, part_bits):
    monkeypatch.setattr(conversation_tree, "PART_BITS", part_bits)
    monkeypatch.setattr(conversation_tree, "ENDS_BITS", part_bits + 2)
    table = spark.createDataFrame([(*r, 1) for r in chats()], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    nodes, ends = prefix_tree(table, spark.createDataFrame([(7,), (500,), (501,), (None,)], "conv_id long").union(table.select("conv_id")))
    talks = defaultdict(list) | {500: [], 501: []}
    for c, turn, role, text in chats():
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c, talk in sorted(talks.items()):
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    expected = {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node]) for node, own in members.items()}
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(members)
    lists = defaultdict(list)
    for r in ends.orderBy(*NODE, "part").collect():
        lists[r.depth, r.key_1, r.key_2] += r.conv_ids
    assert sorted(lists.values()) == sorted(m for m in ([c for c in own if talks[c] == node] for node, own in members.items()) if m)


def kneser_ney(texts: list[list[str]], order: int):
    """Probability of a word after its context, by the definition of the model."""
    counts = {order: Counter()}
    for words in texts:
        padded = ["<s>"] * (order - 1) + words + ["</s>"]
        counts[order].update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    for n, grams in counts.items():
        of = Counter(grams.values())
        share = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
        raw = [k - (k + 1) * share * of[k + 1] / of[k] if of[k] else k / 2 for k in (1, 2, 3)]
        discounts[n] = [min(max(d, 0.1), top) for d, top in zip(raw, (1, 1.9, 2.9))]
    after = defaultdict(list)
    for grams in counts.values():
        for gram, c in grams.items():
            after[gram[:-1], len(gram)].append(c)
    types = len(counts[1])

    def chance(context, word):
        if context is None:
            return 1 / (types + 1)
        n = len(context) + 1
        lower = chance(context[1:] if context else None, word)
        follow = after.get((context, n))
        if not follow:
            return lower
        own = counts[n][(*context, word)]
        rest = sum(discounts[n][min(c, 3) - 1] for c in follow)
        return (own - (discounts[n][min(own, 3) - 1] if own else 0) + rest * lower) / sum(follow)

    return chance


@pytest.mark.parametrize("order, shard_bytes", [(1, 1 << 24), (2, 1 << 24), (2, 3000), (3, 3000)])
def test_scores(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    pick = random.Random(1)
    words = ["the", "The", *(f"w{i}é" for i in range(60))]
    say = lambda: " ".join(pick.choices(words, weights=[80, 9, *range(60, 0, -1)], k=pick.randint(0, 40)))
    rows = [(i, say()) for i in range(200)]
    new = [*rows[:20], (900, None), (901, ""), (902, "the unknown w1é"), (902, "w1é  the\n"), (None, "the the")]
    model = train(documents(spark, rows), order)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.score, r.base_score) for r in score(documents(spark, new), model).collect()), key=str)
    lower = lambda t: [w.encode().lower().decode() for w in WORD.findall(t or "")]
    texts = [lower(t) for _, t in rows]
    chance, counts = kneser_ney(texts, order), Counter(w for t in texts for w in [*t, "</s>"])
    assert model.tokens == counts.total() and model.types == len(counts)
    expected = []
    for i, text in new:
        own = [*lower(text), "</s>"]
        padded = ["<s>"] * (order - 1) + own
        total = sum(math.log10(chance(tuple(padded[k : k + order - 1]), w)) for k, w in enumerate(own))
        base = sum(math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in own)
        expected.append((i, len(own), sum(w in counts for w in own), total, base))
    for a, b in zip(got, sorted(expected, key=str), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-5)
    assert sum(chance(("w1é",) * (order - 1), w) for w in [*counts, "unknown"]) == pytest.approx(1)


def test_order_of_words_helps_on_new_texts(spark):
    """Made-up sentences in which each word mostly decides the next one."""
    pick = random.Random(4)

    def say():
        found = [pick.randrange(50)]
        while len(found) < 40:
            found.append((found[-1] * 7 + 3) % 50 if pick.random() < 0.8 else pick.randrange(50))
        return " ".join(f"w{x}" for x in found)

    model = train(documents(spark, [(i, say()) for i in range(300)]))
    for r in score(documents(spark, [(i, say()) for i in range(20)]), model).collect():
        assert r.score > 0.7 * r.base_score


def test_empty_tables(spark):
    none = documents(spark, [(1, "a b")]).limit(0)
    assert fill_in_middle(none).count() == 0
    model = train(none)
    assert score(none, model).count() == 0
    assert [(r.n_tokens, r.n_known, r.score, r.base_score) for r in score(documents(spark, [(1, "a")]), model).collect()] == [(2, 0, 0.0, 0.0)]
    nodes, ends = prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0
