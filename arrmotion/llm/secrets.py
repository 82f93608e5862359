"""Search for secrets: known forms by pattern, unknown ones by tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import stored

#: kind, pattern, characters that the match or its group must have
KNOWN = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: runs of these characters are tested for randomness
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: share of false alarms among the strings reported as random
FALSE_SHARE = 0.01


def _matches(text: str, pattern: str, group: int, least: int) -> Column:
    """Start, end and text of the pattern's successive matches, from the pieces between them."""
    pattern = F.lit(pattern)
    # fields 0, 1 and 2: the text before a match, the match, and the part whose length counts
    pieces = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(group)))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["0"])
        end = start + F.length(piece["1"])
        match = F.struct(start.alias("start"), end.alias("end"), piece["2"].alias("value"))
        found = F.when(F.length(piece["2"]) >= least, F.concat(so_far["found"], F.array(match))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda all: all["found"])


def _tagged(kind: str, order: int) -> Column:
    """The matches of a kind as spans that sort by place, then by kind as listed."""
    return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("ord"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _normal(z: Column) -> Column:
    """Approximate distribution function of the standard normal."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def random_strings(found: DataFrame) -> DataFrame:
    """Add to rows with ``value`` the evidence that it is random rather than written text.

    The encoding (hex, base32, base 36 or base64) is inferred from the characters.
    Each test gives a z value that is low for what written text, with its uneven
    letters and few changes of character class, would give: chi-squared of the
    characters' counts against a uniform alphabet, and the number of runs of
    letters, capitals and digits. They add up to ``p_text``, the chance that
    written text looks as random. ``serial`` is the correlation of neighbouring
    characters in units of its deviation for random strings.
    """
    n = F.length("value")
    chars = F.expr("filter(split(value, ''), c -> c != '')")
    alphabet = (
        F.when(F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(F.col("value").rlike("^[A-Z2-7]+$"), 32)
        .when(F.col("value").rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).otherwise(64)
    )
    classes = F.expr("translate(value, 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-', repeat('a', 26) || repeat('A', 26) || repeat('0', 10) || '----')")
    rows = found.withColumn("n", n).withColumn("alphabet", alphabet).withColumn("codes", F.transform(chars, lambda c: F.ascii(c)))
    rows = rows.withColumn("classes", classes).withColumn("sorted", F.array_sort("codes"))
    # the sum of squared counts, from the places where equal characters lie side by side
    rows = rows.withColumn("squares", F.expr("""
        aggregate(sorted, named_struct('last', -1, 'run', 0L, 'sum', 0L),
            (a, c) -> IF(c = a.last, named_struct('last', c, 'run', a.run + 1, 'sum', a.sum + 2 * a.run + 1), named_struct('last', c, 'run', 1L, 'sum', a.sum + 1)), a -> a.sum)"""))
    rows = rows.withColumn("changes", F.expr("length(regexp_replace(classes, '(.)\\\\1*', '-')) - 1"))
    rows = rows.withColumn("mean", F.expr("aggregate(codes, 0D, (a, c) -> a + c) / n"))
    rows = rows.withColumn("variance", F.expr("aggregate(codes, 0D, (a, c) -> a + (c - mean) * (c - mean))"))
    rows = rows.withColumn("serial", F.expr("""
        aggregate(codes, named_struct('last', CAST(NULL AS int), 'sum', 0D),
            (a, c) -> named_struct('last', c, 'sum', a.sum + coalesce((a.last - mean) * (c - mean), 0D)), a -> a.sum) / greatest(variance, 1e-9) * sqrt(n)"""))
    chi = F.col("alphabet") * F.col("squares") / F.col("n") - F.col("n")
    # letters of written text repeat with a chance of about 0.065
    excess = F.col("n") * (0.065 * F.col("alphabet") - 1)
    z_chi = (chi - (F.col("alphabet") - 1) - excess) / F.sqrt(2 * (F.col("alphabet") - 1) + 4 * F.greatest(excess, F.lit(0.0)))
    # written text changes class about once in twelve characters
    z_runs = (F.col("n") / 12 - F.col("changes")) / F.sqrt(F.col("n") / 12)
    return rows.withColumn("p_text", _normal((z_chi + F.greatest(z_runs, F.lit(-6.0))) / F.sqrt(F.lit(2.0)))).drop("codes", "sorted", "classes", "mean", "variance", "squares")


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans of likely secrets in each document.

    Returns for each row of ``docs`` (doc_id, text) doc_id and ``found``, an array
    of (start, ord, kind, end) in order of place; places count characters and end
    is exclusive. Kinds are assign (a key or password set to a value), access
    (cloud access keys), hex (long hexadecimal strings) and random (strings that
    pass the tests of randomness and overlap none of the others). A null or empty
    text has none. Rows that repeat a doc_id share the random strings found in any of them.
    Other columns are ignored.

    Strings are reported as random so that at most ``false_share`` of them are
    expected to be written text. The limit is found within each class of length,
    as short strings prove less, over all documents: p values are counted in
    classes of half a power of ten, and the largest class is taken up to which
    expected false alarms stay within the share.
    """
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = text.select("doc_id", *(_matches("text", pattern, group, least).alias(kind) for kind, pattern, group, least in KNOWN), _matches("text", CANDIDATE, 0, 20).alias("other"))
    base = F.concat(*(_tagged(kind, i) for i, (kind, *_) in enumerate(KNOWN)))
    spans = stored(spans.select("doc_id", F.array_sort(base).alias("base"), "other"), "secret-spans")
    # only strings that mix digits with letters can be told from words
    tried = (
        spans.filter(F.size("other") > 0).select("doc_id", "base", F.explode("other").alias("x")).select("doc_id", "base", "x.*")
        .filter(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
        .filter(~F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))))
    )
    tried = random_strings(tried.select("doc_id", "start", "end", "value")).filter(F.abs("serial") < 4)
    tried = tried.withColumn("size_class", F.floor(F.log2("n"))).withColumn("p_class", F.ceil(2 * F.log10(F.greatest("p_text", F.lit(1e-30)))))
    tried = stored(tried.select("doc_id", "start", "end", "size_class", "p_class"), "random-strings")
    counts = tried.groupBy("size_class", "p_class").agg(F.count("*").alias("c"))
    limits = (
        counts.alias("a").join(counts.alias("b"), "size_class")
        .groupBy("size_class", F.col("a.p_class").alias("p_class"))
        .agg(F.sum("b.c").alias("all"), F.sum(F.when(F.col("b.p_class") <= F.col("a.p_class"), F.col("b.c"))).alias("found"))
        .filter(F.pow(F.lit(10.0), F.col("p_class") / 2) * F.col("all") <= false_share * F.col("found"))
        .groupBy("size_class").agg(F.max("p_class").alias("limit"))
    )
    random = (
        tried.join(limits, "size_class").filter(F.col("p_class") <= F.col("limit"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", F.lit(len(KNOWN)).alias("ord"), F.lit("random").alias("kind"), "end")).alias("random"))
    )
    both = F.when(F.col("random").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "random")))
    return spans.select("doc_id", "base").join(random, "doc_id", "left").select("doc_id", both.alias("found"))
