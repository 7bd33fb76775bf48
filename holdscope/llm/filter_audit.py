"""How document filters interact: what each removes alone, after the others, and on average.

Every document gets a mask of the filters it fails.  All that any order of
the filters does follows from how many documents each set of filters (a
coalition) removes, so one small table of the 32 coalitions per part of the
corpus answers every question: a step removes the difference between two
coalitions.

A filter's fair share of the removals is its Shapley value.  It is the exact
solution of a least-squares problem: shares that add up to what all filters
remove, and whose sums come as close as possible to every coalition's
removals, with the Shapley kernel as weights.  The normal equations depend on
the number of filters alone, so they are solved once, in rationals.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
_ALL = (1 << len(FILTERS)) - 1

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#$%&*|]"


def shapley_weights(n: int = len(FILTERS)) -> list[list[int]]:
    """Whole numbers ``w[i][s]``: ``n!`` times filter i's share is the sum of ``w[i][s]`` x removals of coalition s."""
    coalitions = range(1 << n)
    kernel = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in coalitions if 0 < (k := s.bit_count()) < n}
    # One row per filter and one for the total; columns: shares, the multiplier, then one per coalition.
    rows = []
    for i in range(n):
        left = [sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(n)]
        right = [kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in coalitions]
        rows.append([*map(Fraction, left), Fraction(1), *right])
    rows.append([*[Fraction(1)] * n, Fraction(0), *[Fraction(s == coalitions[-1]) for s in coalitions]])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                by = rows[r][k]
                rows[r] = [x - by * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def failed_filters(text: Column) -> Column:
    """Mask of the first four filters that a text fails; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n = F.size(words)
    fails = [n < LEAST_WORDS,
             F.size(F.array_distinct(words)) * 100 < n * LEAST_DISTINCT_PERCENT,
             F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
             text.rlike(SYMBOL)]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents of each source that fail exactly the filters in ``mask``.

    Copies are found by a digest of the text.  They are counted before they
    meet, so a text that fills a third of the corpus is no hot spot.
    """
    rows = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(F.col("text")).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).distinct()
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c) == 1, F.lit(False)).cast("int").alias(c)
                                           for c in ("quality", "toxic")])
    rows = rows.join(known, "doc_id", "left").fillna(0, ["quality", "toxic"])
    alike = rows.groupBy("digest", "part", "mask", "quality", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    # All but the document with the smallest id are copies.
    alike = alike.withColumn("least", F.min("first").over(Window.partitionBy("digest")))
    original = (F.col("first") == F.col("least")).cast("long")
    copy_bit = 1 << FILTERS.index("E")
    split = alike.select("part", "quality", "toxic", F.explode(F.array(
        F.struct("mask", original.alias("n")),
        F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("n") - original).alias("n")))).alias("x"))
    n = F.col("x.n")
    return split.groupBy("part", F.col("x.mask").alias("mask")).agg(
        F.sum(n).alias("docs"), F.sum(n * F.col("quality")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def coalition_removals(counts: DataFrame) -> DataFrame:
    """One row per part: ``total``, and arrays over all coalitions of the documents each removes."""
    every = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(_ALL))).alias("coalition"))
    hit = (F.col("mask").bitwiseAND(F.col("coalition")) != 0).cast("long")
    table = every.groupBy("part", "coalition").agg(
        F.sum("docs").alias("total"), *[F.sum(hit * F.col(c)).alias(c) for c in ("docs", "good", "toxic")])
    cells = F.array_sort(F.collect_list(F.struct("coalition", "docs", "good", "toxic")))
    return table.groupBy("part").agg(F.max("total").alias("total"), cells.alias("cells")).select(
        "part", "total", *[F.col(f"cells.{c}").alias(c) for c in ("docs", "good", "toxic")])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the five filters, for each source.

    Filters, by what fails them: A under 50 words; B fewer than 65 distinct
    in 100 words; C more than 5 capitals in 100 characters; D one of
    ``#$%&*|``; E the text of a document with a smaller id.

    ``kept``, ``removed``, ``redundant`` (fails the filter, removed earlier),
    ``unique_fails`` (fails this filter only), ``good_lost`` and
    ``toxic_lost`` count documents; ``shapley`` is the filter's removals
    summed over all orders.  Null and empty texts are equal, a null source is
    the empty string.  Rows without an id are left out and exact repeats of a
    row count once.  Unlabelled documents are neither good nor toxic.  Other
    columns are ignored; without documents there are no rows.
    """
    parts = coalition_removals(failure_counts(docs, labels))
    steps = parts.select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    mine = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    before = sum((earlier.contains(f).cast("int") * (1 << k) for k, f in enumerate(FILTERS)), F.lit(0))
    bits = F.array(*[F.lit(1 << k) for k in range(len(FILTERS))])
    steps = steps.select("*", mine.alias("filter"), F.get(bits, mine).alias("bit"), before.alias("before"))
    after = F.col("before") + F.col("bit")

    def gained(counts: str) -> Column:
        return F.get(counts, after) - F.get(counts, F.col("before"))

    weights = F.array(*[F.array(*[F.lit(w).cast("long") for w in row]) for row in shapley_weights()])
    shares = F.zip_with(F.get(weights, F.col("filter")), F.col("docs"), lambda w, v: w * v)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("docs", after)).alias("kept"), gained("docs").alias("removed"),
        (F.get("docs", F.col("bit")) - gained("docs")).alias("redundant"),
        (F.get("docs", F.lit(_ALL)) - F.get("docs", _ALL - F.col("bit"))).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        F.aggregate(shares, F.lit(0).cast("long"), lambda a, x: a + x).alias("shapley"))
