"""Pairs of similar sets, found exactly and without meeting all pairs of a crowded group.

Two sets of similarity t share enough members that, in any common order of all
members, the first ``n - ceil(t * n) + m`` of a set of n must contain ``m`` of the
partner's.  With rare members first, few documents meet.  Where a prefix still
meets many others it is made longer, and as many more matches are asked for.

Links that are known already join documents into classes, and only pairs of
different classes are looked for.  So large groups are first drawn together
around hubs, by pairs in proportion to their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.components import connected

# Prefixes that meet more than so many documents get longer, by one match for each doubling.
CHEAP = 256
MOST_MATCHES = 8
# Members compared with one copy of a hub's set.
MEMBERS_PER_COPY = 500


def similar_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (hub, member) whose sets (id, items) are similar enough, as links ``a, b``.

    A hub of many members is copied, so that no task meets all of them.
    """
    copies = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_COPY).alias("copies"))
    heads = copies.join(sets.select(F.col("id").alias("hub"), F.col("items").alias("own")), "hub").select(
        "hub", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    members = pairs.join(copies, "hub").select("hub", "member", F.pmod(F.xxhash64("member"), "copies").alias("copy"))
    members = members.join(sets.select(F.col("id").alias("member"), "items"), "member")
    both = members.join(heads, ["hub", "copy"])
    shared = F.size(F.array_intersect("items", "own"))
    similar = shared * (100 + percent) >= (F.size("items") + F.size("own")) * percent
    return both.where(similar).select(F.col("hub").alias("a"), F.col("member").alias("b"))


def shared_by_others(rows: DataFrame) -> DataFrame:
    """``token, id`` rows of tokens that several documents have, with how many (``df``); repeated rows count once."""
    dealt = rows.repartition("token").distinct()
    return dealt.join(dealt.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), "token")


def classes_of(members: DataFrame, links: DataFrame) -> DataFrame:
    """``id, root`` of all ``members`` (id)."""
    roots = connected(links).withColumnRenamed("node", "id")
    return members.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))


def in_mixed_buckets(buckets: DataFrame) -> DataFrame:
    """Rows of buckets (token, root) that hold more than one class."""
    mixed = buckets.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return buckets.join(mixed.select("token"), "token", "left_semi")


def hub_pairs(buckets: DataFrame) -> DataFrame:
    """Each document with one hub: of its buckets' most typical documents, the one it meets most often."""
    best = F.max(F.struct("typical", (-F.col("id")).alias("id")))
    hubs = buckets.groupBy("token").agg(best.alias("best")).select("token", (-F.col("best.id")).alias("hub"))
    met = buckets.join(hubs, "token").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("n"))
    return met.groupBy(F.col("id").alias("member")).agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")).where(
        "hub != member").select("hub", "member")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's prefix with rare shingles first: ``token, id, n, most, place, rest``.

    Shingles of one document alone come first of all, and need no row.
    ``most`` is the size of the largest partner that the shared ones allow,
    ``rest`` how many shingles are left from this one on.
    """
    rows = shared_by_others(sets.select("id", F.explode("items").alias("token")))
    lists = rows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
    n, shared = F.size("items"), F.size("shared")
    docs = sets.join(lists, "id").where(shared * 100 >= n * percent).select(
        "id", n.alias("n"), "shared", (n - shared).alias("alone"), (n - F.ceil(n * percent / 100)).alias("spare"),
        (F.floor(shared * (100 + percent) / percent) - n).alias("most"))
    prefix = F.slice("shared", F.lit(1), F.greatest(
        F.lit(0), F.col("spare") + MOST_MATCHES - F.col("alone")).cast("int"))
    spread = docs.select("id", "n", "most", "alone", "spare", F.posexplode(prefix).alias("k", "x"))
    # A shingle counts for pairs that need at least ``place`` matches.
    place = F.greatest(F.lit(1), F.col("alone") + F.col("k") - F.col("spare") + 1)
    return spread.select("id", "n", "most", place.alias("place"), "x.token",
                         (F.col("n") - F.col("alone") - F.col("k")).alias("rest"))


def _adapted(prefixes: DataFrame, percent: int) -> DataFrame:
    """Cut each document's prefix to what it would cost: ``matches`` more than one where that meets many others."""
    # Shingles that can be a pair's first match, for partners of about the same size.
    first = prefixes.where((F.col("place") == 1) & (F.col("rest") * (100 + percent) >= F.col("n") * 2 * percent))
    met = first.join(first.groupBy("token").agg(F.count(F.lit(1)).alias("met")), "token").groupBy("id").agg(
        F.sum("met").alias("cost"))
    matches = F.greatest(F.lit(1), F.least(F.lit(MOST_MATCHES), F.ceil(F.log2(F.col("cost") / CHEAP)) + 1))
    return prefixes.join(met, "id", "left").withColumn("matches", matches.cast("int")).drop("cost").where(
        "place <= matches")


def candidate_pairs(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Every pair (hub, member) of sets (id, items) in different classes (id, root) that can be similar enough.

    Pairs are those with as many common prefix members as both prefixes ask
    for; all similar ones are among them.
    """
    rows = _adapted(_ordered(sets, percent).checkpoint(), percent).join(classes, "id")
    for _ in range(2):
        # Documents that need a smaller partner than their bucket has are out of it.
        smallest = rows.groupBy("token").agg(F.min("n").alias("smallest"))
        rows = in_mixed_buckets(rows.join(smallest, "token").where("most >= smallest").drop("smallest")).checkpoint()
    other = rows.select("token", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "token"])
    needed = F.least("matches", "other_matches")
    pairs = rows.join(other, "token").where(
        (F.col("id") < F.col("other_id")) & (F.col("root") != F.col("other_root"))
        & (F.col("n") <= F.col("other_most")) & (F.col("other_n") <= F.col("most"))
        & (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent)
        & (F.greatest("place", "other_place") <= needed)
        # The first matches of a similar pair leave enough shingles behind them.
        & ((F.least("rest", "other_rest") + needed - 1) * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent))
    return pairs.groupBy(F.col("id").alias("hub"), F.col("other_id").alias("member")).agg(
        F.count(F.lit(1)).alias("common"), F.first(needed).alias("needed")).where("common >= needed").select(
        "hub", "member")
