"""Secrets in texts: known forms, and random-looking strings by two Markov models.

One character model learns how ordinary identifiers run, the other how
random keys do.  A token whose characters the random model explains better,
by more than nearly all ordinary identifiers reach, is reported as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.llm.spans import clear_of, listed, locate

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
FORMS = {
    "assign": (ASSIGN, None),
    "access": (r"AKIA[A-Z0-9]++", None),
    "hex": (r"[0-9a-f]{32,}+", None),
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+", None),
}
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Random keys made to learn from.
KEYS = 5_000
# Share of ordinary identifiers that may score above the threshold.
FALSE_ALARMS = 0.0005


@dataclass
class KeyModel:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, and the threshold per character."""

    ratios: list[float]
    threshold: float


def _ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of a token, which has two characters at least."""
    # One literal, folded to an array when the query is planned.
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    width = len(ALPHABET) + 1

    def mean(chars: Column) -> Column:
        place = lambda i: F.instr(F.lit(ALPHABET), F.get(chars, i))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars) - 1), F.lit(0.0), lambda s, i: s + F.get(
            table, place(i - 1) * width + place(i))) / (F.size(chars) - 1)

    # The token is split once, however often its characters are looked up.
    return F.get(F.transform(F.array(F.split(token, "")), mean), 0)


def _words(docs: DataFrame) -> DataFrame:
    """``w``: the words of every text that has three or more."""
    return docs.where("text is not null").select(F.expr("regexp_extract_all(text, '[A-Za-z]{3,}', 0)").alias("w")).where(
        "size(w) >= 3")


# Three neighbouring words make an identifier, joined in one of three ways; every other one ends in a number.
_MARK = "case i % 3 when 0 then '_' when 1 then '-' else '' end"


def _identifiers(words: DataFrame) -> DataFrame:
    """``token``: the ordinary identifiers of all texts."""
    return words.select(F.explode(F.expr(
        f"transform(sequence(1, size(w) div 3), i -> concat_ws({_MARK}, w[3 * i - 3], w[3 * i - 2], w[3 * i - 1], "
        "case when i % 2 = 0 then i end))")).alias("token"))


def _pieces(words: DataFrame) -> DataFrame:
    """``token``: the words and joints of those identifiers, which have the same character pairs but repeat much more."""
    return words.select(F.explode(F.expr(
        "flatten(transform(sequence(1, size(w) div 3), i -> array(w[3 * i - 3], w[3 * i - 2], w[3 * i - 1], "
        f"concat(right(w[3 * i - 3], 1), {_MARK}, left(w[3 * i - 2], 1)), "
        f"concat(right(w[3 * i - 2], 1), {_MARK}, left(w[3 * i - 1], 1)), "
        f"if(i % 2 = 0, concat(right(w[3 * i - 1], 1), {_MARK}, i), ''))))")).alias("token")).where("token <> ''")


def _keys(spark: SparkSession) -> DataFrame:
    """``token``: random keys in the usual encodings."""
    keys = spark.range(KEYS).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("k"))
    base64, hexa = F.base64("k"), F.lower(F.hex("k"))
    return keys.select(F.explode(F.array(base64, F.regexp_replace(base64, "[+/=]", ""), hexa)).alias("token"))


def _pair_counts(tokens: DataFrame) -> dict[str, int]:
    """How often each two characters follow each other: at most one entry for each pair of the alphabet's."""
    pairs = tokens.groupBy("token").count().select("count", F.explode(F.expr(
        "transform(sequence(1, length(token) - 1), i -> substring(token, i, 2))")).alias("pair"))
    return {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}


def fit(docs: DataFrame) -> KeyModel:
    """Train both character models, the ordinary one and its threshold on the identifiers of all texts."""
    words = _words(docs)
    counts = [_pair_counts(_pieces(words)), _pair_counts(_keys(docs.sparkSession))]
    width = len(ALPHABET) + 1
    ratios = [0.0] * width ** 2
    for i, a in enumerate(ALPHABET, 1):
        total = [sum(c.get(a + b, 0) for b in ALPHABET) for c in counts]
        for j, b in enumerate(ALPHABET, 1):
            odds = [(c.get(a + b, 0) + 0.5) / (n + 0.5 * len(ALPHABET)) for c, n in zip(counts, total, strict=True)]
            ratios[i * width + j] = log(odds[1] / odds[0])
    scored = _identifiers(words).where("length(token) >= 20").select(_ratio(F.col("token"), ratios).alias("x"))
    limit = scored.agg(F.percentile_approx("x", 1 - FALSE_ALARMS, 10_000)).first()[0]
    return KeyModel(ratios, max(0.0, limit or 0.0))


def scan(docs: DataFrame, model: KeyModel) -> DataFrame:
    """One row per document: counts of each known form, the digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` with the random-looking tokens added
    as kind ``random``.  Null texts count as empty and have no spans.
    """
    found = locate(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), FORMS).drop("text")
    value = lambda x: F.regexp_extract(x["value"], ASSIGN, 2)
    found = found.withColumn("assign", F.filter("assign", lambda x: F.length(value(x)) >= 8)).withColumn(
        "access", F.filter("access", lambda x: F.length(x["value"]) >= 16))
    base = {k: F.col(k) for k in ("assign", "access", "hex")}
    extra = F.filter("random", lambda x: clear_of(x, list(base.values())) & (
        _ratio(x["value"], model.ratios) > model.threshold))
    found = found.withColumn("random", F.when(F.size("random") > 0, extra).otherwise(F.col("random")))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(listed(base, True), 256).alias("base_sha256"),
                        listed(base | {"random": F.col("random")}, True).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))
