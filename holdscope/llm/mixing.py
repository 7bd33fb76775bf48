"""Mix sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic.  The cells'
token weights are raked until the totals of each source, language and topic
meet their targets together.  A document is then drawn as often as its cell's
weight asks for: whole copies, and one more with the probability of what is
left, decided by a hash of its id, so a rerun draws the same documents.  Cells
that should have more tokens than they hold are thus repeated, not cut short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdscope.operators.joins import measured_broadcast
from holdscope.session import ensure_checkpoint_dir

MARGINS = ("source", "lang", "topic")
# Shares are tempered: a margin's target is its share of all tokens to this power.
TEMPER = 0.7
TOLERANCE = 0.01
MOST_ROUNDS = 30
CHARACTERS_A_TOKEN = 4
# Tokens to draw, repeats included, as a share of all tokens.
KEEP = 0.8
_NONE = "(none)"


def text_form(text: Column) -> Column:
    """The kind of text, standing in for a topic where the table names none."""
    return F.when(text.contains(" | "), "table").when(text.contains("\n"), "article").otherwise("note")


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """``margin, target``: each value's share of tokens to ``power``, scaled to sum to 1."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raw"))
    everything = shares.agg(F.sum("raw")).first()[0] or 1.0
    return shares.select(margin, (F.col("raw") / everything).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         rounds: int = MOST_ROUNDS) -> DataFrame:
    """Add ``weight``: the cells' shares whose totals by each margin meet the targets.

    ``cells`` has one row per combination with its ``tokens``; values without
    a target keep their weight.  Stops when no total is off by more than
    ``tolerance`` of its target.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    current = reduce(lambda df, m: df.join(targets[m].withColumnRenamed("target", f"_{m}"), m, "left"), targets,
                     cells.withColumn("weight", F.col("tokens").cast("double"))).checkpoint()
    for _ in range(rounds):
        off = []
        for m in targets:
            totals = current.groupBy(m).agg(F.sum("weight").alias("_total"))
            current = current.join(totals, m)
            off.append(F.max(F.abs(F.col(f"_off_{m}") - 1)))
            ratio = F.when(F.col("_total") > 0, F.col(f"_{m}") / F.col("_total"))
            current = current.withColumn(f"_off_{m}", F.coalesce(ratio, F.lit(1.0))).withColumn(
                "weight", F.col("weight") * F.col(f"_off_{m}")).drop("_total")
        current = current.checkpoint()
        worst = current.agg(F.greatest(*off, F.lit(0.0))).first()[0]
        current = current.drop(*(f"_off_{m}" for m in targets))
        if worst is None or worst <= tolerance:
            break
    return current.drop(*(f"_{m}" for m in targets))


def draws(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP,
                       seed: int = 17) -> DataFrame:
    """``docs`` with ``_tokens``, ``_topic``, ``_expected`` and ``_copies`` added.

    ``_expected`` is how often a document should be drawn on average, which
    exceeds 1 where a cell needs more than its own tokens; ``_copies`` is how
    often it is drawn.

    Targets default to tempered shares of each source, language and topic.
    A null source or language is a value like any other.  Texts that are
    null or empty count one token, so they are drawn like others of their
    cell.
    """
    keys = [F.coalesce(F.col(m), F.lit(_NONE)).alias(f"_{m}") for m in ("source", "lang")]
    topic = F.coalesce(text_form(F.col("text")), F.lit(_NONE)).alias("_topic")
    tokens = F.ceil((F.coalesce(F.length("text"), F.lit(0)) + 1) / CHARACTERS_A_TOKEN).cast("long").alias("_tokens")
    rows = docs.select("*", *keys, topic, tokens)
    cells = rows.groupBy(*(F.col(f"_{m}").alias(m) for m in MARGINS)).agg(F.sum("_tokens").alias("tokens"))
    ensure_checkpoint_dir(docs.sparkSession)
    cells = cells.checkpoint()
    cells = rake(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS})
    total = cells.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    scale = keep * (total["tokens"] or 0) / (total["weight"] or 1.0)
    wanted = cells.select(*(F.col(m).alias(f"_{m}") for m in MARGINS),
                          (F.lit(scale) * F.col("weight") / F.col("tokens")).alias("_expected"))
    uniform = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    joined = rows.join(measured_broadcast(wanted)[0], [f"_{m}" for m in MARGINS])
    # Rounds up with the probability of the fraction.
    return joined.withColumn("_copies", F.floor(F.col("_expected") + uniform).cast("int")).select(
        *(joined[c] for c in docs.columns), "_tokens", "_topic", "_expected", "_copies")


def mixed(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """The documents drawn for the mixture, with their own columns, each as often as it is drawn."""
    drawn = draws(docs, keep=keep).where("_copies > 0")
    return drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select(
        *docs.columns)
