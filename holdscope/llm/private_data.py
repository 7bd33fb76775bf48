"""Personal data in texts: known forms, and boosted trees over broader candidates.

Two generators propose every span that could be a number or an address of a
person, overlapping as they may.  Boosted trees judge each by its format and
the words before it.  They learn from made-up examples of the ways in which people
write numbers and addresses outside the known forms, and of what looks like
them but is none, such as dates, versions and order numbers.  A threshold chosen on
a part kept aside selects what is reported beyond the known forms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.llm.spans import clear_of, listed, locate
from holdscope.session import ensure_checkpoint_dir

_LOCAL, _DOMAIN = "A-Za-z0-9._%+-", "A-Za-z0-9-"
FORMS = {
    # A match may also begin where the last one ended.
    "email": (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_DOMAIN}]++(?:\.[{_DOMAIN}]++)++", "contains(text, '@')"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", None),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9])++", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')"),
}
CANDIDATES = {
    "number": (r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().\x2F-]{0,2}[0-9]){6,}+", None),
    "address": (r"(?<![^\s])[^\s@()\[\]]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[^\s@]{3,}+",
                "contains(text, '@') or contains(text, '(at)') or contains(text, '[at]')"),
}
_BYTE = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"
CONTEXT = r"(?i)\b(phone|telephone|tel|mobile|fax|call|mail|email|contact|card|account|address|ip)\W*$"
CONTEXT_CHARACTERS = 24
FEATURES = ("digits", "letters", "dots", "dashes", "spaces", "brackets", "plus", "at", "groups", "longest", "luhn",
            "bytes", "slashes", "named")
TRAINING_EXAMPLES = 12_000
LEAST_PRECISION = 0.98
# Forms of the training examples: # stands for a digit, ? for a letter.
PERSONAL = ("???? (at) ????.???", "??.?????(at)????.??", "?????## [at] ?????.????.???", "???[at]??????.??", "?.????? @ ?????.???")
PERSONAL_IF_NAMED = ("(###) ###-####", "(0##) ### ####", "###-###-####", "### ### ####", "###.###.####", "0##/#######",
                     "0### ######", "00## ### ######", "##########", "0##########", "## ## ## ## ##")
HARMLESS = ("20##-##-##", "##/##/20##", "##.##.20##", "20##-##-## ##", "#.##.####", "####.####", "#######", "########",
            "## ### ###", "################", "#################", "978-#-##-######-#", "###.###.###.###.###",
            "????@????", "##@#.##", "# @ ##.##", "?? @ ???????", "???? (at) ######")
NAMING = ("phone: ", "tel. ", "call ", "contact ", "mobile ", "fax: ")
NOT_NAMING = ("order ", "item no. ", "version ", "see ", "of the ", "")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(number), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda s, x: s + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _checked(kind: str) -> Column:
    """The matches of a form that pass its check."""
    if kind == "ip":
        return F.filter(kind, lambda x: F.forall(F.split(x["value"], r"\."), lambda p: p.rlike(_BYTE)))
    if kind == "card":
        return F.filter(kind, lambda x: F.length(digits(x["value"])).between(13, 19) & luhn(digits(x["value"])))
    if kind == "phone":
        return F.filter(kind, lambda x: F.length(digits(x["value"])).between(9, 15))
    return F.col(kind)


def _count(value: Column, keep: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{keep}]", ""))


def _described(candidates: DataFrame) -> DataFrame:
    """Format and context features of candidates (``value``, ``before``)."""
    value, number = F.col("value"), digits(F.col("value"))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    made = {
        "digits": F.length(number), "letters": _count(value, "A-Za-z"), "dots": _count(value, "."),
        "dashes": _count(value, "-"), "spaces": _count(value, " "), "brackets": _count(value, "()"),
        "plus": _count(value, "+"), "at": _count(value, "@"), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "luhn": luhn(F.concat(F.lit("0"), number)),
        "bytes": F.forall(groups, lambda g: g.rlike(_BYTE)), "slashes": _count(value, "/"), "named": F.col("before").rlike(CONTEXT),
    }
    rows = candidates.select("*", *(made[f].cast("double").alias(f) for f in FEATURES))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


@dataclass
class PrivateDataModel:
    """Boosted trees and the least probability to report."""

    trees: GBTClassificationModel
    threshold: float


def _one_of(values: tuple[str, ...], seed: int) -> Column:
    """One of ``values`` for each row, by a hash of its id."""
    return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(values))).cast("int"))


def _examples(spark: SparkSession) -> DataFrame:
    """Made-up candidates (``value``, ``before``) and whether they are personal; the same on every run."""
    rows = spark.range(TRAINING_EXAMPLES).select(
        "id", _one_of(PERSONAL + PERSONAL_IF_NAMED + HARMLESS, 1).alias("form"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2)) == 0).alias("named"), F.sha2(F.col("id").cast("string"), 256).alias("h"))
    digit, letter = F.translate("h", "abcdef", "123456"), F.translate("h", "0123456789", "ghiklmnopr")
    value = F.array_join(F.transform(F.split("form", ""), lambda c, i: F.when(c == "#", F.substring(
        digit, i + 1, F.lit(1))).when(c == "?", F.substring(letter, i + 1, F.lit(1))).otherwise(c)), "")
    label = F.col("form").isin(*PERSONAL) | (F.col("form").isin(*PERSONAL_IF_NAMED) & F.col("named"))
    return rows.select("id", value.alias("value"), F.when(F.col("named"), _one_of(NAMING, 3)).otherwise(
        _one_of(NOT_NAMING, 4)).alias("before"), label.cast("double").alias("label"))


def fit(spark: SparkSession) -> PrivateDataModel:
    """Train the trees and choose the least probability at which they are right often enough."""
    ensure_checkpoint_dir(spark)
    sample = _described(_examples(spark)).select(
        "features", "label", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("aside")).checkpoint()
    train = sample.where("not aside")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(train)
    chance = F.round(vector_to_array("probability")[1], 2).alias("p")
    steps = trees.transform(sample.where("aside")).select("label", chance).groupBy("p").agg(
        F.sum("label").alias("good"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("p")).collect()
    good = total = 0.0
    threshold = 2.0
    for r in steps:
        good, total = good + r["good"], total + r["all"]
        if good < LEAST_PRECISION * total:
            break
        threshold = r["p"]
    return PrivateDataModel(trees, threshold)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: counts of each known form, the digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end``; what the trees add has the kind
    ``likely``.  Null texts count as empty and have no spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = locate(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), FORMS | CANDIDATES)
    known = {k: F.col(k) for k in FORMS}
    found = found.select("doc_id", F.monotonically_increasing_id().alias("row"), *(
        _checked(k).alias(k) for k in FORMS), F.transform(
            F.concat(*CANDIDATES), lambda x: F.struct(x.alias("span"), F.substring(
                F.col("text"), F.greatest(x["start"] - CONTEXT_CHARACTERS + 1, F.lit(1)),
                F.least(x["start"], F.lit(CONTEXT_CHARACTERS))).alias("before"))).alias("candidates")).checkpoint()
    # Only what no known form covers is judged.
    each = found.select("row", F.explode(F.filter("candidates", lambda c: clear_of(c["span"], list(known.values())))).alias(
        "c")).select("row", "c.span", "c.before", F.col("c.span.value").alias("value"))
    model = fit(docs.sparkSession)
    new = model.trees.transform(_described(each)).where(vector_to_array("probability")[1] >= model.threshold)
    new = new.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("span.start", "span.end"))).alias("likely"))
    rest = found.drop("candidates").join(new, "row", "left").withColumn(
        "likely", F.coalesce("likely", F.array().cast("array<struct<start:int,end:int>>")))
    return rest.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
                       F.sha2(listed(known), 256).alias("base_sha256"),
                       listed(known | {"likely": F.col("likely")}).alias("spans"),
                       F.size("likely").cast("long").alias("n_likely"))
