"""Where patterns match in a text, with built-in functions only.

``regexp_extract_all`` gives the matches and ``split`` on the same pattern
what lies between them; their lengths add up to positions.  Positions count
code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running totals are taken over blocks of this many matches, so very long texts stay near linear.
_BLOCK = 512


def locate(df: DataFrame, patterns: dict[str, tuple[str, str | None]], text: str = "text") -> DataFrame:
    """Add a column per pattern: array of (start, end, value), leftmost first and without overlaps.

    Each pattern comes with a cheap SQL test that every matching text passes, or None.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    found = {k: F.regexp_extract_all(source, F.lit(p), F.lit(0)) for k, (p, _) in patterns.items()}
    df = df.select("*", *(F.when(F.expr(test), found[k]).otherwise(none).alias(f"_m_{k}") if test is not None
                          else found[k].alias(f"_m_{k}") for k, (_, test) in patterns.items()))
    df = df.select("*", *(F.when(F.size(f"_m_{k}") > 0, F.split(source, p, -1)).otherwise(none).alias(f"_p_{k}")
                          for k, (p, _) in patterns.items()))
    df = df.select("*", *(F.expr(
        f"zip_with(slice(_p_{k}, 1, size(_m_{k})), _m_{k}, (p, m) -> char_length(p) + char_length(m))").alias(f"_l_{k}")
        for k in patterns))
    df = df.select("*", *(F.expr(
        f"transform(sequence(0, greatest(size(_l_{k}) - 1, 0) div {_BLOCK}), b -> "
        f"aggregate(slice(_l_{k}, cast(b * {_BLOCK} + 1 as int), {_BLOCK}), 0, (s, x) -> s + x))").alias(f"_b_{k}")
        for k in patterns))
    df = df.select("*", *(F.expr(
        f"transform(_b_{k}, (x, b) -> aggregate(slice(_b_{k}, 1, b), 0, (s, y) -> s + y))").alias(f"_t_{k}")
        for k in patterns))
    end = ("_t_{k}[i div {n}] + aggregate(slice(_l_{k}, cast((i div {n}) * {n} + 1 as int), i % {n} + 1), 0, "
           "(s, x) -> s + x)")
    df = df.select("*", *(F.expr(f"transform(_m_{k}, (m, i) -> struct({end.format(k=k, n=_BLOCK)} as end, m as value))")
                          .alias(f"_e_{k}") for k in patterns))
    df = df.select("*", *(F.expr(f"transform(_e_{k}, x -> struct(x.end - char_length(x.value) as start, x.end as end, "
                                 f"x.value as value))").alias(k) for k in patterns))
    return df.drop(*(f"_{c}_{k}" for k in patterns for c in "mplbte"))


def listed(kinds: dict[str, Column], by_start: bool = False) -> Column:
    """All spans as ``kind:start:end``, comma-joined: by kind as given, or by start first."""
    def keyed(n: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(
            (x["start"] if by_start else F.lit(n)).alias("a"), (F.lit(n) if by_start else x["start"]).alias("b"),
            F.concat_ws(":", F.lit(kind), x["start"], x["end"]).alias("c")))

    parts = [keyed(n, kind, spans) for n, (kind, spans) in enumerate(kinds.items())]
    return F.concat_ws(",", F.transform(F.array_sort(F.concat(*parts)), lambda x: x["c"]))


def clear_of(span: Column, others: list[Column]) -> Column:
    """Whether a span overlaps none of the spans in ``others`` (arrays)."""
    hit = F.lit(False)
    for spans in others:
        hit = hit | F.exists(spans, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
    return ~hit
