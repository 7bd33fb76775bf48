"""Linked documents, repeated runs and filter interactions against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from holdscope.llm import filter_audit, jobs, shingle_join, word_runs

SHAPE = "id long, doc_id long, text string, source string, token string, root int"


def documents(spark, texts: list):
    """Documents with extra columns whose names the operators use inside, the last row repeated."""
    rows = [(0, n, t, None if n % 5 == 4 else f"s{n % 3}", "x", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(0, None, "no id", "s0", "x", 0)] if rows else [], SHAPE)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset([tuple(words)] if 0 < len(words) < 3 else zip(words, words[1:], words[2:]))


def linked(texts: list) -> dict:
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {n: (len(s), root[n]) for n, s in enumerate(sets)}


def test_linked_documents_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one two three", "a " * 300]
    for group in range(14):
        base = rng.choices(words, k=rng.randint(20, 160))
        for _ in range(1 + group):
            copy = list(base)
            # Some copies are close to 90 in 100 alike, on either side; some lack their end.
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[:len(copy) - rng.choice([0, 0, 0, 2, 9])]))
    texts += [texts[-1].upper(), "a passage that many texts share " * 2 + texts[-2]]
    got = shingle_join.linked_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(texts)
    assert len(got) == len(texts)


def test_a_crowd_just_below_the_limit_stays_apart(spark):
    """Pages of one template, each with its own words: long prefixes are needed to tell them apart."""
    rng = random.Random(8)
    page = [f"t{n}" for n in range(120)]
    texts = []
    for n in range(150):
        copy = list(page)
        for k in rng.sample(range(0, 120, 4), rng.randint(0, 4)):
            copy[k] = f"own{n}"
        texts.append(" ".join(copy))
    got = shingle_join.linked_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(texts)


def test_no_documents_have_no_links_runs_or_steps(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert shingle_join.linked_documents(docs).count() == 0
    assert word_runs.word_runs(docs).count() == 0
    assert filter_audit.filter_interactions(docs, labels).count() == 0


def runs(words: list) -> list:
    """Every longest stretch with a smallest period, by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            stretch = words[start:start + length]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_match_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(0, 70))]
        if len(words) > 20:
            start, period = rng.randrange(10), rng.randint(1, 9)
            for i in range(start, len(words) - rng.randrange(10)):
                words[i] = words[start + (i - start) % period]
        assert word_runs.runs_of_words(words) == runs(words), words


def test_run_report(spark):
    texts = [None, "", "word", "a b " * 4 + "c", "x " * 6 + "　 " + "y z u " * 5, "ä ö\n" * 9000, "no run here"]
    got = {r.doc_id: r for r in word_runs.word_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts) + 1  # the row without an id is scanned too
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = runs(words) if len(words) < 100 else [(0, 18000, 2)]
        assert [tuple(r) for r in got[n].runs] == expected
        left = [w for i, w in enumerate(words) if not any(s + q <= i < s + k for s, k, q in expected)]
        assert got[n].collapsed == b" ".join(left).decode()
    assert tuple(got[4].strongest) == (0, 6, 1)  # six periods beat five
    report = {r.doc_id: r for r in jobs.run_report(documents(spark, texts)).collect()}
    assert (report[3].n_runs, report[3].exponent_milli, report[0].start) == (1, 4000, None)


def test_filter_interactions_match_every_order_applied(spark):
    rng = random.Random(2)
    texts = [None, "", "A" * 30, "price: $5"] + [
        " ".join(rng.choices([f"w{k}" for k in range(rng.choice([20, 400]))], k=rng.choice([30, 60, 90])))
        + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"]) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    labels = [(n, n % 2, int(n % 7 == 0)) for n in range(0, len(texts), 3)]
    known = {n: (q, t) for n, q, t in labels}
    first: dict = {}
    parts = defaultdict(list)
    for n, text in enumerate(t or "" for t in texts):
        words = text.split()
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first.setdefault(text, n) < n}
        parts["" if n % 5 == 4 else f"s{n % 3}"].append(({k for k, v in fails.items() if v}, *known.get(n, (0, 0))))
    expected = {}
    for part, docs in parts.items():
        share: Counter = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                share[name] += len(out)
                expected[part, order, step] = [
                    len(left), len(out), sum(name in d[0] for d in docs) - len(out), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in out), sum(d[2] for d in out)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(share[order[step - 1]])
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(documents(spark, texts), table).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected
