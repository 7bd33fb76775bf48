"""Personal data outside the known forms, and toxic passages against a brute-force search."""

from __future__ import annotations

import time

import numpy as np

from holdscope.llm import private_data, toxicity

# Made up for the test, as are the look-alikes.
PERSONAL = ["phone: (017) 555-1234", "write to jane.roe (at) mail.example.com", "call 030/5550123", "tel. 0175 550123",
            "reach me at j.roe[at]example.org"]
HARMLESS = ["order 017-555-1234", "built on 2026-03-14 12", "call on 2026-03-14", "version 1.20.3341", "item no. 4471920",
            "relationship 5550123456", "3 @ 14.50", "nothing here", "", None]


def test_broader_personal_data_is_found_and_look_alikes_are_not(spark):
    texts = PERSONAL + HARMLESS
    docs = spark.createDataFrame([(n, t, "extra") for n, t in enumerate(texts)] + [(0, texts[0], "repeated")],
                                 "doc_id long, text string, likely string")
    rows = private_data.scan(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {texts[r["doc_id"]]: r["n_likely"] for r in rows} == {t: int(t in PERSONAL) for t in texts}
    assert private_data.scan(docs.limit(0)).count() == 0


def maximal(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: the best one (the shortest if equal), then both sides of it."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    best = max(((sums[b] - sums[a], a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return maximal(scores[:a]) + [(a, b - 1)] + [(b + x, b + y) for x, y in maximal(scores[b:])]


def test_segments_equal_brute_force_and_take_linear_time():
    rng = np.random.default_rng(5)
    for _ in range(300):
        gain = np.where(rng.random(40) < rng.choice([0.1, 0.4]), rng.random(40), 0)
        at = np.flatnonzero(gain)
        got = [(a, b) for a, b, _ in toxicity._segments(at, gain[at])]
        assert got == maximal(np.where(gain > 0, gain, toxicity.NEUTRAL).tolist())
    began = time.perf_counter()
    assert len(toxicity._segments(np.arange(0, 10_000_000, 100), np.ones(100_000))) == 100_000
    assert time.perf_counter() - began < 5
