"""Known forms and word measures against plain Python, on random texts made up of awkward pieces."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from holdscope.llm import line_frequency, private_data, secret_scan

# Invented addresses, numbers and keys.
PIECES = ["a", "b.c", "@", "x.y", "-", ".", " ", "  ", "+", "(", ")", "1", "22", "255", "256", "4111111111111111",
          "4111 1111 1111 1111", "\n", "é", "😀", "10.0.0.1", ".5", "+1 555", "password", "Token", "api_key", "APIKEY",
          "=", ":", "'", '"', "abcdefgh", "AKIA", "ABCDEFGHIJKL", "0f" * 8, "deadbeef" * 4, "_", "/", "%", "\t"]
WORDS = ["a", "bb", "é", "#x", "$", "\n", "\n\n", " ", "\t", "\x0b", "\x1c", "　", "a b c", "\r\n"]


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def random_texts(pieces: list[str], count: int, most: int) -> list[str | None]:
    rng = random.Random(count)
    return [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, most))) for _ in range(count))]


def frame(spark, texts: list, copies: int = 1):
    rows = [(n, t, "s") for n, t in enumerate(texts)] * copies
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def assert_known_forms(found: list, texts: list, forms: dict, by_start: bool) -> None:
    assert len(found) == len(texts)
    for r in found:
        spans = []
        for n, (kind, (pattern, passes)) in enumerate(forms.items()):
            matches = [m for m in re.finditer(pattern, texts[r["doc_id"]] or "") if passes(m)]
            assert r[f"n_{kind}"] == len(matches)
            spans += [((m.start(), n) if by_start else (n, m.start()), f"{kind}:{m.start()}:{m.end()}") for m in matches]
        listed = [span for _, span in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))


def test_private_data_forms(spark):
    texts = random_texts(PIECES, 1500, 40)
    assert_known_forms(private_data.scan(frame(spark, texts)).collect(), texts, PRIVATE, False)


def test_secret_forms(spark):
    texts = random_texts(PIECES, 1501, 40)
    docs = frame(spark, texts)
    assert_known_forms(secret_scan.scan(docs, secret_scan.fit(docs)).collect(), texts, SECRET, True)


def test_word_measures(spark):
    texts = random_texts(WORDS, 1502, 120)
    for r in line_frequency.judge(frame(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines.total() - len(lines),
            len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_repeated_rows_lose_no_more_words(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    shared = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(70)) + "\n" + shared for _ in range(30)]
    for copies in (1, 2):
        found = line_frequency.judge(frame(spark, texts, copies)).collect()
        assert len(found) == 30 * copies and all(r["kept"] for r in found)
        assert {r["lost_words"] for r in found if r["doc_id"]} == {40}
