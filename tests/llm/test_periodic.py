"""Runs against a search through all periods."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayflow.llm.jobs import repetition_report
from assayflow.llm.periodic import collapse_runs, find_runs, repetitions
from tests.llm import plain


def plain_runs(words):
    """Every maximal stretch of at least six words and four rounds of its smallest period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(4):
            words = []
            while len(words) < rng.randint(0, 60):
                words += [rng.choice("abc") for _ in range(rng.randint(1, 5))] * rng.choice([1, 1, 2, 4, 5])
            texts.append(words[:-1] if rng.random() < 0.3 else words)
        assert find_runs([[w.encode() for w in words] for words in texts]) == list(map(plain_runs, texts))


@given(st.lists(st.integers(0, 2), max_size=40))
@settings(max_examples=300, deadline=None)
def test_automaton_alone_finds_the_same(words):
    assert repetitions(words) == plain_runs(words)


TEXTS = ["", None, " \t\n", "a b c", "no no no no no no", "no no no no no", "x " + "ab cd " * 4 + "y", "ab cd ab cd ab cd ab", "la " * 30_000,
         "A a A a A a A a", "one two three " * 9 + "one one one one one one " + "z\x1cz z\x1cz " * 5, "été x " * 7]


def test_report_on_odd_texts(table):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, TEXTS[6])]
    want = []
    for doc_id, text in rows:
        words = plain.words(text)
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)]
        want.append((doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2], *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    got = repetition_report(table(rows).withColumn("runs", F.lit("clash")))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert collapse_runs(table(rows).where("false")).count() == 0
