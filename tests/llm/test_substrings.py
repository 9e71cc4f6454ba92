import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayflow.llm import substrings
from assayflow.llm.fm_index import FmIndex
from assayflow.llm.substrings import without_repeated_passages
from tests.llm import plain


@given(st.lists(st.integers(0, 4), min_size=1, max_size=60), st.lists(st.lists(st.integers(1, 4), min_size=3, max_size=3), min_size=1, max_size=5))
@settings(max_examples=200, deadline=None)
def test_index_finds_every_occurrence(text, patterns):
    index = FmIndex(np.array([*text, 5, 0], np.int64), 3)
    low, high = index.search(np.array(patterns, np.int64))
    for pattern, a, b in zip(patterns, low, high):
        assert sorted(index.order[a:b]) == [i for i in range(len(text)) if text[i:i + 3] == pattern]


def corpus():
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(150):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 90))]
        if i % 3 == 0:
            at, cut = rng.randint(0, len(words)), rng.randint(0, 45)
            words[at:at] = passage[cut:cut + rng.randint(15, 60)]
        rows.append((i, "  ".join(words)))
    odd = [None, "", " \n", "from " * 300, "from " * 19, "from " * 20, "to and " * 40, "x " * 25 + "y " * 25 + "x " * 25,
           "a\x1cb é É " * 9, rows[3][1], rows[3][1].replace(" ", "\t"), "long " + " ".join(str(i % 500) for i in range(20_000))]
    return rows + list(enumerate(odd, 150)) + [(-5, rows[0][1])]


def test_whole_corpus_matches_the_plain_version(table):
    rows = corpus()
    docs = table(rows).withColumns({"_id": F.lit("clash"), "n_words": F.lit(0)})
    got = {r.doc_id: (r.n_words, r.kept_text.split(" ") if r.kept_text else []) for r in without_repeated_passages(docs).collect()}
    want = plain.repeated_words(rows)
    assert {i for i in want if got[i] != want[i]} == set()
    assert sum(n - len(kept) for n, kept in want.values()) > 5000


def test_empty_table(table):
    assert without_repeated_passages(table([(1, "x")]).where("false")).count() == 0


def test_a_phrase_among_different_words_stays_out_of_one_index(table, monkeypatch):
    rng = random.Random(5)
    phrase = [f"p{i}" for i in range(24)]

    def others():
        return [f"w{rng.randrange(900)}" for _ in range(15)]

    rows = [(i, " ".join([*others(), *phrase * (1 + i % 2), *others()])) for i in range(700)]
    rows += [(i + 700, text) for i, text in corpus()[:165]]
    build = substrings._first_windows

    def bounded(contents, window):
        assert len(contents) <= 500
        return build(contents, window)

    monkeypatch.setattr(substrings, "SHARD_WORDS", 1)  # every index then has one anchor
    monkeypatch.setattr(substrings, "_first_windows", bounded)
    got = {r.doc_id: (r.n_words, r.kept_text.split(" ") if r.kept_text else []) for r in without_repeated_passages(table(rows)).collect()}
    want = plain.repeated_words(rows)
    assert {i for i in want if got[i] != want[i]} == set()


def test_different_texts_under_one_id_or_none_stay_apart(table):
    def words(kind, n):
        return " ".join(f"{kind}{i}" for i in range(n))

    twice, passage = f"{words('a', 30)} {words('a', 30)}", words("p", 25)
    rows = [(None, twice), (None, "short"), (None, words("b", 80)), (1, words("c", 40)), (2, "short too"), (2, words("d", 80)),
            (2, f"e {words('c', 40)}"), (3, f"f {passage}"), (3, f"{passage} g"), (3, None)]
    got = sorted((repr(r.doc_id), r.kept_text) for r in without_repeated_passages(table(rows)).collect())
    kept = {twice: words("a", 30), f"e {words('c', 40)}": "e", None: ""}
    both = [[(3, f"f {passage}"), (3, "g")], [(3, "f"), (3, f"{passage} g")]]  # either of the two may come first
    assert got in [sorted((repr(i), kept.get(t, t)) for i, t in [*rows[:7], *pair, rows[9]]) for pair in both]
