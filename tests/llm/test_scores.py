import random

from assayflow.llm.phrases import Parsed, compare_with_next, likeness, minima, parse, signature
from assayflow.llm.toxicity import fit_toxicity, score_toxicity

# Made-up insults and filler words for the tests.
BAD, FILL = ["flurb", "snarg", "blick"], [f"word{i}" for i in range(400)]


def texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = rng.choices(FILL, k=rng.randint(20, 120)), i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxic_documents_score_high_and_clean_ones_low(table):
    known, new = texts(900, 1), texts(300, 2)
    labels = table([(i, y) for i, _, y in known] + [(5000, 1), (0, None)], "doc_id bigint, toxic int")
    weights = fit_toxicity(table([r[:2] for r in known]), labels)
    assert 0 < (weights != 0).sum() < 2000
    odd = [(900, None), (901, ""), (902, "snarg " * 40_000), (None, "flurb snarg blick")]
    scores = {r.doc_id: r.score for r in score_toxicity(table([r[:2] for r in new] + odd), weights).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901] < 0.5 < scores[902]
    assert sum((scores[i] >= 0.7) == bool(y) for i, _, y in new) >= 0.97 * len(new)


def test_nothing_to_learn_from(table):
    weights = fit_toxicity(table([(1, "x")]), table([(2, 1)], "doc_id bigint, toxic int"))
    assert score_toxicity(table([(1, "x")]), weights).first().score == 0.5
    assert score_toxicity(table([(1, "x")]).where("false"), weights).count() == 0


def test_a_continued_parse_equals_a_parse_from_the_start():
    rng = random.Random(4)
    for size in [*range(12), 50, 300, 1000]:
        text, following = ("".join(rng.choices("abé ", k=size)) for _ in range(2))
        parsed = Parsed(text)
        edited, found = parsed.edited(following)
        assert edited == text[:size - size // 4] + following[:size // 4]
        assert (found == signature(minima(parse(edited, 0, set())))).all()
        assert (parsed.print == signature(minima(parse(text, 0, set())))).all()


def test_every_document_meets_the_next(table):
    rows = [(i * 3, t) for i, (_, t, _) in enumerate(texts(5000, 3))] + [(1, None), (2, ""), (4, "é" * 50_000), (None, "no id")]
    got = {r.doc_id: r for r in compare_with_next(table(rows)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following, r = text or "", following or "", got[doc_id]
        cut = len(text) // 4
        assert (r.n_chars, r.edited_text) == (len(text), text[:len(text) - cut] + following[:cut])
    assert got[1].near_next == 1.0 and got[3].near_edited > got[3].near_next
    own = Parsed(order[20][1]).print
    assert got[order[20][0]].near_next == likeness(own, Parsed(order[21][1]).print)


def test_small_and_repeated_tables(table):
    alone = compare_with_next(table([(7, "abcdefgh")])).collect()
    assert [(r.edited_text, r.near_next) for r in alone] == [("abcdefab", 1.0)]
    assert compare_with_next(table([(7, "a"), (7, "a"), (8, "b")])).count() == 3
    assert compare_with_next(table([(7, "a")]).where("false")).count() == 0
