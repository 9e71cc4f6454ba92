from collections import Counter, defaultdict

import pytest

from assayflow.llm.mixing import mix_sources, mixed_documents
from assayflow.llm.running import totals_before
from pyspark.sql import functions as F
from tests.llm import plain


def rows():
    made = [(i, "w " * (i % 50), None, ["b", "a", "ü", "Z", None][i % 5 if i % 3 else 0]) for i in range(900)]
    return made + [(900, None, None, "a"), (901, "", None, "empty"), (902, "v " * 20_000, None, "one long"), (903, "x\x0by\x1cz", None, "a")]


def test_targets_and_exact_budgets(table):
    got = mix_sources(table(rows())).collect()
    sizes = Counter({s: 0 for s in {r[3] for r in rows()}})
    for _, text, _, source in rows():
        sizes[source] += len(plain.words(text))
    want, taken = plain.targets(sizes), Counter()
    for r in got:
        assert (r.source_size, r.size) == (sizes[r.source], len(plain.words(dict((x[0], x[1]) for x in rows())[r.doc_id])))
        assert r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert {s: taken[s] for s in sizes} == {s: int(want[s] + 1e-9) for s in sizes}
    assert len(got) == len(rows())
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(table(rows()).repartition(7)).collect()))


def test_documents_come_as_often_as_they_are_taken(table):
    docs = table(rows()).withColumn("taken", F.lit("clash"))
    want = {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
    got = defaultdict(int)
    for r in mixed_documents(docs).collect():
        got[r.doc_id] += len(plain.words(r.text))
    assert got == want
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.where("false")).count() == 0


def test_rows_without_ids_and_repeated_rows_are_taken_once_each(table):
    docs = table([(None, f"text {i} " * 3, None, "a") for i in range(40)] + [(1, "same words here", None, "b")] * 30 + [(1, "other words", None, "b")])
    want, got = defaultdict(int), defaultdict(int)
    for r in mix_sources(docs).collect():
        want[r.source] += r.taken
    for r in mixed_documents(docs).collect():
        got[r.source] += len(plain.words(r.text))
    assert got == want and want["a"] > 40 * 6 and want["b"] > 30 * 3


def test_running_totals_over_several_blocks(spark):
    df = spark.range(20_000).select("id", (F.col("id") % 7).cast("bigint").alias("n"), F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("g"))
    got = totals_before(df, "g", "n", F.xxhash64("id"), ["id"], "before", 20_000).withColumn("key", F.xxhash64("id")).collect()
    totals = Counter()
    for r in sorted(got, key=lambda r: r.key):
        assert r.before == totals[r.g]
        totals[r.g] += r.n
    assert len(got) == 20_000
