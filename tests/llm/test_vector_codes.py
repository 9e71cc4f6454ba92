"""Vector codes against plain integer clustering."""

import hashlib
import math

import numpy as np
import pytest

from assayflow.llm import jobs
from assayflow.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain_codes(rows, width, entries=256, rounds=4):
    """{row: (code, error)} and the codebooks, by looking at every entry."""
    size = width // 4
    whole = [[math.floor(1024 * x) for x in v] + [0] * (width - len(v)) for _, v, _ in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], whole[i]))
    books = [[whole[i][p * size:(p + 1) * size] for i in order[:entries]] for p in range(4)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(books[p]))

    for turn in range(rounds + 1):
        found = [[nearest(p, v[p * size:(p + 1) * size]) for p in range(4)] for v in whole]
        for p in range(4 if turn < rounds else 0):
            for n in range(len(books[p])):
                parts = [v[p * size:(p + 1) * size] for v, f in zip(whole, found) if f[p][1] == n]
                if parts:
                    books[p][n] = [sum(column) // len(parts) for column in zip(*parts)]
    return [("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("spread", [0.002, 0.3, 3e4])
def test_codes_equal_plain_clustering(table, spread):
    rng = np.random.default_rng(3)
    rows = [(i // 2, (rng.normal(size=8) * spread).tolist(), i % 3 or None) for i in range(700)]
    rows += [(5, [1.0, -1.0], 1), (6, [], None), rows[7], rows[7]]
    dropped = [(1, None, 1), (2, [None] * 8, 1), (3, [float("nan")] * 8, 2), (4, [0.0] * 7 + [float("-inf")], 2)]
    coded, books = compress_vectors(table(rows + dropped, SCHEMA), keep=("label",))
    codes, want = plain_codes(rows, 8)
    assert books.tolist() == want
    assert sorted(map(repr, map(tuple, coded.collect()))) == sorted(repr((i, label, *code)) for (i, _, label), code in zip(rows, codes))


def test_few_and_no_vectors(table):
    coded, books = compress_vectors(table([(3, [1.0, 2.0, 3.0], 1), (None, [4.0], None)], SCHEMA))
    assert sorted(r.code for r in coded.collect()) == ["00000000", "01010100"] and books.shape == (4, 2, 1)
    coded, books = compress_vectors(table([(3, None, 1)], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_ties_go_to_the_lower_entry():
    rng = np.random.default_rng(1)
    for width in (1, 4, 16):
        entries = rng.integers(-2, 3, (256, width))
        queries = rng.integers(-3, 4, (3000, width))
        found, error = nearest_entries(entries, queries)
        every = ((queries[:, None] - entries) ** 2).sum(-1)
        assert (found == every.argmin(1)).all() and (error == every.min(1)).all()


def test_errors_of_a_label_and_codebook_digest(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    codes, books = plain_codes(rows, len(rows[0][1]))
    labels = {label: sum(error for (_, _, other), (_, error) in zip(rows, codes) if other == label) for _, _, label in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = jobs.compressed_embeddings(spark, d)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == {(i, *code, labels[label], digest) for (i, _, label), code in zip(rows, codes)}
