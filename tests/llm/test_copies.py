from pyspark.sql import functions as F

from assayflow.llm.exact_dedup import exact_duplicates, without_copies
from assayflow.llm.simhash import near_duplicates, simhash, without_near_copies
from tests.llm import plain

PROSE = " ".join(f"w{i * i % 97}" for i in range(400))
ROWS = [(1, "Same text É"), (2, "same TEXT É"), (3, "same text é"), (4, None), (5, ""), (6, " "), (7, "\t\n"),
        (8, "one"), (9, "ONE"), (10, "one two"), (11, PROSE), (12, PROSE + " more"), (13, "x" + PROSE), (14, PROSE.upper()),
        (15, "long " * 30_000), (-3, "one"), (16, "a\x0bb\x1cc\xa0d e")]


def test_exact_groups_match_the_plain_version(table):
    got = {r[0]: tuple(r)[1:] for r in exact_duplicates(table(ROWS), keep="largest").collect()}
    assert got == plain.exact_copies(ROWS)


def test_colliding_hashes_do_not_join_different_texts(table):
    got = exact_duplicates(table(ROWS), keep="largest", digest=lambda text: F.lit("00" * 16)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain.exact_copies(ROWS)


def test_one_row_of_each_group_stays(table):
    docs = table([*ROWS, (1, "Same text É"), (None, "only nulls"), (None, "only nulls"), (None, "one")])
    stays = without_copies(docs)
    assert stays.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in stays.collect()) == sorted(
        [(False, i) for i in (1, 3, 4, 6, 7, -3, 10, 11, 12, 13, 15, 16)] + [(True, 0)])


def test_different_texts_stay_whatever_their_ids(table):
    docs = table([(None, "first text"), (None, "second text"), (None, "second text"), (7, "third text"), (7, "fourth text"), (7, "FOURTH text"), (8, "third text")])
    want = ["first text", "fourth text", "second text", "third text"]
    assert sorted(r.text.lower() for r in without_copies(docs).collect()) == want
    assert sorted(r.text.lower() for r in without_near_copies(docs, max_bits=0).collect()) == want


def test_near_groups_match_comparing_all_pairs(table):
    assert simhash(b"A b\tC", 3) == plain.fingerprint("a b c")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(table(ROWS)).collect()}
    assert got == plain.near_copies(ROWS)
    assert got[4][0] == "0" * 16 and got[4][1] == got[7][1] == 4
    kept = [r.doc_id for r in without_near_copies(table(ROWS)).collect()]
    assert sorted(kept) == sorted(i for i, (_, group) in got.items() if i == group)


def test_every_link_within_the_distance_is_found(spark):
    import random

    from assayflow.llm.simhash import close_pairs

    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {tuple(r) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "_print bigint"), 2).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_postings_are_never_gathered_in_the_driver(spark, capsys):
    from assayflow.llm.simhash import close_pairs

    close_pairs(spark.range(1000).withColumnRenamed("id", "_print"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_extra_columns_and_empty_tables(table):
    docs = table(ROWS).withColumns({"kept": F.lit(1), "fingerprint": F.lit("x"), "group_size": F.lit(0)})
    for stage in (without_copies, without_near_copies):
        assert stage(docs).columns == docs.columns
        assert stage(docs).count() == stage(table(ROWS)).count()
        assert stage(docs.where("false")).count() == 0
    assert near_duplicates(docs.where("false")).count() == exact_duplicates(docs.where("false")).count() == 0
