import pytest
from pyspark.sql import functions as F

from assayflow.llm.language import fit_languages, identify_languages, with_known_language
from corpus_pipeline import identify_language

# Made-up sentences that only teach the test which words belong to which language.
TAUGHT = {"en": "the house and the garden were quiet while they waited for the morning",
          "de": "das haus und der garten waren still und sie warteten auf den morgen",
          "fr": "la maison et le jardin étaient calmes pendant que nous attendions le matin"}


@pytest.fixture(scope="module")
def model(table):
    return fit_languages(table([(i, t, lang) for i, (lang, t) in enumerate(list(TAUGHT.items()) * 5)] + [(99, "x", None), (98, None, "en")]))


def test_known_words_decide_and_unseen_words_fall_back(model, table):
    texts = {1: ("THE garden, and they!", "en"), 2: ("der garten und sie", "de"), 3: ("maisons attendais", "fr"),
             4: ("wartete hausen", "de"), 5: (None, "und"), 6: ("12 ½ ___ !?", "und"), 7: ("the " * 30_000, "en"), 8: ("", "und")}
    got = {r.doc_id: r for r in identify_languages(table([(i, t) for i, (t, _) in texts.items()]), model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, (_, lang) in texts.items()}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[5].score == 0 and got[1].score > 0.9
    unknown = identify_languages(table([(1, "漢字")]), model).first()
    assert unknown.lang_pred in TAUGHT and unknown.score == pytest.approx(1 / 3)


def test_only_documents_without_letters_are_rejected(model, table):
    docs = table([(1, "the"), (1, "the"), (2, "..."), (3, None), (None, "das haus")])
    assert sorted(repr(r.doc_id) for r in with_known_language(docs, model).collect()) == ["1", "1", "None"]
    assert with_known_language(docs.where("false"), model).count() == 0


def test_missing_languages_are_filled_in(model, table):
    docs = table([(1, "the garden"), (2, "der garten"), (3, "le jardin"), (4, "le jardin", "oc")]).withColumn("_lang", F.lit("own"))
    assert {(r.doc_id, r.lang, r["_lang"]) for r in with_known_language(docs, model).collect()} == {
        (1, "en", "own"), (2, "de", "own"), (3, "fr", "own"), (4, "oc", "own")}


def test_nothing_learned_from_unlabelled_rows(table):
    empty = fit_languages(table([(1, "text", None)]))
    assert identify_languages(table([(1, "text")]), empty).first().lang_pred == "und"


def test_a_corpus_without_labels_keeps_its_documents(spark, table):
    docs = table([(1, "the house"), (2, "12 ..."), (3, None), (4, "漢字")])
    assert sorted(r.doc_id for r in identify_language(spark, docs, "").collect()) == [1, 4]


def test_held_out_documents_are_told_apart(spark, data_root):
    from assayflow.llm.jobs import document_languages, documents

    truth = {r.doc_id: r.lang for r in documents(spark, f"{data_root}/sf0.01").collect()}
    held = [r for r in document_languages(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert len(held) > 100 and sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.97 * len(held)
