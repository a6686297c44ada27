"""Language labels: the search against all label sequences, and accuracy on held-out texts."""

import itertools

import numpy as np

from tickvault.llm.languages import best_labels, identify_languages, learn_languages, split_words
from tickvault.llm.queries import languages_query
from tickvault.llm.storage import read_corpus

EN = "the quick brown fox jumps over the lazy dog and then that with this from have what their would there"
DE = "der schnelle braune fuchs springt ueber den faulen hund und dann mit dies von haben was ihre wuerde nicht"
RU = "быстрая коричневая лиса прыгает через ленивую собаку и потом это было когда они пришли домой"


def test_search_matches_all_label_sequences():
    rng = np.random.default_rng(2)
    sizes = [1, 5, 3, 6, 1, 2]
    scores = rng.normal(0, 3, (sum(sizes), 3)).astype(np.float32)
    text = np.repeat(np.arange(len(sizes)) * 2, sizes)
    labels = best_labels(scores, text, 2.5)
    for number in np.unique(text):
        own = scores[text == number]
        value = lambda s, own=own: sum(own[i, x] for i, x in enumerate(s)) - 2.5 * sum(a != b for a, b in itertools.pairwise(s))
        best = max(itertools.product(range(3), repeat=len(own)), key=value)
        assert tuple(labels[text == number]) == best


def test_words_are_runs_of_letters():
    words = split_words(["Ab, c1é", "", "ß 日本"])
    assert words.length.tolist() == [2, 1, 1, 1, 2] and words.start.tolist() == [0, 4, 6, 0, 2]
    assert words.text.tolist() == [0, 0, 0, 2, 2]


def test_mixed_and_odd_texts(spark):
    train = spark.createDataFrame([("en", EN), ("de", DE), ("ru", RU), (None, EN), ("en", None)] * 3, "lang string, text string")
    model = learn_languages(train)
    texts = [EN + ". " + DE, None, "", "12 ... !", RU, "日本", EN * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as score")
    got = {r.doc_id: r for r in identify_languages(spark, table, model).collect()}
    assert [(s.lang, texts[0][s.start : s.end]) for s in got[0].spans] == [("en", EN), ("de", DE)]
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert got[4].lang_pred == "ru" and got[5].lang_pred in ("en", "de", "ru") and got[6].lang_pred == "en"
    nothing = identify_languages(spark, table, learn_languages(train.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert identify_languages(spark, table.limit(0), model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = read_corpus(spark, folder, "documents").select("doc_id", "lang")
    rows = languages_query(spark, folder).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
