import random

import numpy as np
import pytest

from rivergrid.llm.language_id import best_labels, fit_languages, identify_languages, letters_of
from rivergrid.llm.queries import document_languages
from conftest import data_dir

TEXTS = {
    "en": "the river runs through the old town and then it reaches the sea where the water is warm",
    "de": "der Fluss fließt durch die alte Stadt und erreicht dann das Meer, wo das Wasser warm ist",
    "ru": "река течёт через старый город и затем достигает моря где вода тёплая",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(spark.createDataFrame([(t, k) for k, t in TEXTS.items()] * 3 + [(None, "en"), ("x", None)], "text string, lang string"))


def test_mixed_text_has_spans(spark, model):
    text = f"{TEXTS['en']}. {TEXTS['de']}! {TEXTS['ru']}"
    docs = spark.createDataFrame([(text,), (None,), ("",), ("12 -- ½",), ("город",), ("漢",)], "text string")
    found = [r[0] for r in docs.select(identify_languages(docs, model)).collect()]
    spans = [(text[s.start : s.end].strip(" .!"), s.lang) for s in found[0].spans]
    assert spans == [(TEXTS["en"], "en"), (TEXTS["de"], "de"), (TEXTS["ru"], "ru")]
    assert [(f.lang, f.score) for f in found[1:4]] == [("und", 0.0)] * 3
    assert found[4].lang == "ru" and found[4].score > 0.9
    assert found[5].lang in TEXTS and found[5].score == pytest.approx(1 / 3)


def test_words_and_their_places():
    found = letters_of(["ab, c", "", "1", "d"])
    assert (found.first.tolist(), found.place.tolist(), found.text.tolist()) == ([0, 2, 3], [0, 4, 0], [0, 0, 3])


def test_best_labels_match_trying_all():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 5) for _ in range(4)]
        scores = np.array([[rng.gauss(0, 2) for _ in range(3)] for _ in range(sum(sizes))])
        starts = np.cumsum([0, *sizes[:-1]])
        labels = best_labels(scores, starts, 1.5)

        def value(path, lo):
            return sum(scores[lo + i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

        for lo, n in zip(starts.tolist(), sizes):
            best = max(value([i // 3**k % 3 for k in range(n)], lo) for i in range(3**n))
            assert value(labels[lo : lo + n].tolist(), lo) == pytest.approx(best)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    texts = spark.createDataFrame([("some text",)], "text string")
    assert texts.select(identify_languages(texts, fit_languages(docs))).first()[0].lang == "und"


def test_held_out_documents(spark):
    path = data_dir("sf0.01")
    given = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, path).where("held_out").join(given, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count() > 0
