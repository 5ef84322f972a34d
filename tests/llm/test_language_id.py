"""Language labels: the best path against all paths, held-out accuracy, and mixed and odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from skyweave.llm import language_id as li

#: Sentences written for the tests.
EN = "the weather was fine and we walked along the river with our friends until the evening came"
DE = "das wetter war schön und wir gingen mit unseren freunden am fluss entlang bis der abend kam"
RU = "погода была хорошая и мы гуляли вдоль реки с друзьями пока не наступил вечер"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, g) for t, g in ((EN, "en"), (DE, "de"), (RU, "ru")) for _ in range(3)]
    return li.train_languages(spark.createDataFrame([*rows, (None, "en"), (EN, None), ("123", "xx")], "text string, lang string"), switch=8.0)


def test_best_path_beats_all_others():
    rng = np.random.default_rng(0)
    for _ in range(300):
        scores = rng.normal(size=(rng.integers(1, 7), rng.integers(1, 4))) * 3
        switch = float(rng.choice([0, 1, 3, 6]))

        def value(path, scores=scores, switch=switch):
            return sum(scores[i, c] for i, c in enumerate(path)) - switch * sum(a != b for a, b in itertools.pairwise(path))

        best = max(map(value, itertools.product(range(scores.shape[1]), repeat=len(scores))))
        assert value(li.best_path(scores, switch)) == pytest.approx(best)


def test_mixed_text_is_cut_into_spans(model):
    text = f"{EN}. {DE}! {RU}"
    spans = model.spans(text)
    assert [s[2] for s in spans] == ["en", "de", "ru"]
    assert text[spans[2][0] : spans[2][1]] == RU and abs(spans[0][1] - len(EN)) < 12


def test_script_decides_short_words(model):
    assert model.spans("да")[0][2] == "ru" and model.spans("...") == [] == model.spans(None)


def test_held_out_documents(spark, sf0001):
    got = li.document_languages(spark, sf0001).toPandas()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang").toPandas()
    held = got.merge(docs, on="doc_id").query("held_out and lang.notna()")
    assert len(got) == len(docs) and len(held) > 20 and (held.lang == held.lang_pred).mean() > 0.95
