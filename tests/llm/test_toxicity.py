"""Filter responses of texts that are scored in spans."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import toxicity


@pytest.mark.parametrize("steady", [0, 1, 60, 67, 70, 74, 75, 80, 150])
def test_spans_respond_as_the_whole_text(monkeypatch, steady):
    # The filters respond to a sudden fall, and the text fades out slowly: only a false end inside it would stand out.
    embedding = np.repeat(np.arange(50, dtype=np.float32)[:, None], toxicity.DEPTH, 1)
    filters = {w: np.full((w, toxicity.DEPTH, toxicity.FILTERS), -1, np.float32) for w in toxicity.WIDTHS}
    for w in toxicity.WIDTHS:
        filters[w][0] = 1
    codes = np.repeat(np.array([49] * steady + list(range(49, -1, -1)))[:, None], 2, 1)
    whole = toxicity._pool(embedding, filters, codes)
    monkeypatch.setattr(toxicity, "SPAN", 40)
    assert np.array_equal(toxicity._pool(embedding, filters, codes), whole)


def test_longest_texts_are_left_out_beyond_the_limit():
    # They are left out of a run only, and make the next: every text is learnt from.
    assert toxicity.runs(np.array([5, 0, 2, 2, 9]), 9) == [slice(0, 4), slice(4, 5)]
    assert toxicity.runs(np.array([5, 0, 2, 2, 9]), 3) == [slice(0, 1), slice(1, 3), slice(3, 4), slice(4, 5)]
    assert toxicity.runs(np.array([5, 5]), 9) == [slice(0, 1), slice(1, 2)] and toxicity.runs(np.array([]), 9) == []


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    # Invented words: all toxic texts come last, after more texts than one task learns from alone.
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    monkeypatch.setattr(toxicity, "LEARNER_ROWS", 3000)
    rows = [(f"fine{i % 50} and calm", 0, "en") for i in range(12_500)] + [(f"zorg{i % 50} and calm", 1, "en") for i in range(500)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int, lang string"))
    assert model is not None
    tried = spark.createDataFrame([("a zorg7",), ("a fine7",)], "text string")
    toxic, fine = [r[0] for r in tried.select(toxicity.toxicity_score("text", model)).collect()]
    assert toxic > 0.7 > 0.3 > fine
