"""Tests for the data shuffled when fitting and scoring a language model. All text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfwise.llm import katz, ngram_tables
from tests.llm.corpora import generate_text
from tests.llm.test_katz import ReferenceKatzModel


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 1), (1, 2, 2)])
def test_multi_pass_fit_and_score_shuffles_trigrams_once(
    docs_from, monkeypatch, min_counts
):
    widths, original_send = [], ngram_tables.send

    def spy_send(blocks, records_of, parts, width):
        widths.append(width)
        return original_send(blocks, records_of, parts, width)

    monkeypatch.setattr(katz, "TOKENS_PER_PART", 40)
    for module in (katz, ngram_tables):
        monkeypatch.setattr(module, "send", spy_send)
    rng = random.Random(3)
    texts = [generate_text(rng, 25, 40) for _ in range(40)] + ["", "never seen before"]
    docs = docs_from([(i, text, "") for i, text in enumerate(texts)])
    _, scores = katz.fit_and_score(docs, col("doc_id") < 30, min_counts)
    reference = ReferenceKatzModel(texts[:30], min_counts)
    actual = [row.score for row in sorted(scores.collect())]
    assert actual == pytest.approx([reference.score(text) for text in texts], rel=1e-6)
    assert widths.count(3) == (len(min_counts) == 3)


@pytest.mark.parametrize("n_held", [0, 1, 20_000])
def test_lookup_returns_stored_values_and_zero_for_missing_keys(n_held):
    keys = np.random.default_rng(0).choice(2**40, 30_000, replace=False)
    (values,) = ngram_tables.lookup_values(
        [keys], [keys[:n_held], 1 + np.arange(n_held)]
    )
    assert values.tolist() == [*range(1, 1 + n_held), *[0] * (len(keys) - n_held)]
