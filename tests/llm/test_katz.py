import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from shelfwise.llm import katz, queries
from shelfwise.llm.ngram_tables import distinct_keys
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_typical_rows,
    generate_text,
    split_words,
)

END_TOKEN = ""


class ReferenceKatzModel:
    """In-memory Katz back-off model, implemented directly from the definition."""

    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.counts = Counter(
            gram[i:]
            for text in texts
            for gram in self.grams(text)
            for i in range(len(gram))
        )
        self.totals = Counter()
        self.followers = defaultdict(dict)
        freq_of_freq = Counter(
            (len(gram), count) for gram, count in self.counts.items()
        )
        for gram, count in self.counts.items():
            self.totals[gram[:-1]] += count
            if count >= min_counts[len(gram) - 1]:
                self.followers[gram[:-1]][gram[-1]] = count * self.ratio(
                    freq_of_freq, len(gram), count
                )
        for context, total in self.totals.items():
            self.totals[context] += sum(self.followers[context].values()) == total
        self.backoff = cache(self.backoff)

    @staticmethod
    def ratio(freq_of_freq, n, r):
        if (
            r > 5
            or not freq_of_freq[n, 1]
            or 6 * freq_of_freq[n, 6] == freq_of_freq[n, 1]
        ):
            return 1
        correction = 6 * freq_of_freq[n, 6] / freq_of_freq[n, 1]
        discount = (
            (r + 1) * freq_of_freq[n, r + 1] / (r * freq_of_freq[n, r]) - correction
        ) / (1 - correction)
        return discount if 0 < discount < 1 else 1

    def grams(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            tokens[max(0, i + 1 - self.order) : i + 1] for i in range(1, len(tokens))
        ]

    def backoff(self, context):
        leftover_mass = 1 - sum(self.followers[context].values()) / self.totals[context]
        if not context:
            return leftover_mass
        return leftover_mass / (
            1 - sum(self.p(context[1:], word) for word in self.followers[context])
        )

    def p(self, context, word):
        if word in self.followers.get(context, ()):
            return self.followers[context][word] / self.totals[context]
        weight = self.backoff(context) if context in self.totals else 1
        return weight * (self.p(context[1:], word) if context else 1)

    def score(self, text):
        return sum(log10(self.p(gram[:-1], gram[-1])) for gram in self.grams(text))


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_query_matches_reference_on_edge_cases(spark, folder_of, monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 30_000)
    rows = generate_typical_rows(300) + build_edge_case_rows()
    reference = ReferenceKatzModel(
        [text for i, text, _ in rows if not is_held_out(i)], (1, 1, 1)
    )
    unigrams = {gram[0]: n for gram, n in reference.counts.items() if len(gram) == 1}
    total = sum(unigrams.values())

    def build_expected_row(doc_id, text, _):
        counts = [unigrams.get(token, 0) for token in (*split_words(text), END_TOKEN)]
        baseline = sum(
            log10((c + 0.1) / (total + 0.1 * (len(unigrams) + 1))) for c in counts
        )
        n_known = sum(c > 0 for c in counts)
        return (
            doc_id,
            is_held_out(doc_id),
            len(counts),
            n_known,
            total,
            baseline,
            reference.score(text),
        )

    actual = queries.language_model_scores(spark, folder_of(rows)).collect()
    expected = [build_expected_row(*row) for row in rows]
    sorted_sides = (
        sorted(side, key=lambda row: (str(row[0]), row[5]))
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_sides, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-6)


def test_reference_distributions_sum_to_one():
    rng = random.Random(0)
    reference = ReferenceKatzModel(
        [generate_text(rng, 30, 300) for _ in range(60)] + ["a b c"] * 9, (1, 1, 2)
    )
    vocabulary = [*reference.followers[()], "never seen"]
    for context in [*reference.totals, ("never", "seen")]:
        assert sum(reference.p(context, word) for word in vocabulary) == pytest.approx(
            1, abs=1e-12
        )


def test_saved_four_gram_model_scores_larger_corpus(
    spark, docs_from, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 300)
    rng = random.Random(2)
    train_texts = [generate_text(rng, 25, 40) for _ in range(40)] + ["a b c d"] * 9
    texts = [generate_text(rng, 25, 60) for _ in range(200)] + [
        "a b c x",
        "a b d",
        "x",
        "",
    ]
    katz.fit_katz(
        docs_from([(0, text, "") for text in train_texts]), (1, 1, 1, 1), str(tmp_path)
    )
    model = katz.load_katz(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, (1, 1, 1, 1))
    scores = model.score(docs_from([(i, text, "") for i, text in enumerate(texts)]))
    actual = [row.score for row in sorted(scores.collect())]
    assert actual == pytest.approx([reference.score(text) for text in texts], rel=1e-6)


def test_singleton_trigrams_are_pruned_only_when_configured(docs_from):
    rows = generate_typical_rows(40)
    docs = docs_from(rows)
    texts = [text for _, text, _ in rows]
    models = {(1, 1, 1): katz.fit_katz(docs), (1, 1, 2): katz.fit_katz(docs, (1, 1, 2))}
    for min_counts, model in models.items():
        reference = ReferenceKatzModel(texts, min_counts)
        actual = [row.score for row in sorted(model.score(docs).collect())]
        assert actual == pytest.approx(
            [reference.score(text) for text in texts], rel=1e-6
        )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(docs_from):
    model = katz.fit_katz(docs_from([]))
    assert model.score(docs_from([])).count() == 0
    assert model.score(docs_from([(1, "a b", "")])).collect() == [(1, 3, 0, 0, 0)]


def test_composite_keys_wider_than_64_bits_stay_distinct():
    keys = list(np.random.default_rng(0).choice([0, 1, 2**35, 2**36 - 1], (3, 500)))
    distinct, inverse = distinct_keys(keys)
    assert list(zip(*distinct)) == sorted(set(zip(*keys)))
    assert all(
        (column[inverse] == original).all() for column, original in zip(distinct, keys)
    )
