"""Tests for learning the insult lexicon. All texts and insults are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from shelfwise.llm import abuse_grammar as grammar
from shelfwise.llm import lexicon
from shelfwise.session import create_local_df
from tests.llm.corpora import generate_text


def learn_lexicon(spark, toxic, clean):
    rows = [(text, True) for text in toxic] + [(text, False) for text in clean]
    examples = create_local_df(spark, rows, "text string, toxic boolean")
    return lexicon.learn_insults(examples.repartition(3))


def build_reference_lexicon(toxic, clean):
    """Build the lexicon directly from its definition, evaluating candidates sequentially."""
    postings = defaultdict(list)
    base_rate = len(toxic) / len(toxic + clean)
    for i, text in enumerate(toxic + clean):
        for word in set(text.split()):
            for entry in [
                word,
                *(f"{word[:n]}*" for n in (4, 5, 6, 7) if len(word) >= n),
            ]:
                postings[entry].append((i, word))
    candidates = []
    for entry, matches in postings.items():
        doc_ids = {i for i, _ in matches}
        n, k = len(doc_ids), sum(i < len(toxic) for i in doc_ids)
        log_likelihood_ratio = sum(
            c * log(c / n / p) for c, p in ((k, base_rate), (n - k, 1 - base_rate)) if c
        )
        if (toxic_rate := k / n) >= max(0.75, base_rate) and log_likelihood_ratio >= 10:
            sort_key = (
                -toxic_rate * n / (n + 1),
                "*" in entry,
                -len(entry),
                -log_likelihood_ratio,
            )
            candidates.append((sort_key, entry, toxic_rate))
    insults, covered, n_insults = {}, set(), Counter()
    for _, entry, toxic_rate in sorted(candidates):
        uncovered = [(i, word) for i, word in postings[entry] if word not in covered]
        if (
            uncovered
            and sum(
                1 if i < len(toxic) else -1 for i, _ in uncovered if n_insults[i] < 2
            )
            >= 0
        ):
            insults[entry] = (
                grammar.INSULT if toxic_rate >= 0.9 else grammar.MILD_INSULT
            )
            covered.update(word for _, word in uncovered)
            n_insults.update(i for i, _ in uncovered)
    return insults


def generate_near_duplicates_and_rare_insults(n_words, n_copies):
    """Return toxic texts, clean texts and the expected lexicon.

    The toxic texts include rare insults and near-duplicates of a long text whose benign words also
    appear in a clean text.
    """
    benign_text = " ".join(f"{i:04}word" for i in range(n_words))
    rare_insults = [f"z{i}" for i in range(40)]
    toxic = [f"{benign_text} ugh bah {i}" for i in range(n_copies)] + ["ugh bah"]
    toxic += [f"{insult}{' ' * i}" for insult in rare_insults for i in range(4)]
    clean = [benign_text] + [" ".join(str(i)) for i in range(13 * len(toxic))]
    return toxic, clean, dict.fromkeys(["ugh", "bah", *rare_insults], grammar.INSULT)


def test_learns_rare_insults_despite_millions_of_other_candidate_matches(spark):
    toxic, clean, expected = generate_near_duplicates_and_rare_insults(
        n_words=900, n_copies=700
    )
    assert learn_lexicon(spark, toxic, clean) == expected


def test_learns_rare_insults_despite_thousands_of_higher_scoring_candidates(spark):
    toxic, clean, expected = generate_near_duplicates_and_rare_insults(
        n_words=1100, n_copies=150
    )
    assert learn_lexicon(spark, toxic, clean) == expected


@pytest.mark.parametrize("seed, batch_size", [(0, 100_000), (1, 100_000), (1, 40)])
def test_pruning_matches_sequential_reference(spark, monkeypatch, seed, batch_size):
    monkeypatch.setattr(lexicon, "ENTRIES_PER_BATCH", batch_size)
    rng = random.Random(seed)

    def generate_toxic_text(n):
        return " ".join(
            [generate_text(rng, 10), *(f"zorg{rng.randrange(30)}" for _ in range(n))]
        )

    passages = [generate_text(rng, 150) for _ in range(4)]
    toxic = [generate_toxic_text(rng.randint(1, 3)) for _ in range(200)]
    toxic += [
        f"{rng.choice(passages)} {generate_toxic_text(rng.randrange(2))}"
        for _ in range(120)
    ]
    clean = (
        [generate_text(rng, 20) for _ in range(1500)]
        + [generate_toxic_text(2) for _ in range(20)]
        + passages[:2]
    )
    expected = build_reference_lexicon(toxic, clean)
    assert len(expected) > 20 and learn_lexicon(spark, toxic, clean) == expected
