"""Score texts for toxicity based on the clauses that match the abuse grammar.

Training on labelled documents extends the lexicon with insult words and stems, in any language, and
calibrates the mapping from match weight to toxicity probability. Scores depend only on the text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from shelfwise.llm import abuse_grammar as grammar
from shelfwise.llm import batches, frames
from shelfwise.llm.frames import skew_safe_join, materialize
from shelfwise.llm.lexicon import learn_insults, lookup_entries, tokenize
from shelfwise.llm.transducers import Transducer
from shelfwise.scratch import scratch_scope

MAX_EXAMPLES = 200_000

# Priors for the intercept and the two feature weights, and the strength of the L2 regularization.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 0.5)
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A word-to-role ``lexicon``, a grammar over the roles, and a logistic model of its matches."""

    lexicon: Mapping[str, int] = field(
        default_factory=lambda: {
            w: role
            for role, words in grammar.WORDS_BY_ROLE.items()
            for w in words.split()
        }
    )
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    transducer: Transducer = field(default_factory=grammar.abuse_grammar, repr=False)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` (0 to 1), matched clause count ``n_clauses``
        and total match ``weight``. A null or empty text scores the same as a text with no matches.
        """
        matches_df = docs.select(
            col("doc_id").cast("long"), self.matches().alias("matches")
        )
        score = self._probability(col("matches")).alias("score")
        return matches_df.select("doc_id", score, "matches.n_clauses", "matches.weight")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(frames.let(self.matches(), self._probability) < threshold)

    def matches(self) -> Column:
        """Return a struct of ``n_words``, matched ``n_clauses`` and their ``weight`` for ``text``."""
        lexicon = self.lexicon
        transducer = self.transducer

        @arrow_udf("n_words bigint, n_clauses bigint, weight double")
        def match(texts: pa.Array) -> pa.Array:
            slices = batches.slice_texts(texts)
            return pa.concat_arrays(
                [_match_attacks(lexicon, transducer, texts[s]) for s in slices]
            )

        return match(frames.text_or_empty())

    def _probability(self, matches: Column) -> Column:
        terms = (
            c * x
            for c, x in zip(self.coefficients, _build_features(matches), strict=True)
        )
        return 1 / (1 + exp(-sum(terms)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` ids are sampled by hash, and texts are deduplicated. Null labels are
    ignored, and conflicting labels resolve to toxic. With no labels, returns the default model.
    """
    model = ToxicityModel()
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        fixed_entries = {
            word: role
            for word, role in model.lexicon.items()
            if role != grammar.MILD_INSULT
        }
        model = replace(
            model, lexicon=model.lexicon | learn_insults(examples) | fixed_entries
        )
        return replace(model, coefficients=_calibrate(model, examples))


def _match_attacks(
    lexicon: Mapping[str, int], transducer: Transducer, texts: pa.Array
) -> pa.StructArray:
    """Run the transducer over the clauses that contain a trigger word."""
    words = tokenize(texts)
    word_roles = np.full(len(words.distinct), grammar.OTHER, np.uint8)
    for matched_roles in lookup_entries(words.distinct, lexicon):
        word_roles[matched_roles >= 0] = matched_roles[matched_roles >= 0]
    roles = word_roles[words.indexes]

    is_start = np.append(False, roles == grammar.CLAUSE_END)
    is_start[words.offsets] = True
    starts = np.flatnonzero(is_start)
    triggers = np.flatnonzero(np.isin(word_roles, grammar.TRIGGER_ROLES)[words.indexes])
    clauses = np.unique(np.searchsorted(starts, triggers, "right") - 1)
    role_bytes = roles.tobytes()
    clause_end = bytes([grammar.CLAUSE_END])
    weights = [
        transducer.weigh(role_bytes[starts[i] : starts[i + 1]].rstrip(clause_end))
        for i in clauses
    ]

    text_indices = np.searchsorted(words.offsets, starts[clauses], "right") - 1
    n_clauses, total_weight = (
        np.bincount(text_indices, w, len(texts)) for w in (None, weights)
    )
    columns = [np.diff(words.offsets), n_clauses, total_weight.astype(float)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_clauses", "weight"])


def _build_features(matches: Column) -> list[Column]:
    """Return the intercept term, and the log1p of the match weight and of the weight per 100 words."""
    density = 100 * matches.weight / greatest(matches.n_words, lit(1))
    return [lit(1.0), log1p(matches.weight), log1p(density)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    typed_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
    )
    is_toxic = bool_or("toxic").alias("toxic")
    doc_labels = materialize(typed_labels.dropna().groupBy("doc_id").agg(is_toxic))
    bucket = pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1)))
    doc_labels = materialize(
        doc_labels.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    labelled_docs = skew_safe_join(
        frames.select_id_and_text(docs), doc_labels, "doc_id", "inner"
    )
    return materialize(labelled_docs.groupBy("text").agg(is_toxic))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, regularized towards ``PRIOR_COEFFICIENTS``."""
    matches_df = examples.select("toxic", model.matches().alias("matches"))
    features = array(*_build_features(col("matches"))).alias("features")
    rows = sorted(matches_df.groupBy(features, "toxic").count().collect())
    x = np.array([row[0] for row in rows]).reshape(-1, len(PRIOR_COEFFICIENTS))
    y, counts = (np.array([row[i] for row in rows]) for i in (1, 2))
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        p = (1 + np.tanh(x @ coefficients / 2)) / 2
        gradient = x.T @ (counts * (p - y)) + _PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (x.T * counts * p * (1 - p)) @ x + _PRIOR_STRENGTH * np.eye(
            len(PRIOR_COEFFICIENTS)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
