"""Tokenization, lexicon matching, and learning an insult lexicon from labelled examples."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, length, log, zeroifnull

from shelfwise.llm import abuse_grammar as grammar
from shelfwise.llm import batches
from shelfwise.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shelfwise.llm.frames import materialize
from shelfwise.llm.parcels import pack, unpack
from shelfwise.operators.numbering import with_offset
from shelfwise.scratch import scratch_scope

# Batch size for pruning candidates. All candidates are processed, so it doesn't affect the result.
ENTRIES_PER_BATCH = 100_000
# A lexicon entry is either a whole word or a prefix of one of these lengths followed by ``*``.
STEM_LENGTHS = (4, 5, 6, 7)

# An entry is a candidate if at least this share of its examples is toxic, with a p-value below
# exp(-MIN_EVIDENCE). Below STRONG_TOXIC_SHARE it is classified as a mild insult.
MIN_TOXIC_SHARE = 0.75
STRONG_TOXIC_SHARE = 0.9
MIN_EVIDENCE = 10.0

# Counts of an entry's hits on words that no earlier insult matches: in clean examples, in
# unexplained toxic examples and in unexplained clean examples.
_HIT_COUNTS_SCHEMA = (
    "number bigint, new_clean bigint, open_toxic bigint, open_clean bigint"
)


def tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase words and the grammar's punctuation. A newline ends a clause."""
    raw_tokens = batches.split_words(pc.replace_substring(texts, "\n", " . "))
    lowercased = pc.utf8_lower(raw_tokens.distinct)
    has_symbols = pc.invert(pc.utf8_is_alnum(lowercased))
    normalized = lowercased.filter(has_symbols)
    for pattern, replacement in (
        ("['’]", ""),
        (r'([.!?;,"“”„«»])|[^\pL\pM\pN]', r" \1 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    subtokens = batches.split_words(
        pc.replace_with_mask(lowercased, has_symbols, normalized)
    )
    counts = np.diff(subtokens.offsets)[raw_tokens.indexes]
    indexes = subtokens.indexes[
        concat_ranges(subtokens.offsets[raw_tokens.indexes], counts)
    ]
    return TokenizedBatch(
        subtokens.distinct, indexes, lengths_to_offsets(counts)[raw_tokens.offsets]
    )


def _entry_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the entries that could match each word, most specific last; null if it is too short."""
    lengths = pc.utf8_length(words)
    wildcard = pa.scalar("*", words.type)
    separator = pa.scalar("", words.type)
    for n in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), wildcard, separator
        )
        yield pc.if_else(pc.greater_equal(lengths, n), stems, None)
    yield words


def lookup_entries(words: pa.Array, lexicon: Mapping[str, int]) -> Iterator[np.ndarray]:
    """For each entry form, yield the lexicon value of each word, or -1 if there is no match."""
    entries = pa.array(list(lexicon), words.type)
    values = np.array([*lexicon.values(), -1])
    for form in _entry_forms(words):
        yield values[pc.index_in(form, entries).fill_null(-1).to_numpy()]


def learn_insults(examples: DataFrame) -> dict[str, int]:
    """Learn the entries significantly associated with toxicity, beyond what other words explain.

    Entries are selected greedily in descending order of precision. An example counts as explained
    once it contains two insults. An entry is rejected if, among the unexplained examples, it
    matches more clean than toxic ones. This excludes the benign words of a heavily duplicated
    toxic text.
    """
    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    insults = {}
    with scratch_scope(examples.sparkSession):
        candidates = _find_candidates(examples, base_rate)
        for start in range(0, candidates.count(), ENTRIES_PER_BATCH):
            batch = candidates.filter(
                col("turn").between(start, start + ENTRIES_PER_BATCH - 1)
            )
            for _, entry, share in _prune_candidates(
                examples, insults, sorted(batch.collect())
            ):
                insults[entry] = (
                    grammar.INSULT
                    if share >= STRONG_TOXIC_SHARE
                    else grammar.MILD_INSULT
                )
    return insults


def _prune_candidates(
    examples: DataFrame, insults: Iterable[str], candidates: list[Row]
) -> list[Row]:
    """Return the candidates that greedy selection over all examples adds to the earlier ``insults``.

    Uses fixed-point iteration: each pass evaluates all candidates at once, assuming a set of
    accepted ones. A decision depends only on earlier candidates, so decisions are final up to the
    first that contradicts the assumption, and an assumption with no contradictions is the result.
    The hits are never collected to the driver.
    """
    # The earlier insults share rank 0, which is always accepted.
    entry_ranks = dict.fromkeys(insults, 0) | {
        row.entry: i for i, row in enumerate(candidates, 1)
    }
    with scratch_scope(examples.sparkSession):
        hits = materialize(
            examples.mapInArrow(partial(_collect_hits, entry_ranks), "parcel binary")
        )
        assumed_accepted = had_toxic_majority = np.ones(1 + len(candidates), dtype=bool)
        while True:
            accepted, has_toxic_majority = _evaluate_candidates(hits, assumed_accepted)
            mismatches = np.flatnonzero(accepted != assumed_accepted)
            if not len(mismatches):
                return [candidates[i] for i in np.flatnonzero(accepted[1:])]
            # Benign words explain each other's clean examples, so only two would drop out per pass.
            # To converge faster, drop all candidates that just lost their toxic majority at once;
            # true insults are accepted again in a later pass.
            lost_majority = (
                had_toxic_majority
                & ~has_toxic_majority
                & (np.arange(len(assumed_accepted)) > mismatches[0])
            )
            assumed_accepted, had_toxic_majority = (
                accepted & ~lost_majority,
                has_toxic_majority,
            )


def _evaluate_candidates(hits: DataFrame, assumed_accepted: np.ndarray) -> np.ndarray:
    """Return two masks: accepted candidates, and those accepted with no clean example explained."""
    hit_counts = hits.mapInArrow(
        partial(_count_hits, assumed_accepted), _HIT_COUNTS_SCHEMA
    ).groupBy("number")
    results = hit_counts.agg(
        (F.sum("open_toxic") >= F.sum("open_clean")).alias("accepted"),
        (F.sum("open_toxic") >= F.sum("new_clean")).alias("is_firm"),
    ).toArrow()
    masks = np.zeros((2, len(assumed_accepted)), dtype=bool)
    masks[:, results["number"].to_numpy()] = [
        results[name].to_numpy() for name in ("accepted", "is_firm")
    ]
    masks[:, 0] = True
    return masks


def _find_candidates(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return the entries whose toxic share is significantly above ``base_rate``.

    The columns are ``turn`` (a zero-based rank), ``entry`` and ``share``. Entries are ranked by
    descending smoothed precision, with ties going to the most specific: a word before its stems.
    """
    counts = examples.mapInArrow(_count_entries, "entry string, n long, n_toxic long")
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    n_clean, share = n - n_toxic, n_toxic / n
    clean_term = zeroifnull(n_clean * log((1 - share) / (1 - base_rate)))
    log_likelihood_ratio = n_toxic * log(share / base_rate) + clean_term
    candidates = materialize(
        counts.groupBy("entry")
        .agg(share.alias("share"), n.alias("n"), log_likelihood_ratio.alias("evidence"))
        .filter(
            (col("share") >= max(MIN_TOXIC_SHARE, base_rate))
            & (col("evidence") >= MIN_EVIDENCE)
        )
    )
    entry = col("entry")
    smoothed_precision = col("share") * col("n") / (col("n") + 1)
    sort_keys = [
        smoothed_precision.desc(),
        entry.contains("*"),
        length(entry).desc(),
        desc("evidence"),
        entry,
    ]
    return with_offset(candidates, sort_keys, "turn").select("turn", "entry", "share")


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_entries(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the examples and the toxic examples that contain each possible entry."""
    for batch in batches.rebatch_by_text_size(examples):
        words = tokenize(batch["text"])
        toxic = np.asarray(batch["toxic"])
        example_ids, word_ids = _distinct_pairs(
            batches.parent_indices(words.offsets), words.indexes
        )
        for form in _entry_forms(words.distinct):
            entries = form.dictionary_encode(null_encoding="encode")
            rows, entry_ids = _distinct_pairs(
                example_ids, entries.indices.to_numpy()[word_ids]
            )
            n = np.bincount(entry_ids, minlength=len(entries.dictionary))
            columns = [
                entries.dictionary,
                n,
                np.bincount(entry_ids[toxic[rows]], minlength=len(n)),
            ]
            yield pa.record_batch(columns, ["entry", "n", "n_toxic"]).drop_null()


def _collect_hits(
    entry_ranks: Mapping[str, int], examples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a payload per batch: labels, (example, matched word) pairs and the words' entry ranks."""
    for batch in batches.rebatch_by_text_size(examples):
        words = tokenize(batch["text"])
        ranks_by_form = np.array(
            list(lookup_entries(words.distinct, entry_ranks)), np.int32
        )
        is_matched = (ranks_by_form >= 0).any(axis=0)
        positions = np.flatnonzero(is_matched[words.indexes])
        token_example_ids = batches.parent_indices(words.offsets)
        example_ids, word_ids = _distinct_pairs(
            token_example_ids[positions], words.indexes[positions]
        )
        matched_word_ids = (is_matched.cumsum() - 1)[word_ids]
        payload = pack(
            [
                np.asarray(batch["toxic"]),
                example_ids,
                matched_word_ids,
                *ranks_by_form[:, is_matched],
            ]
        )
        yield pa.record_batch({"parcel": [payload]})


def _count_hits(
    assumed_accepted: np.ndarray, hits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_HIT_COUNTS_SCHEMA`` rows for each payload, given the ``assumed_accepted`` mask.

    An entry that matches no new words produces no row.
    """
    sentinel = len(assumed_accepted)
    accepted_ranks = np.append(
        np.where(assumed_accepted, np.arange(sentinel), sentinel), sentinel
    )
    for payload in (payload for batch in hits for payload in batch["parcel"]):
        labels, example_ids, word_ids, *ranks_by_form = unpack(payload.as_py())
        first_insult_rank = accepted_ranks[np.array(ranks_by_form)].min(axis=0)[
            word_ids
        ]
        explained_at_rank = _second_min_by_group(
            example_ids, first_insult_rank, len(labels), sentinel
        )[example_ids]
        for form_ranks in ranks_by_form:
            ranks = form_ranks[word_ids]
            new_hits = np.flatnonzero((ranks > 0) & (ranks <= first_insult_rank))
            ranks, toxic = ranks[new_hits], labels[example_ids[new_hits]]
            is_unexplained = ranks <= explained_at_rank[new_hits]
            distinct_ranks = np.flatnonzero(np.bincount(ranks))
            masks = ~toxic, is_unexplained & toxic, is_unexplained & ~toxic
            counts = [
                np.bincount(ranks[mask], minlength=sentinel)[distinct_ranks]
                for mask in masks
            ]
            names = ["number", "new_clean", "open_toxic", "open_clean"]
            yield pa.record_batch([distinct_ranks, *counts], names)


def _second_min_by_group(
    groups: np.ndarray, values: np.ndarray, size: int, default: int
) -> np.ndarray:
    """Return the second smallest value, counting ties, per group below ``size``, or ``default``."""
    pairs = np.sort(groups << 32 | values)
    remaining_pairs = pairs[~run_start_mask(pairs >> 32)]
    second_pairs = remaining_pairs[run_start_mask(remaining_pairs >> 32)]
    result = np.full(size, default)
    result[second_pairs >> 32] = second_pairs & 0xFFFFFFFF
    return result
