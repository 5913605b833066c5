"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = discounted count of hw / count of h    if the model contains hw
             = backoff(h) * P(w | h without its first word)    otherwise

The backoff weight redistributes the probability mass freed by discounting to exactly the words
that don't follow ``h``, so every distribution sums to 1. The leftover unigram mass is the
probability of an unknown word. A context with no leftover mass has its count padded by one, so
that no text has zero probability.

Tokens are the words of a text, with A to Z lowercased, followed by an end token, which is also the
context of a text's first word. Words and n-grams are looked up by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfwise.llm import batches, frames
from shelfwise.llm.frames import (
    group_by_partition_id,
    apply_in_arrow,
    materialize,
    materialize_with_cleanup,
    total,
)
from shelfwise.llm.ngram_tables import (
    PartitionedTable,
    request_lookups,
    request_lookups_in_waves,
    distinct_keys,
    map_with_responses_in_waves,
    partition_for_keys,
    read_responses,
    build_responses,
    send,
    sum_by_key,
    lookup_values,
    map_with_responses,
)
from shelfwise.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    deal,
    pack,
    unpack,
    unpack_all,
)
from shelfwise.operators.joins import union_by_name
from shelfwise.scratch import RollingCheckpoints, create_scratch_dir
from shelfwise.sources.publishing import current_version, new_version

# Counts up to this value are discounted; higher counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# An unpruned trigram model. (1, 1, 2) would prune the trigrams that occur once.
MIN_COUNTS = (1, 1, 1)
TOKENS_PER_PART = 1_000_000

# Order 0 maps a word's hash to its id and count. The others map ids to count, padding, log backoff.
# ``census`` is a partition's count-of-counts: how many n-grams occur once, twice, ..., with a final
# bucket for all higher counts.
_TABLE_SCHEMA = "part int, parcel binary, census array<bigint>, occurrences bigint"
_STORED_TABLE_SCHEMA = f"{_TABLE_SCHEMA}, parts int, `order` int"
_TABLE_WITH_RESPONSES_SCHEMA = f"{_TABLE_SCHEMA}, sender bigint"
_BLOCK_SCHEMA = "doc_ids array<bigint>, n_tokens bigint, parcel binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


class KatzParams(NamedTuple):
    """Global model parameters. ``discounts[n - 1][count]`` is the discount ratio for order n."""

    parts: int
    n_tokens: int
    n_words: int
    discounts: np.ndarray
    spared_by_words: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * self.discounts[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )

    @property
    def root_total(self) -> int:
        """The count of the empty context."""
        return self.n_tokens + (self.spared_by_words == 0)

    @property
    def unknown_probability(self) -> float:
        return (self.spared_by_words or 1) / self.root_total


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``tables`` holds the vocabulary, followed by one table per n-gram order."""

    tables: Sequence[PartitionedTable]
    estimator: KatzParams

    def score(self, docs: DataFrame, pseudocount: float = 0.1) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per document.

        ``score`` comes from the Katz model. ``unigram_score`` is a unigram baseline, smoothed by
        adding ``pseudocount`` to every word's count. A null or empty text is just the end token.
        """
        encode = partial(_with_token_ids, vocabulary=self.tables[0])
        corpus = materialize_with_cleanup(
            docs.sparkSession, lambda: encode(_build_hashed_blocks(docs, lit(False)))
        )
        return _score_corpus(self, corpus, pseudocount)


def fit_katz(
    docs: DataFrame, min_counts: Sequence[int] = MIN_COUNTS, path: str | None = None
) -> KatzModel:
    """Fit a model on ``docs`` and publish it at ``path``, which defaults to a scratch directory.

    ``min_counts`` has one pruning threshold per order. An n-gram below it still contributes to the
    discount estimates but is discounted to zero. A model fitted on no documents contains only the
    unknown word, and scores every text 0.
    """
    return _fit(*_encode_corpus(docs, lit(True)), min_counts, path)[0]


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    min_counts: Sequence[int] = MIN_COUNTS,
    path: str | None = None,
    pseudocount: float = 0.1,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the ``is_training`` rows and score all rows, scanning ``docs`` only once."""
    corpus, vocabulary = _encode_corpus(docs, is_training)
    model, top_order_responses = _fit(corpus, vocabulary, min_counts, path)
    return model, _score_corpus(model, corpus, pseudocount, top_order_responses)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that ``fit_katz`` published at ``path``."""
    model_df = spark.read.schema(_STORED_TABLE_SCHEMA).parquet(
        current_version(spark, path)
    )
    top_order = model_df.agg(F.max("order")).first()[0] or 1
    params = _estimate_params(model_df, top_order)
    tables = [
        PartitionedTable(
            model_df.filter(col("order") == order), params.parts, max(order, 1)
        )
        for order in range(top_order + 1)
    ]
    return KatzModel(tables, params)


def good_turing_discounts(census: Sequence[int]) -> np.ndarray:
    """Return Katz's discount ratio for each count from 0, given the count-of-counts ``census``.

    A ratio falls back to 1 where the data is too irregular to give a value between 0 and 1.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
    mass = counts * np.array(census[: len(counts)], dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[0]
        ratios = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate([[1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]])


def _build_hashed_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize into blocks of document lengths, training flags, token indices and word hashes."""
    training_flag = is_training.eqNullSafe(True).alias("trains")
    texts = docs.select(
        col("doc_id").cast("long"), frames.text_or_empty().alias("text"), training_flag
    )
    blocks = texts.mapInArrow(_tokenize, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("sender", monotonically_increasing_id()))


def _tokenize(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(docs):
        words = batches.split_words(batch["text"])
        end_token = pa.array([""], words.distinct.type)
        hashes = batches.hash_strings(pa.concat_arrays([end_token, words.distinct]))
        tokens = np.insert(words.indexes + 1, words.offsets[1:], 0)
        payload = pack(
            [np.diff(words.offsets) + 1, np.asarray(batch["trains"]), tokens, hashes]
        )
        doc_ids = batches.to_lists(batch["doc_id"], np.array([0, len(batch)]))
        yield pa.record_batch(
            {"doc_ids": doc_ids, "n_tokens": [len(tokens)], "parcel": [payload]}
        )


def _with_token_ids(
    hashed_blocks: DataFrame, vocabulary: PartitionedTable
) -> DataFrame:
    """Return blocks of document lengths, training flags and token ids. Unknown words get id 0."""
    parts = vocabulary.parts

    def encode_block(block: pa.Table, answers: list[pa.Table]) -> pa.Table:
        lengths, is_training, tokens, hashes = unpack_all(block)
        (ids,) = read_responses([hashes], answers[0], parts, 1)
        payload = pa.array([pack([lengths, is_training, ids[tokens]])])
        return block.select(["sender", "doc_ids", "n_tokens"]).append_column(
            "parcel", payload
        )

    responses = request_lookups(
        hashed_blocks,
        lambda block: block[3:],
        vocabulary,
        _choose_num_salts(hashed_blocks, vocabulary),
    )
    return map_with_responses(
        hashed_blocks, [responses], encode_block, f"sender bigint, {_BLOCK_SCHEMA}"
    )


def _choose_num_salts(blocks: DataFrame, table: PartitionedTable) -> int:
    return max(
        1, ceil(total(blocks, "n_tokens") / (1.5 * TOKENS_PER_PART * table.parts))
    )


def _extract_ngrams(order: int, block: Columns) -> list[np.ndarray]:
    """Return the n-gram ending at each token. Positions before a text's start token are unknown."""
    lengths, _, ids = block
    starts = batches.lengths_to_offsets(lengths)[:-1]
    columns = [ids]
    for lag in range(1, order):
        columns.insert(0, np.roll(columns[0], 1))
        if lag > 1:
            columns[0][starts] = 0
    return columns


def _encode_corpus(
    docs: DataFrame, is_training: Column
) -> tuple[DataFrame, PartitionedTable]:
    """Return all documents as blocks of token ids, and the vocabulary of the training documents."""
    spark = docs.sparkSession
    checkpoints = RollingCheckpoints(docs.sparkSession)
    with checkpoints.step():
        hashed_blocks = _build_hashed_blocks(docs, is_training)
    with checkpoints.step():
        parts = frames.choose_num_partitions(
            spark, total(hashed_blocks, "n_tokens"), TOKENS_PER_PART
        )
        counts = group_by_partition_id(
            send(hashed_blocks, _count_words, parts, 1), parts
        )
        words = materialize(
            apply_in_arrow(counts, partial(_assign_word_ids, parts), _TABLE_SCHEMA)
        )
        vocabulary = PartitionedTable(words, parts, 1)
        corpus = materialize(_with_token_ids(hashed_blocks, vocabulary))
    return corpus, vocabulary


def _count_words(block: Columns) -> list[np.ndarray]:
    lengths, is_training, tokens, hashes = block
    counts = np.bincount(tokens[is_training.repeat(lengths)], minlength=len(hashes))
    return [hashes[counts > 0], counts[counts > 0]]


def _assign_word_ids(parts: int, partial_counts: pa.Table) -> pa.Table:
    """Interleave ids across partitions, most frequent word first, as small ids take fewer bytes."""
    hashes, counts = unpack_all(partial_counts)
    hashes, counts = sum_by_key([hashes], [counts])
    ids = (
        1
        + np.argsort(np.argsort(-counts, kind="stable")) * parts
        + partial_counts["part"][0].as_py()
    )
    ids = ids.astype(np.min_scalar_type(-ids.max() - 1))
    return _build_table_row(partial_counts, [hashes, ids, counts], counts)


def _fit(
    corpus: DataFrame,
    vocabulary: PartitionedTable,
    min_counts: Sequence[int],
    path: str | None,
) -> tuple[KatzModel, DataFrame]:
    """Return the fitted model and its highest-order lookup responses for the whole corpus."""
    if min_counts[0] != 1 or list(min_counts) != sorted(min_counts):
        raise ValueError("min_counts must start at 1 and never fall")
    spark = corpus.sparkSession
    path = path or create_scratch_dir(spark, "language-model")
    with new_version(spark, path) as folder:
        top_order_responses = materialize_with_cleanup(
            spark, partial(_write_model, corpus, vocabulary, min_counts, folder)
        )
    return load_katz(spark, path), top_order_responses


def _write_model(
    corpus: DataFrame,
    vocabulary: PartitionedTable,
    min_counts: Sequence[int],
    folder: str,
) -> DataFrame:
    """Write the table for every order, and return the highest order's lookup responses.

    That order needs no backoff weights, so its partitions respond to the blocks as soon as their
    counts are aggregated, and the longest n-grams are shuffled only once.
    """
    spark = corpus.sparkSession
    tables = [vocabulary]
    parts = vocabulary.parts
    top_order = len(min_counts)

    def aggregate_counts(
        order: int, blocks: DataFrame, count_fn: Callable[[Columns], Columns]
    ) -> DataFrame:
        merge = partial(_merge_counts, min_counts[order - 1], order == top_order)
        counts = group_by_partition_id(send(blocks, count_fn, parts, order), parts)
        return materialize(
            apply_in_arrow(
                counts,
                merge,
                _TABLE_WITH_RESPONSES_SCHEMA if order == top_order else _TABLE_SCHEMA,
            )
        )

    def write_tables(tables_by_order: Mapping[int, PartitionedTable]) -> None:
        _union_ngram_tables(tables_by_order).write.mode("append").partitionBy(
            "order"
        ).parquet(folder)

    def write_top_order() -> DataFrame:
        rows = aggregate_counts(
            top_order, corpus, partial(_count_all_ngrams, top_order)
        )
        write_tables(
            {
                top_order: PartitionedTable(
                    rows.filter("sender IS NULL").drop("sender"), parts, top_order
                )
            }
        )
        return rows.filter("sender IS NOT NULL").select("part", "sender", "parcel")

    for order in range(1, top_order):
        if order == 1:
            rows = aggregate_counts(
                order, _table_to_blocks(vocabulary), lambda words: words[1:]
            )
        else:
            rows = aggregate_counts(
                order, corpus, partial(_count_training_ngrams, order)
            )
        tables.append(PartitionedTable(rows, parts, order))
    responses = materialize_with_cleanup(spark, write_top_order)
    tables.append(
        PartitionedTable(
            spark.read.schema(_STORED_TABLE_SCHEMA).parquet(folder), parts, top_order
        )
    )
    params = _estimate_params(_union_ngram_tables(dict(enumerate(tables))), top_order)
    for order in range(1, top_order):
        tables[order] = tables[order]._replace(
            rows=_with_backoff(tables, order, params)
        )
    write_tables(dict(enumerate(tables[:top_order])))
    return responses


def _table_to_blocks(table: PartitionedTable) -> DataFrame:
    return table.rows.select(col("part").cast("long").alias("sender"), "parcel")


def _count_all_ngrams(order: int, block: Columns) -> list[np.ndarray]:
    """Return a block's distinct n-grams and their counts in its training texts, which may be 0."""
    lengths, is_training, _ = block
    keys = _extract_ngrams(order, block)
    is_counted = is_training.repeat(lengths) & (keys[0] > 0)
    distinct, inverse = distinct_keys(keys)
    return [*distinct, np.bincount(inverse[is_counted], minlength=len(distinct[0]))]


def _count_training_ngrams(order: int, block: Columns) -> list[np.ndarray]:
    records = _count_all_ngrams(order, block)
    seen = np.flatnonzero(records[-1])
    return [column[seen] for column in records]


def _merge_counts(
    min_count: int, with_responses: bool, partial_counts: pa.Table
) -> pa.Table:
    """Merge partial counts into a partition's table row, pruning n-grams below ``min_count``.

    If ``with_responses`` is set, add a row per sender with its n-grams' counts after pruning.
    """
    sender_columns = [
        unpack(payload) for payload in partial_counts["parcel"].to_pylist()
    ]
    *keys, counts = (np.concatenate(column) for column in zip(*sender_columns))
    keys, inverse = distinct_keys(keys)
    counts = np.bincount(inverse, counts).astype(counts.dtype)
    retained = np.flatnonzero(counts >= min_count)
    context_defaults = [
        np.zeros(len(retained), np.uint8),
        np.zeros(len(retained), np.float32),
    ]
    records = [*(column[retained] for column in (*keys, counts)), *context_defaults]
    row = _build_table_row(partial_counts, records, counts[counts > 0])
    if not with_responses:
        return row
    retained_counts = np.where(counts >= min_count, counts, 0)
    responses = build_responses(
        partial_counts,
        [len(columns[0]) for columns in sender_columns],
        [retained_counts[inverse]],
    )
    return pa.concat_tables([row, responses], promote_options="default")


def _build_table_row(
    partition: pa.Table, records: Columns, counts: np.ndarray
) -> pa.Table:
    n_buckets = MAX_DISCOUNTED_COUNT + 2
    count_of_counts = np.bincount(
        np.minimum(counts, n_buckets) - 1, minlength=n_buckets
    )
    row = {
        "parcel": [pack(records)],
        "census": [count_of_counts],
        "occurrences": [counts.sum()],
    }
    return pa.table({"part": partition["part"][:1], **row})


def _union_ngram_tables(tables: Mapping[int, PartitionedTable]) -> DataFrame:
    return union_by_name(
        table.rows.withColumns({"parts": lit(table.parts), "order": lit(order)})
        for order, table in tables.items()
    )


def _estimate_params(model_df: DataFrame, top_order: int) -> KatzParams:
    bucket_sums = [F.sum(col("census")[i]) for i in range(MAX_DISCOUNTED_COUNT + 2)]
    stats_rows = (
        model_df.groupBy("order")
        .agg(F.max("parts"), F.sum("occurrences"), *bucket_sums)
        .collect()
    )
    stats_by_order = {order: stats for order, *stats in stats_rows}
    empty_stats = [1, 0] + [0] * len(bucket_sums)
    count_of_counts = [
        stats_by_order.get(order, empty_stats)[2:] for order in range(1, top_order + 1)
    ]
    discounts = np.array(
        [good_turing_discounts(histogram) for histogram in count_of_counts]
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    leftover_mass = float(
        (counts * (1 - discounts[0][counts]))
        @ count_of_counts[0][:MAX_DISCOUNTED_COUNT]
    )
    return KatzParams(
        *stats_by_order.get(1, empty_stats)[:2],
        sum(count_of_counts[0]),
        discounts,
        leftover_mass,
    )


def _with_backoff(
    tables: Sequence[PartitionedTable], order: int, params: KatzParams
) -> DataFrame:
    """Return one order's table with each n-gram's padding and backoff weight as a context.

    Each partition of the next order pre-aggregates its own share of a context's continuations, so
    even a context that is followed by the whole vocabulary causes no skew.
    """
    contexts = tables[order]
    continuations = _table_to_blocks(tables[order + 1])
    spark = continuations.sparkSession

    def build_partial_sums() -> DataFrame:
        suffix_responses = materialize(
            request_lookups(
                continuations, lambda records: records[1 : order + 1], contexts
            )
        )
        return map_with_responses(
            continuations,
            [suffix_responses],
            partial(_sum_continuation_counts, params.parts),
            PAYLOAD_SCHEMA,
        )

    def compute_weights(partition_range: tuple[int, int]) -> DataFrame:
        sides = (
            df.filter(col("part").between(*partition_range))
            for df in (contexts.rows, union_by_name(backoff_inputs))
        )
        left, right = (group_by_partition_id(df, contexts.parts) for df in sides)
        return left.cogroup(right).applyInArrow(
            partial(_compute_backoff_weights, params, order), _TABLE_SCHEMA
        )

    checkpoints = RollingCheckpoints(spark)
    with checkpoints.step():
        backoff_inputs = [
            materialize_with_cleanup(spark, build_partial_sums).withColumn(
                "is_sum", lit(True)
            )
        ]
        if order > 1:
            totals = request_lookups(
                _table_to_blocks(contexts),
                lambda records: records[1:order],
                tables[order - 1],
            )
            reroute_exprs = (
                "int(sender) AS part",
                "bigint(part) AS sender",
                "parcel",
                "false AS is_sum",
            )
            backoff_inputs.append(materialize(totals).selectExpr(*reroute_exprs))
    with checkpoints.step():
        return union_by_name(
            [
                materialize(compute_weights(partition_range))
                for partition_range in contexts.waves()
            ]
        )


def _sum_continuation_counts(
    parts: int, continuations: pa.Table, answers: list[pa.Table]
) -> pa.Table:
    """Sum the counts of each context's continuations, with and without the context's first word.

    Counts with different discounts are summed separately, so the sums remain small integers.
    """
    *keys, counts, _, _ = unpack_all(continuations)
    (suffix_counts,) = read_responses(keys[1:], answers[0], parts, 1)
    count_columns = [counts, suffix_counts]
    buckets = [
        np.minimum(column, MAX_DISCOUNTED_COUNT + 1).astype(np.uint8)
        for column in count_columns
    ]
    sums = sum_by_key([*keys[:-1], *buckets], count_columns)
    # Most sums have a single term equal to their count bucket, so only the difference is shuffled.
    sums[-2:] = [
        count_sum - bucket for count_sum, bucket in zip(sums[-2:], sums[-4:-2])
    ]
    return deal(
        partition_for_keys(sums[:-4], parts), sums, continuations["sender"][0].as_py()
    )


def _compute_backoff_weights(
    params: KatzParams, order: int, contexts: pa.Table, backoff_inputs: pa.Table
) -> pa.Table:
    is_sum = backoff_inputs["is_sum"].to_numpy()
    if not is_sum.any():
        return contexts
    *keys, counts, _, _ = unpack_all(contexts)
    suffix_totals = params.root_total
    if order > 1:
        totals = backoff_inputs.filter(~is_sum)
        responses = pa.table({"part": totals["sender"], "parcel": totals["parcel"]})
        suffix_totals = sum(read_responses(keys[1:], responses, params.parts, 2))

    sums = unpack_all(backoff_inputs.filter(is_sum).sort_by("sender"))
    *context_keys, buckets, suffix_buckets, deltas, suffix_deltas = sums
    (positions,) = lookup_values(context_keys, [*keys, np.arange(1, len(counts) + 1)])
    mass_terms = [
        buckets + deltas,
        (buckets + deltas) * (1 - params.discounts[order])[buckets],
        (suffix_buckets + suffix_deltas) * params.discounts[order - 1][suffix_buckets],
    ]
    seen_mass, discount_mass, suffix_mass = (
        np.bincount(positions, term, len(counts) + 1)[1:] for term in mass_terms
    )
    leftover_mass = counts - seen_mass + discount_mass
    padding = (leftover_mass == 0).astype(np.uint8)
    backoff = (
        (leftover_mass + padding)
        / (counts + padding)
        / (1 - suffix_mass / suffix_totals)
    )
    payload = pack([*keys, counts, padding, np.log10(backoff).astype(np.float32)])
    return contexts.set_column(
        contexts.column_names.index("parcel"), "parcel", pa.array([payload])
    )


def _score_corpus(
    model: KatzModel,
    corpus: DataFrame,
    pseudocount: float,
    top_order_responses: DataFrame | None = None,
) -> DataFrame:
    """Score an encoded corpus, skipping the highest-order lookup if its responses are provided."""
    num_salts = _choose_num_salts(corpus, model.tables[0])
    ngram_tables = model.tables[1:]
    responses = [] if top_order_responses is None else [top_order_responses]
    for table in reversed(ngram_tables[: len(ngram_tables) - len(responses)]):
        responses.insert(
            0,
            request_lookups_in_waves(
                corpus, partial(_extract_ngrams, table.width), table, num_salts
            ),
        )
    score_fn = partial(_score_block, model.estimator, pseudocount)
    return map_with_responses_in_waves(
        corpus, responses, score_fn, _SCORE_SCHEMA, len(model.tables[-1].waves())
    )


def _score_block(
    params: KatzParams, pseudocount: float, row: pa.Table, answers: list[pa.Table]
) -> pa.Table:
    lengths, _, ids = block = unpack_all(row)
    # For each order: count, padding and log backoff weight of the n-gram that ends at each token.
    entries = {}
    for order, responses in enumerate(answers, start=1):
        n_values = 3 if order < len(answers) else 1
        entries[order] = read_responses(
            _extract_ngrams(order, block), responses, params.parts, n_values
        )

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.log10(params.unknown_probability)
        counts = entries[order][0][positions]
        seen = np.flatnonzero(counts > 0)
        unseen = np.flatnonzero(counts == 0)
        totals, backoff = params.root_total, 0
        if order > 1:
            context_counts, padding, log_backoff = entries[order - 1]
            totals = (context_counts + padding)[positions[seen] - 1]
            backoff = log_backoff[positions[unseen] - 1]
        result = np.empty(len(positions))
        result[seen] = np.log10(params.discounted(order, counts[seen]) / totals)
        result[unseen] = backoff + log_probability(order - 1, positions[unseen])
        return result

    word_counts = entries[1][0]
    starts = batches.lengths_to_offsets(lengths)[:-1]
    smoothed_total = params.n_tokens + pseudocount * (params.n_words + 1)
    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "unigram_score": np.log10((word_counts + pseudocount) / smoothed_total),
        "score": log_probability(len(answers), np.arange(len(ids))),
    }
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    return pa.table({"doc_id": row["doc_ids"][0].values, "n_tokens": lengths, **sums})
