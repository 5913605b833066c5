"""Predefined queries, each applying one operator to a full table in a data directory.

A data directory contains ``documents``, ``labels`` and ``embeddings`` as Parquet. Tokenizer files
are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shelfwise.llm import pii
from shelfwise.llm.curriculum import plan_mix
from shelfwise.llm.exact_dedup import find_duplicates
from shelfwise.llm.frames import is_in_first_fold, configure_arrow_batch_size
from shelfwise.llm.katz import fit_and_score
from shelfwise.llm.minmax import SimilarityConfig
from shelfwise.llm.near_dedup import find_near_duplicates
from shelfwise.llm.neighbours import build_index
from shelfwise.llm.repeats import remove_repeats
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.toxicity import ToxicityModel, fit_toxicity
from shelfwise.llm.unigram import UnigramModel, encode_and_decode
from shelfwise.operators.numbering import with_offset
from shelfwise.scratch import create_scratch_dir
from shelfwise.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
QUERY_ID_STEP = 50

# Weight schedules, assigned to sources round-robin. Their means are 5, 2 and 1: high-weight sources
# dominate early in training, and low-weight sources gain share towards the end.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2.0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns. Also sets the Arrow batch size."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a Katz trigram model fit on 90% of documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = is_in_first_fold(LANGUAGE_MODEL_FOLDS)
    model, scores = fit_and_score(docs, ~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimator.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset and CRC-32."""
    path = create_scratch_dir(spark, "token-files")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, path, get_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the four base PII types, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def piece_round_trip(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``doc_id``, token count, ``ids`` and whether they decode to the text."""
    model = UnigramModel.load(get_tokenizer_path(PIECE_MODEL))
    decoded = encode_and_decode(docs, model, carry)
    is_lossless = (col("decoded") == col("text")).alias("round_trip")
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", is_lossless, *carry
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``piece_round_trip`` on all documents."""
    return piece_round_trip(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which one is kept."""
    return find_duplicates(read_documents(spark, data_dir)).drop("compared", "row_key")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document.

    Returns the amount removed from each document and a digest of the remaining bytes.
    """
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% similarity of four-word shingles."""
    clusters = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative, "group_size"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and 80% of the data directory's labels."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return fit_toxicity(docs, labels.filter(~is_in_first_fold(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = is_in_first_fold(TOXICITY_FOLDS).alias("held_out")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", is_held_out, "score", predicted, "n_clauses", "weight"
    )


def plan_round_robin_mix(docs: DataFrame, carry: Sequence[str] = ("*",)) -> DataFrame:
    """Plan a mix, assigning ``SCHEDULES`` round-robin to sources by code point, nulls last."""
    sources = with_offset(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(list(schedule)) for schedule in SCHEDULES))
    schedule_index = (col("place") % len(SCHEDULES)).cast("int")
    schedules = sources.withColumn("weights", weights[schedule_index])
    return plan_mix(docs, schedules, MIX_VOLUME, MAX_EPOCHS, carry=carry)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and mix positions, ordered by first position."""
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan = plan_round_robin_mix(read_documents(spark, data_dir), carry=["doc_id"])
    report = plan.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
