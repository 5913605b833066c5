"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents into training data.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema. Null and empty texts pass the toxicity filter, collapse to one
row in exact deduplication, and are dropped by the mixing stage because they contain no words.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import queries
from shelfwise.llm.curriculum import to_training_order, with_training_step
from shelfwise.llm.exact_dedup import drop_duplicates
from shelfwise.llm.frames import materialize_with_cleanup, configure_arrow_batch_size
from shelfwise.llm.near_dedup import drop_near_duplicates
from shelfwise.scratch import RollingCheckpoints


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates (80% overlap in five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, then sort for training."""
    return to_training_order(queries.plan_round_robin_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's training ``step`` and token ids, and check the decoding round trip."""
    configure_arrow_batch_size(spark)
    return queries.piece_round_trip(with_training_step(docs), carry=["step"])


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping only the latest checkpoint."""
    docs = queries.read_documents(spark, sf_dir)
    checkpoints = RollingCheckpoints(spark)
    for _, stage in STAGES:
        with checkpoints.step():
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
