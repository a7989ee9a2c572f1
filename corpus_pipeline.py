"""Training data pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. All stages except the last preserve the input columns. See each stage's
operator for how it handles null or empty text, duplicate rows and missing ids.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import queries
from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.quality_classifier import drop_low_quality
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.llm.substring_dedup import drop_repeated_passages
from fleetgauge.llm.tables import read_corpus_table
from fleetgauge.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, queries.fit_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 words or more, keeping the first occurrence."""
    return drop_repeated_passages(docs, min_words=20)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and verify the round trip."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back,
    so executor loss requires recomputing at most the current stage.
    """
    checkpoint_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
