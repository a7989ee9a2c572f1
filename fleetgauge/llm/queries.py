"""Queries that run each operator on the tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import quality_rules
from fleetgauge.llm.backoff_scores import backoff_scores
from fleetgauge.llm.decontamination import flag_contaminated
from fleetgauge.llm.language_id import fit_languages, identify_languages
from fleetgauge.llm.pieces import Vocabulary, encode_pieces
from fleetgauge.llm.quality_classifier import (
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
)
from fleetgauge.llm.simhash import near_duplicate_groups
from fleetgauge.llm.substring_dedup import remove_repeats
from fleetgauge.llm.tables import read_corpus_table, get_tokenizer_path
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.llm.toxicity import fit_lexicon, score_toxicity
from fleetgauge.sources.workspace import new_scratch_path

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
TOKEN_LIMIT = 512
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics, and whether it passes the table of quality thresholds.

    ``base_failed`` marks the texts that are too short or mostly made of repeated phrases.
    """
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_THRESHOLDS])
    return quality_rules.apply_thresholds(_read_documents(spark, data_dir)).select(
        "doc_id",
        *quality_rules.REPORTED_STATISTICS,
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predicted = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. A fifth of the labels are held out of training."""
    scored = score_quality(
        _read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns(_assign_fold(5) == 0, MIN_QUALITY))


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. A new cache is created if ``cache`` is not given."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        get_tokenizer_path(COUNTING_TOKENIZER),
        cache or new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents (leave-one-out)."""
    return backoff_scores(_read_documents(spark, data_dir), order=3)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout, and whether they round-trip."""
    return encode_documents(_read_documents(spark, data_dir).select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score. A third of the labels are held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    lexicon = fit_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        *_prediction_columns(held_out, MIN_TOXICITY), F.size("hits").alias("n_hits")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduped = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fifth."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return fit_quality_rules(_read_documents(spark, data_dir), labels)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Replace each text with its token ids in the production vocabulary, using 10% BPE dropout."""
    return encode_pieces(
        docs, Vocabulary(get_tokenizer_path(PIECE_MODEL)), dropout=0.1
    ).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(held_out: Column, min_score: float) -> list[Column | str]:
    predicted = (F.col("score") >= min_score).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
