"""Queries that run the corpus operators with standard parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Model training holds out one fold of the IDs for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
)

from spokehouse.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    line_quality,
    ppm,
    repeats,
    sharding,
    texts,
    toxicity,
    unigrams,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
N_SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the standard tokenizer's path in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Build the ``held_out`` flag: whether ``crc32(str(doc_id)) % n_folds == fold_index``."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(fold_index).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a byte model and a word unigram baseline."""
    docs = read(spark, data_dir).select("doc_id", "text", texts.document_key())
    train_df = docs.filter(~in_fold(2, 7))
    baseline = unigrams.train(train_df)
    unigram_scores_df = unigrams.score(docs, baseline, keep=["doc_id", "key"])
    ppm_scores_df = ppm.score(docs, ppm.train(train_df), keep=["key"]).dropDuplicates(
        ["key"]
    )
    return unigram_scores_df.join(ppm_scores_df, "key").select(
        "doc_id",
        in_fold(2, 7),
        "n_tokens",
        "n_known",
        lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        unigram_scores_df["log10_probability"].alias("base_score"),
        ppm_scores_df["log10_probability"].alias("score"),
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return repeats.remove_repeats(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and line counts, content ratio and quality filter result."""
    docs = read(spark, data_dir)
    model = line_quality.train(
        line_quality.derive_weak_labels(docs, read(spark, data_dir, "labels"))
    )
    return line_quality.assess_quality(docs, model).drop("line_labels")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and identify the item."""
    benchmark_df = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read(spark, data_dir), benchmark_df)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and the digests of its token IDs and decoded text."""
    docs = read(spark, data_dir)
    lexicon = bpe.compile_lexicon(docs, resolve_tokenizer_path(tokenizer_dir))
    encoded_df = bpe.encode(docs, lexicon, packed=True)
    hashed_df = encoded_df.withColumn("ids_sha256", sha2("token_ids", 256))
    decoded_df = bpe.decode(
        hashed_df, lexicon, keep=["doc_id", "n_tokens", "ids_sha256"]
    )
    return decoded_df.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    return jaccard.cluster_near_duplicates(read(spark, data_dir)).drop("is_first")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels")
    lexicon = toxicity.train_lexicon(docs, labels.filter(~in_fold(1, 3)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score(docs, lexicon)
    return scored_df.select("doc_id", in_fold(1, 3), "score", predicted, "n_matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with profiles trained on two thirds of the documents."""
    docs = read(spark, data_dir)
    profiles = language.train_profiles(docs.filter(~in_fold(1, 3)))
    return language.detect_language(docs, profiles).select(
        "doc_id", in_fold(1, 3), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards by size, line count and checksum.

    All three dimensions are derived from the text, so duplicates share a shard unless together they
    exceed half a shard.
    """
    text = texts.text_or_empty()
    metadata_df = read(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        regexp_count(text, lit("\n")).alias("n_line_breaks"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df,
        ["size", "n_line_breaks", "text_crc32"],
        "size",
        n_shards=N_SHARDS,
        keep=["doc_id", "size", "text_crc32", "law"],
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


ALL_QUERIES = (
    language_model_scores,
    repeated_passages,
    document_quality,
    benchmark_contamination,
    token_round_trip,
    near_duplicate_classes,
    toxicity_scores,
    document_languages,
    document_shards,
)
