"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts, but every
stage accepts them, as well as duplicate rows and empty input; see :mod:`spokehouse.llm` and the
operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    when,
    xxhash64,
)

from spokehouse.llm import bpe, decontamination, jaccard, language, repeats, texts
from spokehouse.llm.queries import read, resolve_tokenizer_path
from spokehouse.sources.parquet import StagingArea, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return language.filter_by_language(docs, language.train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty as a result."""
    # Pass the row through as a struct with its text emptied; a null text stays null.
    passthrough_struct = texts.carried(docs.columns).withField(
        "text", left("text", lit(0))
    )
    packed_df = docs.select("doc_id", "text", passthrough_struct.alias("row"))
    deduped_df = repeats.remove_repeats(packed_df, whole_characters=True, keep=["row"])
    text = concat("row.text", col("kept").cast("string"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        new_length = when(col("n_removed") > 0, length(text))
        n_chars = coalesce(
            new_length.cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
        row = row.withField("n_chars", n_chars)
    is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_bytes"))
    return deduped_df.filter(~is_fully_removed).select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``token_ids``; ``round_trip`` flags whether decoding restores the text."""
    lexicon = bpe.compile_lexicon(docs, resolve_tokenizer_path())
    text_hash = xxhash64(texts.valid_text())
    hashed_df = docs.select("doc_id", "text", text_hash.alias("digest"))
    # Materialize so that no task both encodes and decodes, which would need two Python workers.
    # Executors keep all their workers and rotate through them, so twice as many would also hold
    # memory in every later job.
    encoded_df = materialize(
        bpe.encode(hashed_df, lexicon, keep=["doc_id", "digest"]), "token-ids"
    )
    decoded_df = bpe.decode(encoded_df, lexicon, keep=encoded_df.columns)
    round_trip = (col("digest") == text_hash).alias("round_trip")
    return decoded_df.select("doc_id", "n_tokens", "token_ids", round_trip)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    (first_name, first_stage), *middle_stages, (last_name, last_stage) = STAGES
    with StagingArea() as staging:
        docs = staging.store(
            first_stage(spark, read(spark, sf_dir), sf_dir), first_name
        )
        for name, stage in middle_stages:
            docs = staging.replace(docs, stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
