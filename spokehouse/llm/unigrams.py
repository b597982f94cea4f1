"""A baseline word-level unigram language model with add-one smoothing."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, octet_length

from spokehouse.llm import texts
from spokehouse.llm.arrays import RaggedArray, make_list_array, make_struct_array
from spokehouse.llm.bounded import (
    add_missed_item_sums,
    broadcast_lookup_table,
    most_frequent,
)
from spokehouse.llm.texts import (
    DEFAULT_KEEP_COLS,
    LARGE_BLOCK_BYTES,
    TextBlock,
    Columns,
)
from spokehouse.sources.parquet import materialize

# Appended to every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """Token counts (columns ``item`` and ``n``), the total token count and the vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train(docs: DataFrame) -> UnigramModel:
    """Count the tokens in ``docs``: ASCII-lowercased words plus one end token per text."""

    def count_tokens(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            tokens, vocabulary = _tokenize(block)
            yield {"item": vocabulary, "n": np.bincount(tokens.values)}

    partial_df = texts.map_blocks(
        docs, count_tokens, "item string, n long", block_bytes=LARGE_BLOCK_BYTES
    )
    counts_df = materialize(
        partial_df.groupBy("item").agg(F.sum("n").alias("n")), "unigrams"
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("n"), count("*")).first()
    return UnigramModel(counts_df, n_tokens or 0, n_distinct)


def score(
    docs: DataFrame,
    model: UnigramModel,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
    broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Compute each text's ``n_tokens``, in-vocabulary count ``n_known`` and ``log10_probability``.

    A token with count c has probability (c + 1) / (N + V + 1), where N is the total token count and
    V is the vocabulary size. An empty or null text contains only the end token. The
    ``broadcast_words`` most frequent words are resolved with a broadcast lookup and the rest with a
    join; this setting does not affect the result.
    """
    short_words_df = model.counts.filter(
        octet_length("item") <= MAX_BROADCAST_WORD_BYTES
    )
    broadcast_counts = broadcast_lookup_table(
        most_frequent(short_words_df, broadcast_words)
    )

    def score_block(block: TextBlock) -> Columns:
        (index, counts), (tokens, vocabulary) = broadcast_counts.value, _tokenize(block)
        counts = counts[index.get_indexer(vocabulary.to_numpy(zero_copy_only=False))]
        is_known = (counts > 0)[tokens.values]
        missed, n_missed = tokens.where(~is_known).tally()
        return {
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(is_known),
            "log_counts": tokens.sums(np.log10(counts + 1)[tokens.values]),
            "missed": make_list_array(
                missed.offsets,
                make_struct_array(item=vocabulary.take(missed.values), n=n_missed),
            ),
        }

    carried_col = texts.carried(keep, ["n_tokens", "n_known", "log10_probability"])
    sum_fields = "n_tokens long, n_known long, log_counts double"
    schema = f"{sum_fields}, missed array<struct<item: string, n: long>>"
    partial_df = texts.map_texts(
        docs.select(carried_col, "text"),
        score_block,
        schema,
        ["carried"],
        block_bytes=LARGE_BLOCK_BYTES,
    )
    lookup_df = model.counts.select(
        "item", lit(1).alias("n_known"), log10(col("n") + 1).alias("log_counts")
    )
    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    log_probability = col("log_counts") - col("n_tokens") * log_denominator
    return add_missed_item_sums(partial_df, lambda _: lookup_df).select(
        "carried.*", "n_tokens", "n_known", log_probability.alias("log10_probability")
    )


def _tokenize(block: TextBlock) -> tuple[RaggedArray, pa.Array]:
    words, vocabulary = texts.factorize_words(
        RaggedArray.from_binary(pc.ascii_lower(block.rows["text"]))
    )
    token_ids = np.insert(words.values, words.ends, len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary.cast(pa.string()), pa.array([END_TOKEN])])
    return RaggedArray.of_lengths(token_ids, words.lengths + 1), vocabulary
