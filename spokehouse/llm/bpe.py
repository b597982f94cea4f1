"""Byte-level BPE encoding and decoding using a precompiled lexicon of frequent words.

Merging is the expensive step of BPE, and a few distinct words make up most of a corpus. Words are
therefore counted across all documents, and the frequent ones are compiled with their token ids into
a minimal finite-state transducer. Spark distributes it as a single file to each executor, whose
workers memory-map it and share its pages. Words missing from the lexicon fall back to the merge
rules, so token ids never depend on the lexicon's contents.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import Field, asdict, dataclass, fields
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.types import BinaryType, StructField, StructType

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.bounded import most_frequent
from spokehouse.llm.byte_pairs import Vocabulary
from spokehouse.llm.texts import (
    DEFAULT_KEEP_COLS,
    LARGE_BLOCK_BYTES,
    TextBlock,
    Columns,
)
from spokehouse.llm.transducer import Transducer
from spokehouse.sources import folders
from spokehouse.sources.parquet import StagingArea

MAX_LEXICON_WORD_BYTES = 64
TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class LexiconHandle:
    """A reference to a compiled lexicon in the running application's ``SparkFiles``."""

    file_name: str


def compile_lexicon(
    docs: DataFrame, tokenizer_path: str | Path, max_words: int = 1 << 17
) -> LexiconHandle:
    """Compile up to ``max_words`` of the most frequent words that occur at least twice in ``docs``.

    ``tokenizer_path`` is a local JSON file in ``tokenizers`` format. Executors do not need it.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(tokenizer_path)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def count_words(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            for chunk in broadcast_vocab.value.parts(block.texts):
                words, counts = (
                    broadcast_vocab.value.split(chunk)[0].value_counts().flatten()
                )
                yield {"word": words, "n": counts}

    word_counts = (
        texts.map_blocks(
            docs, count_words, "word binary, n long", block_bytes=LARGE_BLOCK_BYTES
        )
        .filter(length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 1)
    )
    with StagingArea() as staging:
        frequent_words = most_frequent(staging.store(word_counts, "words"), max_words)
        words = frequent_words.toArrow()["word"].combine_chunks()

    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = folders.qualify_path(
        spark, f"{folders.create_temp_folder(spark, 'lexicon')}/{file_name}"
    )
    folders.write_bytes(
        spark,
        path,
        _serialize_lexicon(vocabulary, _compile_transducer(vocabulary, words)),
    )
    spark.sparkContext.addFile(path)
    return LexiconHandle(file_name)


def encode(
    docs: DataFrame,
    lexicon: LexiconHandle,
    *,
    packed: bool = False,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Tokenize each text into ``n_tokens`` and ``token_ids``, matching the ``tokenizers`` library.

    No special tokens are added, but those appearing literally in a text are mapped to their ids.
    Null or empty text yields no tokens. If ``packed`` is true, the ids are returned as binary
    (little-endian 32-bit integers, the format trainers read) instead of an array.
    """

    def tokenize(block: TextBlock) -> Columns:
        ids = _encode_block(*_load_lexicon(lexicon.file_name), block.texts)
        return {
            "n_tokens": ids.lengths,
            "token_ids": _pack_token_ids(ids) if packed else ids.to_lists(),
        }

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return texts.map_texts(docs, tokenize, schema, keep, block_bytes=LARGE_BLOCK_BYTES)


def decode(
    encoded: DataFrame,
    lexicon: LexiconHandle,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Decode each row's packed or unpacked ``token_ids`` into ``text``.

    Special tokens are included, null and unknown ids are skipped, and null ``token_ids`` yield empty
    text. Invalid UTF-8 bytes, e.g. from truncating tokens mid-character, become U+FFFD.
    """
    input_df = encoded.select(texts.carried(keep, ["text"]), "token_ids")
    packed = input_df.schema["token_ids"].dataType == BinaryType()
    # If the ids are kept, read them from the passthrough struct to avoid duplicating them per batch.
    if keep_ids := "token_ids" in keep:
        input_df = input_df.select("carried")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary, _ = _load_lexicon(lexicon.file_name)
        for batch in batches:
            for offset in range(0, len(batch), texts.BLOCK_ROWS):
                chunk = batch.slice(offset, texts.BLOCK_ROWS)
                raw_ids = (
                    chunk["carried"].field("token_ids")
                    if keep_ids
                    else chunk["token_ids"]
                )
                ids = (_unpack_token_ids if packed else RaggedArray.from_lists)(raw_ids)
                yield {
                    "carried": chunk["carried"],
                    "text": vocabulary.spell(ids).to_binary(),
                }

    schema = StructType([input_df.schema["carried"], StructField("text", BinaryType())])
    decoded = texts.map_batches(input_df, decode_batches, schema)
    return decoded.select("carried.*", texts.valid_text().alias("text"))


def _compile_transducer(vocabulary: Vocabulary, words: pa.Array) -> Transducer:
    ids = vocabulary.merge(RaggedArray.from_binary(words))
    word_entries = {word: row.tolist() for word, row in zip(words.to_pylist(), ids)}
    special_entries = {
        token: [token_id] for token, token_id in vocabulary.special_tokens.items()
    }
    return Transducer.compile(word_entries | special_entries)


def _encode_block(
    vocabulary: Vocabulary, transducer: Transducer, block: RaggedArray
) -> RaggedArray:
    chunks = vocabulary.parts(block)
    return RaggedArray.from_parts(
        _encode_part(vocabulary, transducer, chunk) for chunk in chunks
    )


def _encode_part(
    vocabulary: Vocabulary, transducer: Transducer, chunk: RaggedArray
) -> RaggedArray:
    words, doc_offsets = vocabulary.split(chunk)
    codes, unique_words = arrays.factorize(words)
    unique_words = RaggedArray.from_binary(unique_words)
    in_lexicon, lexicon_ids = transducer.translate(unique_words)
    fallback_ids = vocabulary.merge(unique_words.take(np.flatnonzero(~in_lexicon)))
    return (
        lexicon_ids.interleave(in_lexicon, fallback_ids).take(codes).joined(doc_offsets)
    )


def _pack_token_ids(ids: RaggedArray) -> pa.Array:
    return RaggedArray(ids.values.astype(TOKEN_ID_DTYPE), ids.offsets).to_binary()


def _unpack_token_ids(packed: pa.Array) -> RaggedArray:
    data = RaggedArray.from_binary(packed)
    if (data.offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("packed token_ids must be whole 32-bit numbers")
    return RaggedArray(
        data.values.view(TOKEN_ID_DTYPE), data.offsets // TOKEN_ID_DTYPE.itemsize
    )


def _serialize_lexicon(vocabulary: Vocabulary, transducer: Transducer) -> bytes:
    """Serialize the lexicon as a single-row Arrow IPC file with one list column per array."""
    columns = {}
    for name, value in {**asdict(vocabulary), **asdict(transducer)}.items():
        components = value.items() if isinstance(value, dict) else [("values", value)]
        for component, array in components:
            columns[f"{name}.{component}"] = RaggedArray.of_lengths(
                array, [len(array)]
            ).to_lists()
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@lru_cache(maxsize=2)
def _load_lexicon(file_name: str) -> tuple[Vocabulary, Transducer]:
    """Memory-map the executor's copy of a lexicon. The arrays are zero-copy views of the file."""
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)

    def read_field(field: Field) -> np.ndarray | RaggedArray:
        values = batch[f"{field.name}.values"].values.to_numpy()
        if field.type is RaggedArray:
            return RaggedArray(values, batch[f"{field.name}.offsets"].values.to_numpy())
        return values

    return Vocabulary(*map(read_field, fields(Vocabulary))), Transducer(
        *map(read_field, fields(Transducer))
    )
