"""Helpers for running vectorized operations on a text column in size-bounded blocks."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.arrays import RaggedArray, factorize, extract_substrings, to_arrow
from spokehouse.llm.shipping import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

DEFAULT_KEEP_COLS = ("doc_id",)
KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Small blocks fit in the CPU cache. Large blocks are faster when work is done per distinct value.
BLOCK_BYTES = 1 << 18
LARGE_BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 10

N_CODE_POINTS = 0x110000

# Matches the last whitespace byte before a word. The excluded bytes are the UTF-8 lead bytes of
# non-ASCII whitespace characters.
_WORD_BOUNDARY_PATTERN = re.compile(rb"\s[^\s\xc2\xe1-\xe3]")


class TextBlock(NamedTuple):
    """A block of complete ``texts`` as UTF-8 bytes, with their source ``rows``."""

    texts: RaggedArray
    rows: pa.RecordBatch


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def document_key(*extra_fields: Column) -> Column:
    """Build a composite ``key`` that distinguishes documents even with null or duplicate IDs."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(text_or_empty())
    return struct(
        doc_id.alias("doc_id"), text_hash.alias("text_hash"), *extra_fields
    ).alias("key")


def carried(keep: Sequence[str], replaced: Iterable[str] = ()) -> Column:
    """Pack the passthrough columns into a ``carried`` struct to avoid name collisions."""
    replaced_names = {name.lower() for name in replaced}
    names = [
        name.replace("`", "``") for name in keep if name.lower() not in replaced_names
    ]
    return struct(*(f"`{name}`" for name in names)).alias("carried")


def map_batches(
    rows: DataFrame,
    job: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``job`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in job(batches):
            arrays = [
                to_arrow(columns[field.name]).cast(field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def map_blocks(
    docs: DataFrame,
    job: Callable[[Iterator[TextBlock]], Iterable[Columns]],
    schema: StructType | str,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``job`` to each partition's text blocks, whose rows also include ``extra_cols``."""
    rows = docs.select(valid_text().alias("text"), *extra_cols)
    return map_byte_blocks(rows, job, schema, block_bytes)


def map_byte_blocks(
    rows: DataFrame,
    job: Callable[[Iterator[TextBlock]], Iterable[Columns]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`map_blocks`, but pass all columns. ``text`` may be any bytes, but not null."""
    return map_batches(
        rows, lambda batches: job(_iter_blocks(batches, block_bytes)), schema
    )


def map_texts(
    docs: DataFrame,
    block_fn: Callable[[TextBlock], Columns],
    schema: str,
    keep: Sequence[str],
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns computed per text by ``block_fn``."""
    added_schema = StructType.fromDDL(schema)
    carried_col = carried(keep, added_schema.names)
    output_schema = StructType([*docs.select(carried_col).schema, *added_schema])

    def job(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        return (
            {"carried": block.rows["carried"], **block_fn(block)} for block in blocks
        )

    result_df = map_blocks(
        docs, job, output_schema, carried_col, *extra_cols, block_bytes=block_bytes
    )
    return result_df.select("carried.*", *added_schema.names)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[TextBlock]:
    for batch in batches:
        offsets = RaggedArray.from_binary(batch["text"]).offsets
        start = 0
        while start < len(batch):
            n_rows = np.searchsorted(offsets, offsets[start] + block_bytes) - start
            rows = batch.slice(start, min(n_rows, BLOCK_ROWS))
            yield TextBlock(RaggedArray.from_binary(rows["text"]), rows)
            start += len(rows)


def parts(texts: RaggedArray, part_bytes: int = BLOCK_BYTES) -> Iterator[RaggedArray]:
    """Split a block with a very long text at word boundaries to keep intermediate arrays small.

    Every part contains all rows; those outside its byte range are empty. Words are never split.
    """
    start, end = 0, len(texts.values)
    while end - start > 2 * part_bytes:
        if not (
            boundary := _WORD_BOUNDARY_PATTERN.search(
                texts.values.data, start + part_bytes
            )
        ):
            break
        yield texts.part(start, boundary.start())
        start = boundary.start()
    yield texts.part(start, end)


def find_word_spans(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words, as delimited by ASCII whitespace."""
    data = texts.values
    return texts.runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def factorize_words(texts: RaggedArray) -> tuple[RaggedArray, pa.Array]:
    """Encode each text's words as vocabulary indices and return them with the vocabulary."""
    starts, ends = find_word_spans(texts)
    word_ids, vocabulary = factorize(extract_substrings(texts.values, starts, ends))
    return texts.group(word_ids, starts), vocabulary


def decode_code_points(texts: RaggedArray) -> RaggedArray:
    """Decode UTF-8 texts into Unicode code points."""
    values = np.frombuffer(str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts.to_binary().view(pa.large_string()))
    return RaggedArray.of_lengths(values, lengths.to_numpy())


def code_points_to_string(code_points: np.ndarray) -> str:
    return str(code_points.astype("<u4").data, "utf-32-le")


def all_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables. Surrogates become '?'."""
    code_points = np.arange(N_CODE_POINTS, dtype=np.uint32)
    code_points[0xD800:0xE000] = ord("?")
    data = np.frombuffer(code_points_to_string(code_points).encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return RaggedArray(data, offsets).to_binary().view(pa.large_string())


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


@cache
def lower_case_table(digits: bool) -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and all other code points to 0.

    Digits are preserved if ``digits`` is true.
    """
    characters = all_characters()
    mask = to_numpy_mask(
        pc.utf8_is_alnum(characters) if digits else pc.utf8_is_alpha(characters)
    )
    return (
        decode_code_points(RaggedArray.from_binary(pc.utf8_lower(characters))).values
        * mask
    )


def normalize_spaces(words: RaggedArray) -> RaggedArray:
    """Rewrite 0-delimited code points to have one space before, between and after the words."""
    padded = np.insert(words.values, np.repeat(words.offsets, 2)[1:-1], 0)
    spaced = RaggedArray.of_lengths(np.maximum(padded, ord(" ")), words.lengths + 2)
    keep_mask = padded != 0
    keep_mask[1:] |= padded[:-1] != 0
    keep_mask[spaced.starts] = True
    return spaced.where(keep_mask)
