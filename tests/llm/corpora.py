"""Small test corpora and helpers for building them. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "ka": "ka lo mi nu ta ko la ri ma su".split(),
    "zé": "zé bré chon dû fè gau jeu vï".split(),
    "ru": "да не то ры ба ко ше ли".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "carried key row item n Score kept spans digest node class_id copy token_ids label "
    "shard cell weight lang_pred file folder license a.b"
).split()


def generate_text(
    seed: int, n_words: int = 80, lang: str = "ka", line_words: int = 20
) -> str:
    """Generate lines of random words. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + line_words]) for i in range(0, n_words, line_words))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with placeholders that do not occur in generated text."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}x{sum(positions)}"
    return " ".join(words)


# Null, empty, blank, very long and unusual texts, plus duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n\x0b\x0c"),
    (4, "x"),
    (5, generate_text(5, 60_000)),
    (6, "a" * 70_000),
    (
        7,
        "Ünï\x00code 😀 漢字かな İSTANBUL\xa0nbsp \x1c<|endoftext|> it's 12,5%\r\n" * 9,
    ),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (9, generate_text(9)),
    (9, generate_text(10)),
    (None, generate_text(11)),
    (None, generate_text(12)),
    (None, None),
    (-(2**63), "1234 5678 !!"),
    (2**63 - 1, generate_text(13)),
]


def _make_arrow_table(rows: Iterable[tuple], **types: str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and any extra string columns."""
    table = _make_arrow_table(
        rows, doc_id="int64", **dict.fromkeys(["text", *extra_columns], "string")
    )
    return spark.createDataFrame(table).repartition(3)


def write_corpus(
    output_dir: Path, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    """Write the query input tables as Parquet. Each document is a ``(doc_id, text, lang)`` tuple."""
    doc_rows = [(*doc, None, doc[1] and len(doc[1]) or None) for doc in docs]
    string_fields = dict.fromkeys(["text", "lang", "source"], "string")
    tables = {
        "documents": _make_arrow_table(
            doc_rows, doc_id="int64", **string_fields, n_chars="int64"
        ),
        "labels": _make_arrow_table(
            labels, doc_id="int64", quality="int32", toxic="int32"
        ),
        "benchmark": _make_arrow_table(items, item_id="int64", text="string"),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples, sorted by ``repr`` so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
