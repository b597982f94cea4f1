"""A parallel CSV reader that supports multiline quoted fields.

Files are read line by line, which keeps them splittable. Lines are then assembled into records
using the same rules for any file size and for both batch and streaming reads:

- A line ends at LF or CRLF. Blank lines between records are skipped.
- The first non-blank line of each file is its header, and fields are mapped by position.
- A record with an unclosed quoted field continues through the line that closes the field.
- A quote inside an unquoted field is a literal character. If a quoted field is not properly
  closed within ``MAX_RECORD_LINES``, only the line that opens it is treated as malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_csv,
    inline,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    rank,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokehouse.functions.fields import matches
from spokehouse.sources.parquet import materialize

# Holds the raw text of records that cannot be parsed.
CORRUPT_RECORD_COLUMN = "unparsed_line"

MAX_RECORD_LINES = 10_000

CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Using Unicode noncharacters as the separator and quote makes the CSV reader return whole lines.
# Unlike the text reader, it can skip each file's header.
_RAW_LINE_OPTIONS = {
    "header": True,
    "sep": chr(0xFDD0) * 4,
    "quote": chr(0xFDD1),
    "escape": chr(0xFDD1),
}
_FILE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def read_records(spark: SparkSession, folder: str, sep: str) -> DataFrame:
    """Read all files under ``folder`` into a single ``record`` column.

    An initial scan checks for unpaired quotes. If there are none, each line is a record and no
    join is needed. Otherwise the lines are assigned ids and materialized, and only multiline
    records are shuffled.
    """
    lines = spark.read.options(**_FILE_READ_OPTIONS, **_RAW_LINE_OPTIONS).csv(
        folder, "line string"
    )
    if lines.filter(_has_unpaired_quote()).isEmpty():
        return lines.toDF("record")
    return assemble_records(
        materialize(add_line_ids(read_file_lines(spark.read, folder)), "lines"), sep
    )


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each ``line`` under ``folder``, with its source ``file`` and input ``split``."""
    text_df = reader.options(**_FILE_READ_OPTIONS).text(folder)
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
    return lines.toDF("file", "split", "line")


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add an ``id`` column that is sequential within each input split.

    The ids are deterministic in a streaming micro-batch, where partitioning is fixed. In other
    contexts, materialize the result to keep them stable.
    """
    return lines.withColumn("id", monotonically_increasing_id())


def assemble_records(lines: DataFrame, sep: str) -> DataFrame:
    """Assemble lines from :func:`add_line_ids` into records. The input must cover whole files."""
    splits = _compute_split_offsets(lines).toArrow()
    # Safe to collect and broadcast: one row per split, which Spark already lists to plan the scan.
    offsets = broadcast(lines.sparkSession.createDataFrame(splits))
    data_lines = (
        lines.join(offsets, ["file", "split"])
        .withColumn("number", col("id") + col("offset"))
        .filter(col("number") > col("header"))
    )
    if not any(splits["has_unpaired_quote"].to_pylist()):
        return data_lines.filter(~_is_blank()).select(col("line").alias("record"))

    multiline_index = materialize(
        _find_multiline_records(data_lines, sep), "broken_records"
    )
    single_line_records = (
        data_lines.filter(~_is_blank())
        .join(multiline_index, "number", "left_anti")
        .select("line")
    )
    sorted_lines = sort_array(collect_list(struct("number", "line")))["line"]
    multiline_records = (
        data_lines.join(multiline_index, "number")
        .groupBy("first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return single_line_records.union(multiline_records.drop("first")).toDF("record")


def split_fields(
    records: DataFrame, column_names: Sequence[str], sep: str
) -> DataFrame:
    """Parse records into string columns.

    Malformed records, such as those with the wrong number of fields, also have their raw text in
    ``CORRUPT_RECORD_COLUMN``.
    """
    record = col("record")
    without_cr = when(record.endswith("\r"), left(record, length(record) - 1))
    schema = ", ".join(
        f"{name} string" for name in [*column_names, CORRUPT_RECORD_COLUMN]
    )
    options = {
        **CSV_DIALECT_OPTIONS,
        "sep": sep,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    has_unclosed_field = _has_unpaired_quote("record") & matches(
        record, _build_multiline_patterns(sep)[0]
    )
    # Wrap from_csv in a generator so each record is parsed once, not once per downstream filter.
    return (
        records.select(without_cr.otherwise(record).alias("record"))
        .select("record", inline(array(from_csv(record, schema, options))))
        .select(
            *column_names,
            coalesce(CORRUPT_RECORD_COLUMN, when(has_unclosed_field, record)).alias(
                CORRUPT_RECORD_COLUMN
            ),
        )
    )


def _is_blank() -> Column:
    return ~col("line").rlike(r"[^\x00-\x20]")


def _has_unpaired_quote(column: str = "line") -> Column:
    return (octet_length(column) - octet_length(replace(column, lit('"')))) % 2 == 1


def _build_multiline_patterns(sep: str) -> tuple[str, str]:
    """Return regexes for the opening and closing lines of a multiline record.

    An opening line leaves its last quoted field unclosed. A closing line closes a quoted field and
    ends the record.
    """
    sep_pattern = rf"\Q{sep}\E"
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?:(?!{sep_pattern})[^"])*+)'
    opening_pattern = f'(?:{field_pattern}{sep_pattern})*+"{_QUOTED_TEXT_PATTERN}'
    return (
        opening_pattern,
        rf'{_QUOTED_TEXT_PATTERN}"(?:{sep_pattern}{field_pattern})*+\r?',
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the per-split ``offset`` that converts line ids to global line numbers."""
    cumulative_line_count = F.sum("n_lines").over(Window.orderBy("file", "split"))
    header_line_number = F.min(col("first_filled") + col("offset")).over(
        Window.partitionBy("file")
    )
    return (
        lines.groupBy("file", "split")
        .agg(
            count("*").alias("n_lines"),
            F.max("id").alias("last"),
            F.min(when(~_is_blank(), col("id"))).alias("first_filled"),
            bool_or(_has_unpaired_quote()).alias("has_unpaired_quote"),
        )
        .withColumn("offset", cumulative_line_count - col("last"))
        .select(
            "file",
            "split",
            "offset",
            header_line_number.alias("header"),
            "has_unpaired_quote",
        )
    )


def _find_multiline_records(data_lines: DataFrame, sep: str) -> DataFrame:
    """Map each line ``number`` in a multiline record to the record's ``first`` line number.

    The first and last lines of such a record have an unpaired quote; the lines between do not.
    The per-file window processes only the positions and two flags of those lines, not their text.
    """
    is_opening, is_closing = (
        matches(col("line"), pattern) for pattern in _build_multiline_patterns(sep)
    )
    file_window = Window.partitionBy("file").orderBy("first")
    is_within_limit = col("last") - col("first") < MAX_RECORD_LINES
    is_candidate_pair = (
        col("opens") & lead("closes").over(file_window) & is_within_limit
    ).eqNullSafe(True)
    # A line that could either close or open a record is treated as closing one, so only every
    # other pair in a chain of overlapping candidates is kept.
    chain_start = F.max(when(col("fits"), 0).otherwise(col("place"))).over(file_window)
    return (
        data_lines.filter(_has_unpaired_quote())
        .select("file", "number", is_opening, is_closing)
        .toDF("file", "first", "opens", "closes")
        .withColumns(
            {"last": lead("first").over(file_window), "place": rank().over(file_window)}
        )
        .withColumn("fits", is_candidate_pair)
        .withColumn("in_chain", col("place") - chain_start)
        .filter(col("in_chain") % 2 == 1)
        .select("first", explode(sequence("first", "last")).alias("number"))
    )
