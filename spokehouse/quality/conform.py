"""Parse raw feed records into typed rows and quarantine those that fail validation."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from spokehouse.functions.fields import ERROR_CODES, is_faulty, parse_field
from spokehouse.schemas import LINE_METADATA_COLUMNS, RETAIL_TABLES, Field, RetailTable
from spokehouse.session import map_concurrently, run_concurrently
from spokehouse.sources.csv_records import CORRUPT_RECORD_COLUMN
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import MaterializeFn, materialize, write_table


class ValidationRule(NamedTuple):
    """A failure condition for a record, with the reason and raw value to report."""

    column: str
    reason: str
    applies: Column
    raw_value: Column | None = None

    def as_struct(self, *extra_cols: Column) -> Column:
        """Return a struct of ``column_name``, ``reason``, ``raw_value`` and any ``extra_cols``.

        ``reason`` is null unless the rule is violated.
        """
        return struct(
            lit(self.column).alias("column_name"),
            when(self.applies, self.reason).alias("reason"),
            lit(self.raw_value).cast("string").alias("raw_value"),
            *extra_cols,
        )


def with_typed_fields(feed: DataFrame, table: RetailTable) -> DataFrame:
    """Replace each raw field with its parsed value, keeping the original for :func:`delivered`."""
    if CORRUPT_RECORD_COLUMN not in feed.columns:
        feed = feed.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast("string"))
    return feed.withColumns(_build_typed_columns(table))


def delivered(name: str) -> Column:
    """Return a field's raw string column in the output of :func:`with_typed_fields`."""
    return col(f"raw_{name}")


@cache
def faults(table: RetailTable) -> tuple[ValidationRule, ...]:
    """Return the table's validation rules, evaluated on the output of :func:`with_typed_fields`."""

    def build_field_rule(field: Field) -> ValidationRule:
        raw_value = delivered(field.name)
        is_violated = is_faulty(raw_value, col(field.name), field)
        return ValidationRule(
            field.name, ERROR_CODES[field.type], is_violated, raw_value
        )

    return (
        ValidationRule(
            CORRUPT_RECORD_COLUMN,
            "malformed",
            isnotnull(CORRUPT_RECORD_COLUMN),
            col(CORRUPT_RECORD_COLUMN),
        ),
        ValidationRule(table.key, "null_key", isnull(table.key)),
        *map(build_field_rule, table.raw_fields),
    )


def is_invalid(table: RetailTable) -> Column:
    """Return a non-null boolean column that is true if any rule in :func:`faults` is violated."""
    return reduce(or_, [rule.applies for rule in faults(table)]).eqNullSafe(True)


@dataclass(frozen=True)
class CheckedLines:
    """Typed, validated feed records. Invalid records also carry a reason and their raw values."""

    table: RetailTable
    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(isnull("reason")).select(
            *LINE_METADATA_COLUMNS, *self.table.columns
        )

    @property
    def rejected(self) -> DataFrame:
        """The invalid records with their raw values and rejection ``reason``."""
        invalid = self.rows.filter(isnotnull("reason"))
        return invalid.select(
            *LINE_METADATA_COLUMNS, *self.table.id_columns, "raw.*", "reason"
        )

    def quarantine(self, other_rejects: DataFrame) -> DataFrame:
        """Union the invalid records with valid ones that were rejected for another reason."""
        string_casts = {
            field.name: col(field.name).cast("string")
            for field in self.table.raw_fields
        }
        other_rejects = other_rejects.select(
            *LINE_METADATA_COLUMNS, *self.table.columns, "reason"
        ).withColumns(string_casts)
        return self.rejected.unionByName(other_rejects, allowMissingColumns=True)

    def refusing(self, condition: Column, reason: str) -> "CheckedLines":
        """Return a copy in which the records matching ``condition`` are marked invalid."""
        string_cols = [
            col(f.name).cast("string").alias(f.name) for f in self.table.raw_fields
        ]
        raw = struct(
            *string_cols, lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN)
        )
        rejection_cols = {
            name: when(condition, value).otherwise(col(name))
            for name, value in {"reason": reason, "raw": raw}.items()
        }
        return CheckedLines(self.table, self.rows.withColumns(rejection_cols))

    def materialized(
        self, materialize_fn: MaterializeFn = materialize
    ) -> "CheckedLines":
        """Return a materialized copy, so the records are not reparsed on every use."""
        return CheckedLines(self.table, materialize_fn(self.rows, self.table.feed_name))


def validate_lines(feed: DataFrame, table: RetailTable) -> CheckedLines:
    """Validate a batch or streaming feed without truncating or repairing values. No shuffle occurs.

    A record is valid if its primary key is not null and each field is blank or conforms to its
    declared type and length.
    """
    validated = with_typed_fields(feed, table).withColumn(
        "reason", format_error_reasons(faults(table))
    )
    raw_values = struct(
        *[delivered(f.name).alias(f.name) for f in table.raw_fields],
        CORRUPT_RECORD_COLUMN,
    )
    raw = when(isnotnull("reason"), raw_values).alias("raw")
    return CheckedLines(
        table, validated.select(*LINE_METADATA_COLUMNS, *table.columns, "reason", raw)
    )


def create_empty_feed(spark: SparkSession, table: RetailTable) -> CheckedLines:
    """Return an empty validated feed, used to derive schemas for tables of validated records."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in table.feed_schema
    ]
    return validate_lines(spark.range(0).select(null_cols), table)


def write_validated_lines(
    feed: DataFrame, table: RetailTable, target: str
) -> DataFrame:
    """Write valid records to ``typed`` and the rest to ``quarantine``; return the valid records."""
    validated = validate_lines(feed, table)
    valid_df, _ = run_concurrently(
        feed.sparkSession,
        lambda: write_table(validated.valid, f"{target}/typed"),
        lambda: write_table(validated.rejected, f"{target}/quarantine"),
    )
    return valid_df


def validate_all_feeds(
    spark: SparkSession, feeds: Shop, materialize_fn: MaterializeFn
) -> dict[RetailTable, CheckedLines]:
    """Validate the four feeds concurrently and materialize the results."""

    def validate_feed(table: RetailTable) -> CheckedLines:
        return validate_lines(feeds[table], table).materialized(materialize_fn)

    return map_concurrently(spark, validate_feed, RETAIL_TABLES)


def format_error_reasons(rules: Iterable[ValidationRule]) -> Column:
    """Text such as 'gender: too_long; dob: bad_date', or null if no fault applies."""
    messages = [when(rule.applies, f"{rule.column}: {rule.reason}") for rule in rules]
    return nullif(concat_ws("; ", *messages), lit(""))


@cache
def _build_typed_columns(table: RetailTable) -> dict[str, Column]:
    raw_cols = {f"raw_{field.name}": col(field.name) for field in table.raw_fields}
    return raw_cols | {
        field.name: parse_field(col(field.name), field) for field in table.raw_fields
    }
