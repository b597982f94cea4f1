"""Repair raw feed files so that the load does not reject lines with unambiguous errors.

Only invalid fields are changed, and only if the result is valid. Values are never guessed or
truncated: an impossible date, a fractional quantity, an over-long string or an ambiguous amount
like '1,249' is left unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    translate,
    trim,
    try_to_date,
    when,
)

from spokehouse.functions.fields import is_faulty, matches, parse_field
from spokehouse.operators.stacking import union_with_label
from spokehouse.quality.conform import (
    ValidationRule,
    delivered,
    faults,
    is_invalid,
    with_typed_fields,
)
from spokehouse.schemas import (
    DATE,
    INT,
    LINE_METADATA_COLUMNS,
    MONEY,
    RETAIL_TABLES,
    Field,
    RetailTable,
)
from spokehouse.session import map_concurrently
from spokehouse.sources.csv_records import CORRUPT_RECORD_COLUMN
from spokehouse.sources.feed_files import read_feed_files, write_feed_files
from spokehouse.sources.folders import qualify_path
from spokehouse.sources.parquet import materialize, write_table

# Strings that represent a missing value.
NULL_PLACEHOLDERS = ("n/a", "na", "nan", "null", "none", "unknown", "-", "0000-00-00")

# Per-column mappings from lowercase aliases to canonical codes.
CODE_MAPPINGS = {
    "gender": {"female": "F", "woman": "F", "male": "M", "man": "M", "unknown": "U"},
    "deceased_indicator": {"yes": "Y", "true": "Y", "no": "N", "false": "N"},
    "online_order": {
        "web": "true",
        "online": "true",
        "store": "false",
        "offline": "false",
    },
}
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve".split()
)


def repair_files(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    day_first: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Write repaired copies of the feed files in ``source`` to ``target``, ready for loading.

    ``day_first`` controls how a date like 03/01/2019 is parsed. Returns the log, also written to
    ``repair_log``: one row per invalid field, whose ``outcome`` is ``mended`` (repaired),
    ``cleared`` (placeholder set to null) or ``left`` (unchanged). A corrupt record that cannot be
    split into fields is marked ``withheld`` and appears only in the log.
    """
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError("the mended files must not replace the delivered ones")
    feeds = read_feed_files(spark, source, sep)

    def repair_feed(table: RetailTable) -> DataFrame:
        lines, log = repair_lines(feeds[table], table, day_first=day_first)
        write_feed_files(lines, target, table, mode="overwrite", sep=sep)
        return log

    logs = {
        table.feed_name: log
        for table, log in map_concurrently(spark, repair_feed, RETAIL_TABLES).items()
    }
    return write_table(union_with_label(logs, "feed_name"), f"{target}/repair_log")


def repair_lines(
    lines: DataFrame, table: RetailTable, *, day_first: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the repaired raw lines of one feed and a log of their invalid fields."""
    id_columns = [*LINE_METADATA_COLUMNS, *table.id_columns]
    fields = {f.name: f for f in table.raw_fields}
    typed_lines = with_typed_fields(lines, table)
    valid_lines = typed_lines.filter(~is_invalid(table)).select(
        *id_columns, *map(delivered, fields)
    )

    log_entries = [
        _build_log_entry(rule, fields.get(rule.column)) for rule in faults(table)
    ]
    # Shuffle the few invalid lines first to keep the large repair expressions out of the full scan.
    invalid_lines = materialize(
        typed_lines.filter(is_invalid(table))
        .hint("rebalance")
        .withColumns(
            {
                f"new_{name}": _build_repair_candidate(fields[name], day_first)
                for name in fields
            }
        )
        .select(*id_columns, struct(*log_entries).alias("entry")),
        "faulty",
    )
    parsable_lines = invalid_lines.filter(
        isnull(f"entry.{CORRUPT_RECORD_COLUMN}.reason")
    )
    repaired_lines = parsable_lines.select(
        *id_columns, *[f"entry.{name}.repaired_value" for name in fields]
    )
    log = invalid_lines.select("line_id", inline(array("entry.*"))).dropna(
        subset="reason"
    )
    return valid_lines.union(repaired_lines).toDF(*id_columns, *fields), log


def _build_log_entry(rule: ValidationRule, field: Field | None) -> Column:
    """Build the log entry for one column of an invalid line. Only text fields can be repaired."""
    if field is None:
        outcome = lit("withheld" if rule.column == CORRUPT_RECORD_COLUMN else "left")
        repaired = lit(None)
    else:
        raw = rule.raw_value
        candidate = col(f"new_{field.name}")
        parsed = parse_field(candidate, field)
        is_valid = parsed.isNotNull() & ~is_faulty(candidate, parsed, field)
        outcome = (
            when(rule.applies & is_valid, "mended")
            .when(rule.applies & lower(trim(raw)).isin(*NULL_PLACEHOLDERS), "cleared")
            .otherwise("left")
        )
        repaired = when(outcome == "mended", candidate).when(outcome == "left", raw)
    result_columns = repaired.cast("string").alias("repaired_value"), outcome.alias(
        "outcome"
    )
    return rule.as_struct(*result_columns).alias(rule.column)


def _build_repair_candidate(field: Field, day_first: bool) -> Column:
    """Normalize the field's raw value to the feed's format, or return null if no rule applies."""
    text = lower(trim(delivered(field.name)))
    candidates = [_map_values(text, CODE_MAPPINGS.get(field.name, {}))]
    if field.type == DATE:
        candidates.append(_normalize_date(text, day_first))
    elif field.type == MONEY:
        candidates.append(_normalize_amount(text))
    elif field.type == INT:
        candidates.append(
            _map_values(text, {word: str(n) for n, word in enumerate(NUMBER_WORDS)})
        )
        candidates.append(
            _normalize_amount(regexp_replace(text, r" *(pcs?|pieces?|units?)\z", ""))
        )
    if field.name in ("gender", "dob"):
        candidates.append(_fix_swapped_field(field.name))
    return coalesce(*candidates)


def _map_values(text: Column, mapping: dict[str, str]) -> Column:
    cases = [when(text == key, value) for key, value in mapping.items()]
    return coalesce(*cases, lit(None).cast("string"))


def _normalize_date(text: Column, day_first: bool) -> Column:
    formats = [
        "d.M.yyyy",
        "d/M/yyyy" if day_first else "M/d/yyyy",
        "yyyy/M/d",
        "yyyy-M-d",
    ]
    without_time = regexp_replace(text, r"[ t][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z", "")
    return coalesce(*[try_to_date(without_time, fmt) for fmt in formats]).cast("string")


def _normalize_amount(text: Column) -> Column:
    stripped = trim(regexp_replace(text, r"\p{Sc}", ""))
    comma_grouped = r"[+-]?[0-9]{1,3}((,[0-9]{3})+\.[0-9]+|(,[0-9]{3}){2,})"
    # A single comma followed by exactly three digits is ambiguous: decimal or thousands separator.
    decimal_comma = (
        r"[+-]?([0-9]{1,3}(\.[0-9]{3})+,[0-9]+|[0-9]+,([0-9]{1,2}|[0-9]{4,}))"
    )
    scientific_notation = r"[+-]?[0-9]+(\.[0-9]+)?e[+-]?[0-9]{1,2}"
    return (
        when(matches(stripped, comma_grouped), translate(stripped, ",", ""))
        .when(matches(stripped, decimal_comma), translate(stripped, ",.", "."))
        .when(
            matches(stripped, scientific_notation),
            stripped.try_cast(MONEY).cast("string"),
        )
        .otherwise(stripped)
    )


def _fix_swapped_field(field_name: str) -> Column:
    """Return the field's correct value if ``gender`` and ``dob`` were swapped, otherwise null."""
    gender = trim(delivered("gender"))
    dob = trim(delivered("dob"))
    is_swapped = (
        dob.isin("F", "M", "U") & parse_field(gender, Field("dob", DATE)).isNotNull()
    )
    return when(is_swapped, dob if field_name == "gender" else gender)
