"""Compare rows against group-level or table-level aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from spokehouse.functions.numbers import rounded_percent
from spokehouse.operators.skew import lookup, with_measured_size


def filter_above_group_average(
    df: DataFrame, group_col: str, value_col: str, key: str
) -> DataFrame:
    """Return rows whose value is strictly above their group's mean. The group must not be null.

    ``key`` identifies a row. Cross-multiplying by the group count avoids rounding the mean.
    """
    totals = df.groupBy(group_col).agg(
        F.sum(value_col).alias("_sum"), count(value_col).alias("_n")
    )
    return (
        lookup(df, with_measured_size(totals), group_col, spread_by=key)
        .filter(col(value_col) * col("_n") > col("_sum"))
        .drop("_sum", "_n")
    )


def add_share_of_total(
    df: DataFrame, value_col: str, output_col: str, places: int
) -> DataFrame:
    """Add each row's percentage of the sum of ``value_col`` over all rows."""
    return _with_share(_with_total(df, value_col), value_col, output_col, places)


def top_k_with_share(
    df: DataFrame, value_col: str, output_col: str, places: int, k: int, ties: Column
) -> DataFrame:
    """Return the top ``k`` rows of :func:`add_share_of_total` in descending order of value.

    Each task keeps only its local top ``k``, and the share is computed only for the final rows.
    """
    order = [desc_nulls_last(value_col), ties]
    top_rows = _with_total(df, value_col).orderBy(*order).limit(k)
    return _with_share(top_rows, value_col, output_col, places)


def _with_total(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("_total", df.agg(F.sum(value_col)).scalar())


def _with_share(
    df: DataFrame, value_col: str, output_col: str, places: int
) -> DataFrame:
    share = rounded_percent(col(value_col), col("_total"), places)
    return df.withColumn(output_col, share).drop("_total")
