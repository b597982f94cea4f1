"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
)

from spokehouse.functions.fields import trim_to_null
from spokehouse.operators.components import connected_components
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize

# Two accounts are linked if they match on every column of any one rule.
MATCH_RULES = (
    ("first_name", "last_name", "dob"),
    ("first_name", "last_name", "address", "postcode"),
)


def duplicate_customer_groups(shop: Shop) -> DataFrame:
    """Label each account with the lowest id (``person_id``) and the size of its duplicate group.

    A group is a connected component of linked accounts, so matches are transitive. Strings are
    trimmed and compared case-insensitively, and blank values never match.
    """
    roots = connected_components(
        _build_match_edges(shop.customers), "customer_id", "first_id"
    )
    accounts = shop.customers.join(
        roots, col("customer_id") == col("node"), "left"
    ).select("customer_id", coalesce("root", "customer_id").alias("person_id"))
    duplicates = roots.select(col("root").alias("person_id"))
    group_sizes = duplicates.groupBy("person_id").agg(
        (count("*") + 1).alias("n_accounts")
    )
    with_sizes = lookup(
        accounts,
        group_sizes,
        "person_id",
        "left",
        spread_by="customer_id",
        keys_from=duplicates,
    )
    return with_sizes.fillna({"n_accounts": 1})


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same match key, avoiding all-pairs edges."""
    match_key = explode(array(*map(_build_match_key, MATCH_RULES))).alias("match_key")
    customer_keys = materialize(
        customers.select("customer_id", match_key).dropna(), "keys"
    )
    duplicate_keys = (
        customer_keys.groupBy("match_key")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("n_accounts"))
        .filter(col("n_accounts") > 1)
    )
    return lookup(
        customer_keys,
        with_measured_size(duplicate_keys),
        "match_key",
        spread_by="customer_id",
    )


def _build_match_key(rule: tuple[str, ...]) -> Column:
    """Concatenate the rule's normalized, length-prefixed values; return null if any is blank."""
    values = [lower(trim_to_null(col(name).cast("string"))) for name in rule]
    return concat(*[concat(length(value), lit(":"), value) for value in values])
