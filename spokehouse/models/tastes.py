"""Cluster customers into preference groups based on their purchase history.

The model is a mixture of multinomials, fitted by expectation maximization. The E-step estimates
each customer's group membership from their purchases, and the M-step updates each group's product
shares from those memberships. An iteration costs two joins against the purchases, which are
partitioned once up front, and never requires a self-join.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from spokehouse.operators.skew import repeated_lookup
from spokehouse.sources.parquet import StagingArea

# Sum terms as fixed-point integers so that ties do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


class PreferenceModel(NamedTuple):
    """A fitted mixture model. Array columns have one element per group.

    ``customers`` holds the product count ``n_bought`` and the ``membership`` probabilities.
    ``products`` holds the ``shares`` of each group's purchases and the ``overall`` share.
    """

    customers: DataFrame
    products: DataFrame


def fit_preference_model(
    history: DataFrame, staging: StagingArea, n_groups: int, n_passes: int
) -> PreferenceModel:
    """Fit the model on purchase counts (``times``) per ``customer_id`` and ``product_id``."""

    def sum_by_group(fixed_point_term: Callable[[int], Column]) -> Column:
        return array(
            *(
                F.sum(fixed_point_term(group)) / _FIXED_POINT_SCALE
                for group in range(n_groups)
            )
        )

    def estimate_memberships(purchase_lifts: DataFrame) -> DataFrame:
        logits = sum_by_group(
            lambda group: _to_fixed_point(col("log_lifts")[group] * sqrt("times"))
        )
        odds = transform("evidence", lambda logit: exp(logit - array_max("evidence")))
        total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        membership = zip_with("odds", array_repeat(total, n_groups), try_divide)
        return (
            purchase_lifts.groupBy("customer_id")
            .agg(count("*").alias("n_bought"), logits.alias("evidence"))
            .withColumn("odds", odds)
            .withColumn("membership", membership)
            .select("customer_id", "n_bought", "membership")
        )

    def estimate_product_weights(customers: DataFrame) -> DataFrame:
        # Weight each of a customer's n purchases by 1 / sqrt(n) so fleet accounts do not dominate.
        contributions = transform(
            "membership",
            lambda prob: _to_fixed_point(prob / sqrt("n_bought")).cast("int"),
        )
        weighted_purchases = join_customers(
            customers.select("customer_id", contributions.alias("parts"))
        )
        weights = sum_by_group(lambda group: col("parts")[group])
        return weighted_purchases.groupBy("product_id").agg(weights.alias("weights"))

    # Initialize each product with a one-hot vector for a group chosen by hashing its id.
    initial_group = pmod(xxhash64("product_id"), n_groups)
    initial_log_lifts = array(
        *((initial_group == group).cast("double") for group in range(n_groups))
    )
    purchase_lifts, products = history.withColumn("log_lifts", initial_log_lifts), None
    with (
        repeated_lookup(history.drop("times"), "customer_id") as join_customers,
        repeated_lookup(history, "product_id") as join_products,
    ):
        for _ in range(n_passes - 1):
            products = staging.replace(
                products,
                estimate_product_weights(estimate_memberships(purchase_lifts)),
                "products",
            )
            purchase_lifts = join_products(_compute_log_lifts(products, n_groups))
        customers = staging.store(estimate_memberships(purchase_lifts), "customers")
        products = staging.replace(
            products, estimate_product_weights(customers), "products"
        )
    return PreferenceModel(customers, _compute_product_shares(products, n_groups))


def _to_fixed_point(value: Column) -> Column:
    return floor(value * _FIXED_POINT_SCALE)


def _compute_log_lifts(products: DataFrame, n_groups: int) -> DataFrame:
    # Smooth with the overall share so that a single atypical purchase cannot rule out a group.
    log_lifts = transform("shares", lambda share: log((share / col("overall") + 1) / 2))
    return _compute_product_shares(products, n_groups).select(
        "product_id", log_lifts.alias("log_lifts")
    )


def _compute_product_shares(products: DataFrame, n_groups: int) -> DataFrame:
    weights = [col("weights")[group] for group in range(n_groups)]
    fixed_point_totals = products.agg(
        *(
            F.sum(F.round(weight * _FIXED_POINT_SCALE).cast("long"))
            for weight in weights
        )
    )
    totals = [
        max(total or 0, 1) / _FIXED_POINT_SCALE for total in fixed_point_totals.first()
    ]
    shares = array(*(weight / total for weight, total in zip(weights, totals)))
    overall_share = greatest(sum(weights), lit(1 / _FIXED_POINT_SCALE)) / sum(totals)
    return products.select(
        "product_id", shares.alias("shares"), overall_share.alias("overall")
    )
