"""Recommend products that a customer has not bought yet and is likely to buy.

A customer's full purchase history determines their preference group and membership probability (see
:mod:`spokehouse.models.tastes`). A product is scored by its share of that group's purchases,
weighted by that probability, or else by its down-weighted share of all purchases. The top-k results
are exact and do not require scoring the full catalogue for any customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
)

from spokehouse.models.tastes import PreferenceModel, fit_preference_model
from spokehouse.operators.ranking import list_heads, top_k_per_group
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.operators.stacking import union_by_name, union_with_label
from spokehouse.retail import sales
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import StagingArea, MaterializeFn, write_table

POPULARITY_WEIGHT = 0.2

# Number of products broadcast per group in addition to the top k. Does not affect results.
HEAD_MARGIN = 200

_CUSTOMER_PRODUCT_COLS = ["customer_id", "product_id"]
_MEMBERSHIP_COLS = ["customer_id", "group", "certainty"]

# Sentinel group containing all customers. Its products are ranked by number of buyers.
_GLOBAL_GROUP = -1


def product_recommendations(
    shop: Shop,
    target: str,
    *,
    cutoff: date = date(2018, 6, 30),
    k: int = 10,
    n_groups: int = 16,
    n_passes: int = 4,
) -> DataFrame:
    """Recommend ``k`` unpurchased products per customer from approved purchases up to ``cutoff``.

    Writes two tables under ``target``: ``recommendations`` and ``hits``. The latter counts the
    recommended products bought after the cutoff, for both the model and a popularity baseline.
    """
    with StagingArea() as staging:
        purchases = staging.store(_build_purchase_history(shop, cutoff), "purchases")
        history = purchases.filter("times > 0")
        holdout = purchases.filter("times = 0")
        model = fit_preference_model(history, staging, n_groups, n_passes)
        product_scores = union_by_name(
            [
                _score_by_group(model),
                staging.store(_score_by_popularity(history), "bestsellers"),
            ]
        )
        candidates = _generate_candidates(
            _assign_customer_groups(model), product_scores, history, k, staging.store
        )
        recommendations = write_table(
            _select_top_candidates(candidates, k), f"{target}/recommendations"
        )

        baseline = _score_candidates(candidates.filter(col("group") == _GLOBAL_GROUP))
        hits = {
            method: recs.join(holdout, _CUSTOMER_PRODUCT_COLS, "left_semi").agg(
                count("*").alias("n_hits")
            )
            for method, recs in {"model": recommendations, "baseline": baseline}.items()
        }
        write_table(union_with_label(hits, "method"), f"{target}/hits")
    return recommendations


def _build_purchase_history(shop: Shop, cutoff: date) -> DataFrame:
    """Return all customer-product pairs, with ``times`` counting purchases up to the cutoff."""
    orders = sales.filter_attributed_orders(shop.orders).select(
        "order_id", "customer_id", "order_date"
    )
    return (
        sales.join_orders(shop.lines.dropna(subset="product_id"), orders)
        .groupBy(*_CUSTOMER_PRODUCT_COLS)
        .agg(count_if(col("order_date") <= cutoff).alias("times"))
    )


def _score_by_popularity(history: DataFrame) -> DataFrame:
    """Score products by number of buyers, treating all customers as one group."""
    score = POPULARITY_WEIGHT * count("*") / max(history.count(), 1)
    return history.groupBy("product_id").agg(
        lit(_GLOBAL_GROUP).alias("group"), score.alias("score")
    )


def _score_by_group(model: PreferenceModel) -> DataFrame:
    """Score products by their share of each group's purchases plus a popularity term."""
    group_shares = model.products.select(
        "*", posexplode("shares").alias("group", "share")
    )
    score = col("share") + POPULARITY_WEIGHT * col("overall")
    return group_shares.select("group", "product_id", score.alias("score"))


def _assign_customer_groups(model: PreferenceModel) -> DataFrame:
    """Return two rows per customer: their most likely group and the global group."""
    max_probability = array_max("membership")
    group = (array_position("membership", max_probability) - 1).cast("int")
    assignments = stack(lit(2), group, max_probability, lit(_GLOBAL_GROUP), lit(1.0))
    return model.customers.select(
        "customer_id", "n_bought", assignments.alias("group", "certainty")
    )


def _generate_candidates(
    customer_groups: DataFrame,
    product_scores: DataFrame,
    history: DataFrame,
    k: int,
    store: MaterializeFn,
) -> DataFrame:
    """Collect the top ``k`` unpurchased products per customer and group into ``offers``.

    Each group's top products are broadcast. Only customers who have bought nearly all of them fall
    back to a join against the group's full ranking.
    """
    top_n = k + HEAD_MARGIN
    top_products = store(
        top_k_per_group(product_scores, ["group"], _ranking_order(), top_n), "heads"
    )
    top_by_group = top_products.groupBy("group").agg(_sort_by_rank().alias("head"))
    purchased_top_products = (
        history.join(broadcast(top_products), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("bought"))
    )
    purchased = coalesce("bought", array())
    candidate_pool = F.slice("head", 1, size(purchased) + k)
    unpurchased = F.filter(
        candidate_pool, lambda entry: ~array_contains(purchased, entry["product_id"])
    )
    needs_fallback = (size("offers") < k) & (size("head") == top_n)
    candidates = store(
        customer_groups.join(purchased_top_products, "customer_id", "left")
        .join(broadcast(top_by_group), "group")
        .withColumn("offers", F.slice(unpurchased, 1, k))
        .select(
            *_MEMBERSHIP_COLS, "n_bought", "offers", needs_fallback.alias("is_short")
        ),
        "shortlists",
    )
    fallback_customers = candidates.filter("is_short").select(
        *_MEMBERSHIP_COLS, "n_bought"
    )
    if fallback_customers.isEmpty():
        return candidates
    fallback_candidates = store(
        _generate_fallback_candidates(
            with_measured_size(fallback_customers), product_scores, history, k
        ),
        "deep_shortlists",
    )
    return union_by_name([candidates.filter(~col("is_short")), fallback_candidates])


def _generate_fallback_candidates(
    customer_groups: DataFrame, product_scores: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Build ``offers`` by reading each ranking deep enough to cover ``k`` unpurchased products."""
    relevant_scores = product_scores.join(
        broadcast(customer_groups.select("group").distinct()), "group", "left_semi"
    )
    depth = col("n_bought") + k
    candidates = list_heads(
        customer_groups,
        relevant_scores,
        "group",
        _ranking_order(),
        depth,
        spread_by="customer_id",
    )
    customers = customer_groups.select("customer_id")
    purchased = lookup(
        history, customers, "customer_id", "left_semi", spread_by="product_id"
    )
    top_candidates = top_k_per_group(
        candidates.join(purchased, _CUSTOMER_PRODUCT_COLS, "left_anti"),
        _MEMBERSHIP_COLS,
        _ranking_order(),
        k,
    )
    return top_candidates.groupBy(*_MEMBERSHIP_COLS).agg(
        _sort_by_rank().alias("offers")
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    exploded = candidates.select("customer_id", "certainty", inline("offers"))
    return exploded.select(
        *_CUSTOMER_PRODUCT_COLS, (col("certainty") * col("score")).alias("score")
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    # Each customer has two candidate lists; shuffling them once serves both the groupBy and window.
    scored = _score_candidates(candidates.repartition("customer_id"))
    max_scores = scored.groupBy(*_CUSTOMER_PRODUCT_COLS).agg(
        F.max("score").alias("score")
    )
    top_candidates = top_k_per_group(
        max_scores, ["customer_id"], _ranking_order(), k, "rec_rank"
    )
    return top_candidates.select("customer_id", "rec_rank", "product_id", "score")


def _sort_by_rank() -> Column:
    ranked = sort_array(collect_list(struct("rank", "product_id", "score")))
    return transform(ranked, lambda entry: entry.dropFields("rank"))


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("product_id")]
