"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from spokehouse.periods import AS_OF
from spokehouse.retail.loyalty import rfm_figures
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize, write_table

_RFM_COLS = ["recency_days", "order_count", "total_revenue"]
_SCALED_COLS = [f"scaled_{name}" for name in _RFM_COLS]


def customer_segments(
    shop: Shop, target: str, *, k: int = 5, as_of: date = AS_OF, attempts: int = 3
) -> DataFrame:
    """Assign each buyer a ``segment_no`` from 0 to ``k - 1`` using k-means on scaled RFM features.

    k-means can converge to a poor local optimum, for example around an outlier account, so the
    lowest-cost model of ``attempts`` runs is used. Writes two tables under ``target``: ``members``,
    and ``centres`` with each segment's size and feature means.
    """
    features = _add_scaled_features(materialize(rfm_figures(shop, as_of=as_of), "rfm"))
    if features.isEmpty():
        assignments = features.withColumn("segment_no", lit(0))
    else:
        vectors = features.withColumn("features", array_to_vector(array(*_SCALED_COLS)))
        estimators = [
            KMeans(k=k, seed=seed, tol=1e-2, maxIter=30, predictionCol="segment_no")
            for seed in range(attempts)
        ]
        models = map_concurrently(
            features.sparkSession, lambda estimator: estimator.fit(vectors), estimators
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(vectors).drop("features")

    assignments = write_table(assignments, f"{target}/members")
    means = [avg(name).cast("double").alias(name) for name in _SCALED_COLS + _RFM_COLS]
    centroids = assignments.groupBy("segment_no").agg(
        count("*").alias("n_customers"), *means
    )
    write_table(centroids, f"{target}/centres")
    return assignments.drop(*_SCALED_COLS)


def _add_scaled_features(rfm: DataFrame) -> DataFrame:
    """Add log-transformed RFM features scaled to mean 0 and variance 1, or 0 if constant."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLS
    ]
    stats = rfm.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return rfm.withColumns(
        {
            name: (feature - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
            for name, feature, (mean, stddev) in zip(_SCALED_COLS, log_features, stats)
        }
    )
