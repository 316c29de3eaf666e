"""Segment users by activity level with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.sql import double, exprs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stages import StageStore

FEATURE_COLUMNS = ("calls", "transfers", "contracts", "active_days")

# k-means only finds a local optimum, so keep the best of several initializations.
KMEANS_RESTARTS = 4


def fit_segments(activity: DataFrame, store: StageStore, num_segments: int = 5) -> None:
    """Fit k-means on standardized log counts and store the `scaling` and `centres`, from least to most active.

    Most users share a few combinations of counts, so feature vectors are deduplicated and weighted by user count.
    """
    scaling = store.write(
        "scaling",
        activity.selectExpr(
            *(
                f"avg(log1p({feature})) AS {feature}_mean"
                for feature in FEATURE_COLUMNS
            ),
            *(
                f"IF(min({feature}) < max({feature}), stddev_pop(log1p({feature})), 0D) AS {feature}_spread"
                for feature in FEATURE_COLUMNS
            ),
        ),
    )
    weighted_features = activity.groupBy(*FEATURE_COLUMNS).agg(
        *exprs("count(*) AS users", f"{_scaled_features_expr(scaling)} AS point")
    )
    training_data = materialize(
        weighted_features.select(array_to_vector("point").alias("features"), "users")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        return KMeans(
            k=num_segments, weightCol="users", seed=seed, tol=0.01, solver="row"
        ).fit(training_data)

    centres = []
    if not training_data.isEmpty():
        models = map_concurrently(
            activity.sparkSession, fit_kmeans, range(KMEANS_RESTARTS)
        )
        centres = sorted(
            min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
            key=sum,
        )
    centre_literals = ", ".join(
        f"array({', '.join(map(double, centre))})" for centre in centres
    )
    centres_query = f"SELECT posexplode(CAST(array({centre_literals}) AS ARRAY<ARRAY<DOUBLE>>)) AS (segment, centre)"
    store.write("centres", activity.sparkSession.sql(centres_query))


def assign_segments(activity: DataFrame, store: StageStore) -> DataFrame:
    """Assign each user to the segment with the nearest stored cluster centre."""
    centres = (
        store.read("centres")
        .selectExpr("collect_list(struct(segment, centre))")
        .scalar()
    )
    squared_distance_expr = " + ".join(
        f"pow(point[{i}] - known.centre[{i}], 2)" for i in range(len(FEATURE_COLUMNS))
    )
    return (
        activity.selectExpr(
            "*", f"{_scaled_features_expr(store.read('scaling'))} AS point"
        )
        .withColumn("centres", centres)
        .selectExpr(
            *activity.columns,
            f"array_min(transform(centres, known -> struct({squared_distance_expr}, known.segment AS segment))).segment AS segment",
        )
    )


def _scaled_features_expr(scaling: DataFrame) -> str:
    stats = scaling.first()

    def standardize(feature: str) -> str:
        mean = stats[f"{feature}_mean"]
        stddev = stats[f"{feature}_spread"]
        return (
            f"(log1p({feature}) - {double(mean)}) / {double(stddev)}"
            if stddev
            else "0D"
        )

    return f"array({', '.join(map(standardize, FEATURE_COLUMNS))})"
