"""Behavioural user segmentation based on lifetime activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.session import cached, materialize

PROFILE_FEATURES = {
    "event_count": "count(*)",
    "days_active": "count(DISTINCT event_date)",
    "search_count": "count_if(event_type = 'search')",
    "add_to_cart_count": "count_if(event_type = 'add_to_cart')",
    "purchase_count": "count_if(event_type = 'purchase')",
}

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def user_segments(events: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from least to most active.

    The counts are long-tailed, so they are log-transformed and standardised before k-means.
    """
    profiles = materialize(
        events.groupBy("user_id").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in PROFILE_FEATURES.items())
        )
    )
    feature_exprs = _standardised_feature_exprs(profiles)
    if not feature_exprs:
        return profiles.selectExpr("*", "0 AS segment")

    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(feature_exprs)})")
    ).alias("features")
    with cached(profiles.select(feature_vector)) as features:
        model = KMeans(k=segments, seed=seed, tol=1e-2).fit(features)
    distance_exprs = [
        " + ".join(
            f"pow({expr} - {coord}D, 2)"
            for expr, coord in zip(feature_exprs, centroid.tolist())
        )
        for centroid in sorted(model.clusterCenters(), key=sum)
    ]
    segment_structs = ", ".join(
        f"named_struct('distance', {distance}, 'segment', {segment_id})"
        for segment_id, distance in enumerate(distance_exprs)
    )
    return profiles.selectExpr(
        "*", f"array_min(array({segment_structs})).segment AS segment"
    )


def _standardised_feature_exprs(profiles: DataFrame) -> list[str]:
    """Return a z-score expression for each log-transformed feature, skipping constant features."""
    stats = profiles.selectExpr(
        *(
            f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in PROFILE_FEATURES
        )
    ).first()
    return [
        f"(log1p({name}) - {mean}D) / {stddev}D"
        for name, (mean, stddev) in zip(PROFILE_FEATURES, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
