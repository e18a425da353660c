"""K-means segmentation of accounts by payment delay and its variability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.learning.linear import feature_vector
from cashtide.operators.cleaning import ACCOUNT_KEY
from cashtide.operators.prediction import compute_delay_statistics
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

FEATURES = {"median_dso": "median", "iqr_dso": "iqr", "tail_days": "p100 - median"}

_SEED = 7


def segment_accounts(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, num_segments: int = 5
) -> DataFrame:
    """Return each account's features and k-means ``segment``, numbered from fastest to slowest payers."""
    stats_df = compute_delay_statistics(
        ledger, settings, statistics=("median", "iqr", "p100")
    )
    accounts_df = materialize(
        stats_df.select(*ACCOUNT_KEY, *aliased_columns(**FEATURES))
    )
    scaled_features = _standardise_features(accounts_df)
    if not scaled_features:
        return derive(accounts_df, segment="1")
    features_df = accounts_df.select(feature_vector(scaled_features))
    centroids = (
        KMeans(k=num_segments, seed=_SEED, maxIter=60, tol=5e-3)
        .fit(features_df)
        .clusterCenters()
    )

    clustered_df = derive(
        accounts_df, cluster=_nearest_cluster(scaled_features, centroids)
    )
    mean_delays = (
        clustered_df.groupBy("cluster")
        .agg(*aliased_columns(delay="avg(median_dso)"))
        .collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(mean_delays, key=lambda row: (row.delay, row.cluster))
    ]
    return derive(
        clustered_df, segment=f"int(array_position({array_of(cluster_order)}, cluster))"
    ).drop("cluster")


def _standardise_features(accounts_df: DataFrame) -> list[str]:
    """Return SQL expressions that scale each non-constant feature to mean 0 and standard deviation 1."""
    moments = accounts_df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    return [
        f"({name} - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev and stddev > 1e-9
    ]


def _nearest_cluster(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - {literal(float(coord))}, 2)"
            for feature, coord in zip(features, centroid)
        )

    candidates = (
        f"named_struct('distance', {squared_distance(centroid)}, 'cluster', {i})"
        for i, centroid in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates)})).cluster"


def customer_payment_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster accounts into five segments by the median, IQR and tail length of their payment delays."""
    return segment_accounts(read_ledger(spark, data_dir), settings)
