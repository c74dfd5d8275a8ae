"""K-means clustering on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

_SEEDS = range(10)


def with_clusters(df: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add a 1-based ``cluster`` and its ``cluster_size`` to each row of a materialized DataFrame.

    Produces k clusters unless there are fewer than k distinct rows. If a fit yields an empty
    cluster, it is retried with the next seed.
    """
    if df.isEmpty():
        return df.withColumns({"cluster": lit(1), "cluster_size": lit(0).cast("long")})
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="unscaled"
    ).transform(df)
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors).transform(vectors)
    for seed in _SEEDS:
        # Each initialization step finds at least one new candidate centroid, even with few rows.
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=0.01).fit(
            scaled_df
        )
        cluster_sizes = model.summary.clusterSizes[: len(model.clusterCenters())]
        if all(cluster_sizes):
            break
    prediction = col("prediction")
    return model.transform(scaled_df).select(
        *df.columns,
        (prediction + 1).alias("cluster"),
        lit(list(cluster_sizes)).cast("array<long>")[prediction].alias("cluster_size"),
    )
