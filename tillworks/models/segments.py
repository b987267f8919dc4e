"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from tillworks.analytics.customers import compute_rfm_metrics
from tillworks.datasets import ORDERS
from tillworks.plans.retail import sales
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

_RFM_COLUMNS = ("recency_days", "order_count", "total_sales")


def with_segments(rfm_df: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add ``segment``, numbered from 0 by ascending spend. RFM metrics are log-transformed and standardized."""
    rfm_df = materialize(rfm_df)
    log_features = [log1p(name) for name in _RFM_COLUMNS]
    means, stddevs = rfm_df.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=1e-2).fit(features_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *rfm_df.columns, segment_ids[col("prediction")].alias("segment")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with a purchase to one of five segments, as of the latest orders load."""
    source = open_source(spark, data_dir)
    return with_segments(compute_rfm_metrics(sales(source), source.newest_load(ORDERS)))
