"""Segment stores into peer groups by payment provider mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import named
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import TERMINAL_KEYS, get_home_stores
from tillproof.session import checkpoint
from tillproof.sources.tables import read_tables

SHARE_COLUMNS = [f"{feed}_share" for feed in PROVIDERS]

_MAX_ATTEMPTS = 20


def store_payment_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster stores by the share of their payments in each feed, for peer comparison."""
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    share_exprs = {
        f"{feed}_share": f"sum(if(feed = '{feed}', count, 0)) / sum(count)"
        for feed in PROVIDERS
    }
    store_shares = (
        payments(tables)
        .groupBy(*TERMINAL_KEYS)
        .count()
        .join(
            get_home_stores(tables["terminal_master"]).filter("store IS NOT NULL"),
            TERMINAL_KEYS,
        )
        .groupBy("store")
        .agg(*named(**share_exprs))
    )
    return with_segments(checkpoint(store_shares), segments, seed)


def with_segments(store_shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add each store's k-means ``segment``. All segments are used if there are enough distinct provider mixes."""
    num_clusters = (
        store_shares.select(*SHARE_COLUMNS).distinct().limit(segments).count()
    )
    if num_clusters < 2:
        return store_shares.withColumn("segment", F.lit(0))
    features = store_shares.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # An initialisation can leave a cluster empty, especially with few stores, so retry with a new seed.
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=300,
            predictionCol="segment",
        )
        model = kmeans.fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"k-means found no {num_clusters} clusters in {_MAX_ATTEMPTS} attempts"
    )
