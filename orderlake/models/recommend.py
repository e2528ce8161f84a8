"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by purchase history. A product's score for a customer is its purchase
rate in their cluster, smoothed towards the global purchase rate. All customers in a cluster share
one ranking, so a customer's best unpurchased products fall within the first ``top`` + (products
owned) ranks. This gives exact top-N results without scoring every customer-product pair.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.cleaning import read_date
from orderlake.operators.layout import (
    repartition_deterministically,
    estimate_partition_count,
)
from orderlake.operators.ordered import row_number, with_window_measures
from orderlake.operators.skew import salted_join
from orderlake.scratch import materialize

_PRIOR_CUSTOMERS = 10
_GLOBAL_CLUSTER_ID = -1
_RANKS_PER_ROW = 1024


def get_first_purchases(order_docs: DataFrame) -> DataFrame:
    """Return the first purchase date (``first_bought``) for each customer and product."""
    items = order_docs.select(
        "customer_id",
        read_date("order_date").alias("day"),
        F.explode("items.product_id").alias("product_id"),
    )
    first_bought = F.min("day").alias("first_bought")
    return items.dropna().groupBy("customer_id", "product_id").agg(first_bought)


def cluster_customers(
    purchases: DataFrame,
    num_clusters: int = 96,
    seed: int = 7,
    num_features: int = 4096,
) -> DataFrame:
    """Return each customer's cluster ID (``taste``) and purchased product count (``owned``).

    For clustering only, products are hashed into ``num_features`` buckets, which bounds the size
    of the feature vectors and centroids. Increase it for larger catalogues. Rankings use product
    IDs, so hash collisions never merge products there.
    """
    buckets = F.collect_set(
        F.pmod(F.hash("product_id"), F.lit(16 * num_features))
    ).alias("slots")
    profiles = purchases.groupBy("customer_id").agg(
        buckets, F.count("*").alias("owned")
    )
    profiles = materialize(repartition_deterministically(profiles, "customer_id"))
    if profiles.isEmpty():
        return profiles.select("customer_id", F.lit(0).alias("taste"), "owned")
    stages = [
        HashingTF(
            inputCol="slots",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        KMeans(
            k=num_clusters,
            seed=seed,
            distanceMeasure="cosine",
            initMode="random",
            maxIter=10,
        ),
    ]
    clustered = Pipeline(stages=stages).fit(profiles).transform(profiles)
    return materialize(
        clustered.select("customer_id", F.col("prediction").alias("taste"), "owned")
    )


def recommend(purchases: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """Return each customer's ``top`` unpurchased products, given :func:`cluster_customers` output."""
    candidate_ranks = _build_candidate_ranks(customers, top)
    rankings = _rank_products(purchases, customers)
    # Force a sort-merge join: Spark underestimates exploded rows and would broadcast the ranks.
    matched = salted_join(candidate_ranks, rankings.hint("merge"), ["list", "place"])
    # Deduplicate across the cluster and global rankings. A null weight marks a purchased product.
    candidates = (
        matched.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("weight").alias("weight"),
            F.max("taste").alias("taste"),
            F.every(F.col("weight").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    ranked = candidates.withColumn("list_rank", F.row_number().over(rank_window))
    # Safe to broadcast: there is only one row per cluster.
    cluster_sizes = F.broadcast(
        customers.groupBy("taste").agg(F.count("*").alias("peers"))
    )
    top_products = ranked.filter(F.col("list_rank") <= top).join(cluster_sizes, "taste")
    score = F.col("weight") / (F.col("peers") + _PRIOR_CUSTOMERS)
    return top_products.select(
        "customer_id", "list_rank", "product_id", score.alias("score")
    )


def _rank_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank purchased products per cluster and globally; ``list`` identifies the ranking."""
    clustered_purchases = salted_join(purchases, customers, ["customer_id"])
    buyer_counts = materialize(
        clustered_purchases.groupBy("product_id", "taste").count()
    )
    prior = _PRIOR_CUSTOMERS * F.sum("count") / max(customers.count(), 1)
    global_priors = buyer_counts.groupBy("product_id").agg(prior.alias("prior"))
    weights = (
        buyer_counts.join(global_priors, "product_id")
        .select("product_id", "taste", F.col("count") + F.col("prior"))
        .union(global_priors.select("product_id", F.lit(_GLOBAL_CLUSTER_ID), "prior"))
        .toDF("product_id", "list", "weight")
        .withColumn("best_first", -F.col("weight"))
    )
    return with_window_measures(
        weights, ["list"], ["best_first", "product_id"], place=row_number()
    )


def _build_candidate_ranks(customers: DataFrame, top: int) -> DataFrame:
    """Generate each customer's cluster and global candidate ranks, partitioned in bounded chunks."""
    max_rank = F.col("owned") + top
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))
    ranks = F.sequence("first", F.least(max_rank, F.col("first") + _RANKS_PER_ROW - 1))
    num_partitions = estimate_partition_count(
        customers.sparkSession, 2 * (customers.agg(F.sum(max_rank)).first()[0] or 0)
    )
    return (
        customers.withColumn("first", F.explode(chunk_starts))
        .repartition(num_partitions, "customer_id", "first")
        .withColumn("list", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID))))
        .select("customer_id", "taste", "list", F.explode(ranks).alias("place"))
    )
