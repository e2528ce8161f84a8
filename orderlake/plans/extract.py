"""A small, referentially consistent sample of the shop data for previews and development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.lake import Lake

_SAMPLE_HASH_BITS = 53


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that is true for rows whose customer is in the sample.

    Sampling depends only on the customer id and the seed, so each table can be filtered
    independently without a join, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    id_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "customer_id"), 64 - _SAMPLE_HASH_BITS
    )
    return F.col("customer_id").isNotNull() & (
        id_hash < int(fraction * 2**_SAMPLE_HASH_BITS)
    )


def write_extract(
    lake: Lake,
    order_docs: DataFrame,
    customer_docs: DataFrame,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Write all documents of the sampled customers to the bronze tables of ``lake``.

    Returns the number of customer and order documents written for each sampled customer.
    """
    in_sample = is_sampled(fraction, seed)
    tables = lake.write_all(
        bronze_orders=order_docs.filter(in_sample),
        bronze_customers=customer_docs.filter(in_sample),
    )
    orders = tables["bronze_orders"].select(
        "customer_id", F.lit(True).alias("is_order")
    )
    customers = tables["bronze_customers"].select(
        "customer_id", F.lit(False).alias("is_order")
    )
    return (
        orders.union(customers)
        .groupBy("customer_id")
        .agg(
            F.count_if(~F.col("is_order")).alias("customer_documents"),
            F.count_if("is_order").alias("order_documents"),
        )
    )
