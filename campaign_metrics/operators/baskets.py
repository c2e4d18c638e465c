"""Which product categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_pairs(order_lines: DataFrame) -> DataFrame:
    """Pairs of categories that share orders, with how much more often than by chance they do (``lift``).

    Each order shrinks to its set of categories, and equal sets are counted, before pairs are formed. So an order
    of any size costs no more than the number of categories allows, and pairs are formed once per different set.
    """
    lines = order_lines.where(F.col("Transaction_ID").isNotNull() & F.col("Product_Category").isNotNull())
    orders = lines.groupBy("Transaction_ID").agg(F.sort_array(F.collect_set("Product_Category")).alias("basket"))
    baskets = orders.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.select("orders", "basket", F.posexplode("basket").alias("place", "category_a")).select(
        "orders", "category_a", F.explode(F.slice("basket", F.col("place") + 1, F.size("basket"))).alias("category_b")
    )
    # A category paired with itself gives its own number of orders.
    together = pairs.groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders_together"))
    single = together.where(F.col("category_a") == F.col("category_b"))
    of = lambda side: single.select(F.col("category_a").alias(f"category_{side}"), F.col("orders_together").alias(f"orders_{side}"))
    total = baskets.agg(F.sum("orders")).scalar()
    share = lambda column: F.col(column).cast("double")
    return (
        together.where(F.col("category_a") != F.col("category_b"))
        .join(of("a"), ["category_a"])
        .join(of("b"), ["category_b"])
        .select(
            "category_a",
            "category_b",
            "orders_a",
            "orders_b",
            "orders_together",
            (share("orders_together") * total / (share("orders_a") * share("orders_b"))).alias("lift"),
        )
    )
