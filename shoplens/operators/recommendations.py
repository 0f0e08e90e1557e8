"""Products that the same users view, for 'also viewed' lists, and products that a user may like next."""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import type_is
from shoplens.functions.ranking import strictly_below_map
from shoplens.session import shared_dir

#: Groups of products for the square root of the number of tasks: 3 give each task some 5 pairs of groups, which evens out their work.
GROUPS_PER_ROOT = 3


def _product_views(events: DataFrame, viewed: str) -> DataFrame:
    page = F.substring_index(F.substring_index("page_url", "?", 1), "#", 1)
    known = type_is(viewed) & F.col("user_id").isNotNull() & F.col("page_url").isNotNull()
    return events.where(known).select("user_id", page.alias("product"))


def related_products(events: DataFrame, k: int = 10, viewed: str = "view_product") -> DataFrame:
    """For each product page, the ``k`` others with the most shared viewers; ties go by name.

    A product is its page's address without query and fragment. Views are reduced to one
    row per user and product, with products numbered in order of their names. Products are dealt into groups, and
    each user's products of any two groups meet in the task that counts all pairs between these two.
    So each pair is counted in one place, however many users share it, and users with very many products are spread over tasks.
    """
    spark = events.sparkSession
    shared_dir(spark)
    views = _product_views(events, viewed)
    # Stored, as a second run of the sort could number products otherwise.
    products = views.select("product").distinct().sort("product").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    # Adaptive execution would gather these small inputs into few tasks, though the pairs they make are many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = ceil(GROUPS_PER_ROOT * sqrt(tasks))
    lists = (
        views.distinct()
        .join(products, "product")
        .select("user_id", "item", F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int").alias("group"))
        .repartition("user_id")
        .groupBy("user_id", "group")
        .agg(F.collect_list("item").alias("items"))
    )
    others = lists.select("user_id", F.col("group").alias("other_group"), F.col("items").alias("other_items"))
    pairs = (
        lists.join(others, "user_id")
        .where((F.col("group") < F.col("other_group")) | (F.col("group") == F.col("other_group")) & (F.size("items") > 1))
        .repartition(tasks, "group", "other_group")
        .select("group", "other_group", "other_items", F.explode("items").alias("item"))
        .select("group", "other_group", "item", F.explode("other_items").alias("other"))
        .where((F.col("group") < F.col("other_group")) | (F.col("item") < F.col("other")))
        .groupBy("group", "other_group", "item", "other")
        .agg(F.count(F.lit(1)).alias("shared_users"))
    )
    both = pairs.selectExpr("stack(2, item, other, other, item) AS (item, other)", "shared_users")
    order = Window.partitionBy("item").orderBy(F.desc("shared_users"), "other")
    best = both.withColumn("related_rank", F.row_number().over(order)).where(F.col("related_rank") <= k)
    return (
        best.join(products, "item")
        .join(products.select(F.col("item").alias("other"), F.col("product").alias("related_product")), "other")
        .select("product", "related_product", "shared_users", "related_rank")
    )


def unseen_product_suggestions(
    events: DataFrame, k: int = 5, viewed: str = "view_product", factors: int = 8, rounds: int = 8, seed: int = 7
) -> DataFrame:
    """For each user with views, the ``k`` products they haven't viewed that the views of all users speak for most.

    Users and products get vectors whose products fit who viewed what (matrix factorisation of
    implicit feedback), repeated views weighing more. A user with many views needs a longer ranking to find
    ``k`` unseen products in, so users are ranked in groups by their number of views, each four times the one
    before. Users who have seen all products get none.
    """
    shared_dir(events.sparkSession)
    views = _product_views(events, viewed).groupBy("user_id", "product").agg(F.log1p(F.count(F.lit(1))).alias("weight"))
    views = views.withColumn("_key", F.xxhash64("product")).checkpoint()
    # The model wants small whole numbers: each user's and product's place among the sorted ones.
    users = strictly_below_map(views.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen")), "user_id", "user")
    products = views.select("_key", "product").distinct()
    products = products.join(strictly_below_map(products, "_key", "item"), "_key").select("product", F.col("item").cast("int"))
    numbered = (
        views.join(users.select("user_id", F.col("user").cast("int")), "user_id")
        .join(products, "product")
        .select("user_id", "user", "product", "item", "weight")
        .checkpoint()
    )
    if numbered.isEmpty():
        return events.sparkSession.createDataFrame([], "user_id long, product string, suggestion_rank int, score double")
    model = ALS(
        rank=factors, maxIter=rounds, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed,
        userCol="user", itemCol="item", ratingCol="weight",
    ).fit(numbered)
    seen = numbered.groupBy("user_id", "user").agg(F.count(F.lit(1)).alias("seen")).checkpoint()
    most, bound, groups = seen.agg(F.max("seen")).first()[0], 0, []
    while bound < most:
        low, bound = bound, max(4 * bound, 16)
        group = seen.where((F.col("seen") > low) & (F.col("seen") <= bound))
        ranked = model.recommendForUserSubset(group, min(bound, most) + k)
        groups.append(ranked.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating"))
    unseen = reduce(DataFrame.unionByName, groups).join(numbered.select("user", "item"), ["user", "item"], "left_anti")
    best = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    return (
        unseen.withColumn("suggestion_rank", F.row_number().over(best))
        .where(F.col("suggestion_rank") <= k)
        .join(seen.select("user", "user_id"), "user")
        .join(numbered.select("item", "product").distinct(), "item")
        .select("user_id", "product", "suggestion_rank", F.col("rating").cast("double").alias("score"))
    )


RELATED_PRODUCTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, regexp_extract(page_url, '^[^?#]*') AS product
  FROM user_events WHERE event_type = 'view_product' AND user_id IS NOT NULL AND page_url IS NOT NULL
)
SELECT a.product, b.product AS related_product, COUNT(*) AS shared_users,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.product ORDER BY COUNT(*) DESC, b.product) AS INTEGER) AS related_rank
FROM v a JOIN v b ON a.user_id = b.user_id AND a.product <> b.product
GROUP BY a.product, b.product
QUALIFY related_rank <= 10
"""
