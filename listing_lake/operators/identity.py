"""Product identity: ids that are the same article listed several times.

Two ids link when some row of each has the same normalized title and the
same brand key.  Groups are the connected components of these links.  The
links form a bipartite graph of ids and (title, brand) keys, and the
links reduce to a star per key: every id of a key links to the key's
smallest id, found with map-side partial results, so a key shared by a third
of all ids is reduced before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.text import brand_key, text_key
from listing_lake.operators.components import connected_components
from listing_lake.operators.computed import with_computed

def identity_links(listings: DataFrame) -> DataFrame:
    """Distinct (product_id, link key) pairs from rows with a title.  Keys
    are computed once per distinct (id, title, brand)."""
    spellings = (
        listings.where(F.col("product_id").isNotNull())
        .select("product_id", "name", "brand_name")
        .distinct()
    )
    keyed = with_computed(spellings, {
        "name_key": text_key(F.col("name")),
        "brand_key": brand_key(F.col("brand_name")),
    })
    keyed = keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return keyed.select("product_id", "name_key", "brand_key").distinct().select(
        "product_id", F.struct("name_key", "brand_key").alias("link")
    )


def resolve_product_identity(listings: DataFrame) -> DataFrame:
    """Every product id with the smallest id of its group and the group size.

    Only keys shared by two or more ids can join ids; every other id is its
    own group.
    """
    nodes = listings.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    keyed = identity_links(listings)
    shared = keyed.groupBy("link").agg(
        F.min("product_id").alias("_first"), F.max("product_id").alias("_last")
    ).where(F.col("_first") != F.col("_last"))
    stars = keyed.join(shared, "link").select("product_id", "_first")
    groups = connected_components(stars).withColumnRenamed("id", "product_id")
    labels = nodes.join(groups, "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("product_id", "cluster_id", "cluster_size")
