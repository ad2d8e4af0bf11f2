"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns a, b) with the least node it can reach.

    Returns (node, component) for every node with a link to another one. Alternates two
    steps until nothing changes: each node links its larger neighbours to its least
    neighbour, then its smaller ones. Links turn into stars around the least node, in a
    number of steps that grows with the logarithm of the largest component. All steps are
    aggregations and joins; a node with very many links is never gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        links = stored(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", "m")).distinct(), "links")
