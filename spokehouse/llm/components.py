"""Connected components of a graph given as links, in Spark joins.

Alternating star contraction: every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows.  The number of links never grows,
and after a few passes each component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return links.join(least, links["low"] == least["node"], "inner") \
        .select("high", F.least("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = links.join(least, links["high"] == least["node"], "inner").where("low != least") \
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of longs) that isn't the smallest of its component.

    ``component`` is the smallest node that can be reached.  Links of a node to
    itself and links with a null end count for nothing; order and repetition of
    links don't matter.  A graph without links gives no rows.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = materialize(_small_star(_large_star(links)))
