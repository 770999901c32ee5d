"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has two columns, ``a`` and ``b``, of one type; direction, repeated
    rows and links to itself don't matter.  In each round a node takes the
    smallest label around it and then that label's own label, so long chains
    shorten quickly.
    """
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    while True:
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(around, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("near"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        new = near.join(further, F.col("near") == F.col("via")).select("node", F.least("near", "far").alias("label"), F.col("component")).checkpoint()
        labels = new.select("node", F.col("label").alias("component"))
        if new.filter("label != component").isEmpty():
            return labels
