"""Connected parts of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node connected to each node, as columns node and component.

    ``edges`` has two columns of one type that can be ordered; an edge from a
    node to itself gives a single node. Every node starts as its own label. In
    each round, the smaller label of an edge goes to both ends and to the
    nodes that their labels name, and every node takes its label's label.
    Thus whole trees of labels join at once and long chains need few rounds.
    The loop ends when no label changes.
    """
    a, b = edges.columns
    edges = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct()
    labels = materialize(nodes.withColumn("component", F.col("node")), "labels")
    links = edges.where("a != b")
    while True:
        of = [labels.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
        seen = links.join(of[0], "a").join(of[1], "b").where("of_a != of_b").withColumn("least", F.least("of_a", "of_b"))
        offers = F.explode(F.array("a", "b", "of_a", "of_b"))
        offers = seen.select(offers.alias("node"), "least").groupBy("node").agg(F.min("least").alias("least"))
        hooked = materialize(labels.join(offers, "node", "left").select("node", F.least("component", "least").alias("component"), F.col("least").isNotNull().alias("open")), "labels")
        if hooked.where("open").isEmpty():
            return hooked.select("node", "component")
        up = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = materialize(hooked.join(up, "component").select("node", F.col("next").alias("component")), "labels")

