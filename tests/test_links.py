"""Linked artists and songs with known answers; all rows are made up for the tests."""

from pyspark.sql import functions as F
from encore.operators.graph import components


def test_long_chain_is_one_component(spark):
    nodes = spark.range(150).withColumnRenamed("id", "node")
    links = nodes.select("node", F.explode(F.array("node", F.col("node") + 1)).alias("value"))
    got = components(nodes, links, "node", "value").select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 150)]
