"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.storage import materialise


def _in_order(node: str, turn: int) -> Column:
    """``node`` with its place in the order of round ``turn``: by size at first, then drawn anew."""
    rank = F.xxhash64(F.col(node), F.lit(turn)) if turn else F.lit(0).cast("long")
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node of ``links`` (``a``, ``b``); a component is named by one of its nodes.

    Each round every node joins the neighbour (or itself) that comes first in the round's order, and
    the links are redrawn between what is left. The first round goes by size, which finishes groups
    linked to their smallest node; the others draw an order, which shrinks long chains by a constant
    factor, so the rounds grow with the logarithm of the longest chain. A node with very many links is no hot spot: its links are folded into a minimum in each task
    before they are shuffled. Repeated links, loops and nulls are allowed; nulls are ignored."""
    edges = materialise(spark, links.where("a != b").select("a", "b").distinct(), "links")
    members = None
    turn = 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_in_order("b", turn)).alias("first"))
        own = _in_order("a", turn)
        joined = nearest.select(F.col("a").alias("node"), F.least(own, "first")["node"].alias("component"))
        joined = materialise(spark, joined, "joined-nodes")
        to_a = joined.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        to_b = joined.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        moved = edges.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
        edges = materialise(spark, moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        if members is None:
            members = joined
        else:
            step = joined.select(F.col("node").alias("component"), F.col("component").alias("next"))
            members = members.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            members = materialise(spark, members, "members")
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if members is None else members
