"""Connected components of a graph given as an edge table.

Alternates two star steps until nothing changes: the large step hangs every
greater neighbour of a node on the smallest node it knows, the small step does
the same for the node and its lesser neighbours. The number of rounds grows
with the logarithm of the longest path, not with its length. Every step is a
partially aggregated minimum per node and a join that deals the links of a node
with very many neighbours over all tasks; the edges are checkpointed each
round, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.joins import spread_join
from saleslake.session import checkpoint_root


def _star(pairs: DataFrame, greater_only: bool, busy: DataFrame | None) -> DataFrame:
    """Hangs the neighbours ``v`` of each node ``u`` on the least of ``u`` and its neighbours.

    The links of the nodes in ``busy``, if any, are dealt over all tasks.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("least_v")).select("u", F.least("u", "least_v").alias("root"))
    hung = pairs.join(least, "u") if busy is None else spread_join(pairs, least, "u", "inner", busy)
    if greater_only:
        return hung.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    own = least.where("u != root").select("u", F.col("root").alias("v"))
    return hung.where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v")).unionByName(own)


def _busy_nodes(both: DataFrame, share: int) -> DataFrame | None:
    """The nodes with more than ``share`` neighbours, or None.

    ``share`` is what an average task holds, so there are fewer such nodes than tasks.
    """
    found = [r["u"] for r in both.groupBy("u").count().where(F.col("count") > share).select("u").collect()]
    if not found:
        return None
    kind = both.schema["u"].dataType
    return both.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n).cast(kind) for n in found])).alias("u"))


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Returns (node, component): each linked node with the smallest node reachable from it.

    ``edges`` holds undirected links in columns ``left`` and ``right`` of one
    ordered type. Links with a null end and links of a node with itself are
    ignored; repeated links do no harm. A node without any link to another
    node does not appear in the result, and an empty table gives no rows.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    links = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("v", "u"))).first()
        if mark == state or mark[0] == 0:
            break
        state = mark
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # The first step never gives a node more links than it has here, so these nodes serve for both.
        busy = _busy_nodes(both, 2 * mark[0] // int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        outer = _star(both, greater_only=True, busy=busy)
        links = _star(outer, greater_only=False, busy=busy).distinct().checkpoint()
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
