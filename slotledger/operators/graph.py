"""Iterative graph jobs on DataFrames: pointer doubling and connected components.

Both run as a short loop of joins and aggregates whose state is stored after each round,
never collecting the graph on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.operators.rounds import Rounds
from slotledger.session import checkpoint_dir


def follow_to_end(nodes: DataFrame) -> DataFrame:
    """Walk each node's pointer chain to its end.

    ``nodes`` has ``node`` (unique id), ``next`` (the node followed, NULL where the
    walk stops) and ``stop`` (why a walk stops at that node). Returns ``node, end,
    steps, stop`` using pointer doubling: after round k every pointer spans 2^k links,
    so a chain of length d settles in about log2(d) rounds. A round in which no walk
    finishes means every unfinished walk circles (it entered a cycle of two or more
    nodes); those are returned with ``end`` NULL.
    """
    rounds = Rounds(nodes.sparkSession, "walks")
    done = F.col("next").isNull()
    state = rounds.store(nodes.select(
        "node", F.col("next").alias("jump"),
        F.when(done, F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.when(done, F.col("node")).alias("end"),
        F.when(done, F.col("stop")).alias("stop")))
    pending = state.where(F.col("jump").isNotNull()).count()
    while pending:
        hop = state.select(F.col("node").alias("jump"), F.col("jump").alias("_hj"),
                           F.col("steps").alias("_hs"), F.col("end").alias("_he"),
                           F.col("stop").alias("_hstop"))
        moving = F.col("jump").isNotNull()
        lands = moving & F.col("_hj").isNull()
        state = rounds.store(state.join(hop, "jump", "left").select(
            "node", F.when(moving, F.col("_hj")).alias("jump"),
            F.when(moving, F.col("steps") + F.col("_hs")).otherwise(F.col("steps")).alias("steps"),
            F.when(lands, F.col("_he")).otherwise(F.col("end")).alias("end"),
            F.when(lands, F.col("_hstop")).otherwise(F.col("stop")).alias("stop")))
        still = state.where(F.col("jump").isNotNull()).count()
        if still == pending:
            break
        pending = still
    return state.select("node", "end", F.when(F.col("end").isNotNull(), F.col("steps")).alias("steps"),
                        "stop")


def walk_until_repeat(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Step each start node along ``next`` until the next node was already visited.

    For the few walks that enter a cycle of two or more nodes. Returns ``node, end,
    steps``: the last node reached and the number of links followed.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    nxt = nodes.select(F.col("node").alias("cur"), F.col("next").alias("_nx"))
    walk = starts.select("node", F.col("node").alias("cur"), F.array("node").alias("path"),
                         F.lit(0).alias("steps"), F.lit(False).alias("done")).checkpoint()
    while not walk.where(~F.col("done")).isEmpty():
        stepped = walk.join(nxt, "cur", "left")
        stops = F.col("_nx").isNull() | F.array_contains("path", F.col("_nx"))
        go = ~F.col("done") & ~stops
        walk = stepped.select(
            "node", F.when(go, F.col("_nx")).otherwise(F.col("cur")).alias("cur"),
            F.when(go, F.concat("path", F.array("_nx"))).otherwise(F.col("path")).alias("path"),
            F.when(go, F.col("steps") + 1).otherwise(F.col("steps")).alias("steps"),
            (F.col("done") | stops).alias("done")).checkpoint()
    return walk.select("node", F.col("cur").alias("end"), "steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph of ``(node, key)`` edges.

    Returns ``node, component`` where the component is the smallest node id reachable
    through shared keys. In each round every node takes the smallest label among the nodes
    that share a key with it, then the label that the node of that name has (labels are
    node ids), so labels travel along a chain in doubling strides. All steps are partial
    aggregates or joins, so a key shared by a large share of the nodes is still reduced
    map-side.
    """
    spark = edges.sparkSession
    e = Rounds(spark, "edges").store(edges.select("node", "key").distinct())
    rounds = Rounds(spark, "components")
    labels = rounds.store(e.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        key_label = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("_kl"))
        lower = e.join(key_label, "key").groupBy("node").agg(F.min("_kl").alias("_nl"))
        there = labels.select(F.col("node").alias("_nl"), F.col("label").alias("_tl"))
        labels = rounds.store(lower.join(there, "_nl").join(labels, "node").select(
            "node", F.col("_tl").alias("label"), (F.col("_tl") < F.col("label")).alias("_changed")))
        if labels.where("_changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("_changed")
