"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``); the root is the lowest node that it can reach.

    Neighbours are tied to ever lower nodes in turns until nothing changes, which takes few turns even for long
    chains. Each turn's edges are written under ``folder`` and read again. The lowest neighbour of each node is
    found by an aggregate and joined back, so a node with very many neighbours is no single task's work.
    """
    def stored(rows: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        rows.write.parquet(f"{folder}/edges-{turn}")
        rows = rows.sparkSession.read.parquet(f"{folder}/edges-{turn}")
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first())

    def tied(pairs: DataFrame) -> DataFrame:
        """Tie each node's neighbours, and the node itself, to the lowest of them; ``pairs`` has node and near."""
        lowest = pairs.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("low", "node").alias("low"))
        return pairs.join(lowest, "node")

    rows, state = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), 0
    )
    turn = 0
    while True:
        turn += 1
        both = rows.selectExpr("high as node", "low as near").unionAll(rows.selectExpr("low as node", "high as near"))
        large = tied(both).where("near > node").selectExpr("near as high", "low").distinct()
        small = tied(large.selectExpr("high as node", "low as near"))
        small = small.selectExpr("inline(array(struct(near as high, low), struct(node as high, low)))").where("high <> low").distinct()
        rows, new = stored(small, turn)
        if new == state:
            lows = rows.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            return rows.selectExpr("high as node", "low as root").unionAll(lows)
        state = new
