"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from triage.session import shared_dir


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node are tied, else those
    below it and the node itself. Neither step changes the components.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    tied = links.join(smallest, F.col("a") == F.col("node"))
    if larger_only:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return tied.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link to another: the smallest node it can reach.

    ``links`` has two bigint columns; rows with a null in one are ignored.
    Large and small stars alternate until every node is tied to its root,
    which takes a number of rounds that grows with the logarithm of the
    longest chain. Each round is checkpointed, so lineage stays short.
    """
    shared_dir(links.sparkSession)
    first, second = links.columns
    pairs = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    state = None
    while True:
        pairs = _stars(_stars(pairs, larger_only=True), larger_only=False).checkpoint()
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
