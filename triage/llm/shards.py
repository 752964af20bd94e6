"""Placing rows into shards by descending a weighted hash tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from triage.llm.columns import text_or_empty, unit_interval, with_running_total

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Node:
    """A region or rack with what it holds, or a shard with its weight."""

    name: str
    children: tuple["Node", ...] = ()
    weight: float = 1.0
    shard: int | None = None


def shard_tree(shards: int) -> Node:
    """A tree of equal shards, four to a rack and two racks to a region; the last ones may have room."""
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack{i}", tuple(leaves[i:i + SHARDS_PER_RACK])) for i in range(0, shards, SHARDS_PER_RACK)]
    return Node("root", tuple(Node(f"region{i}", tuple(racks[i:i + RACKS_PER_REGION]))
                              for i in range(0, len(racks), RACKS_PER_REGION)))


def _draw(key: Column, node: Node) -> Column:
    """The node's draw for ``key``, and the shard that the key reaches below it."""
    if node.children:
        draws = [_draw(key, child) for child in node.children]
        return F.least(*draws) if len(draws) > 1 else draws[0]
    return F.struct((-F.log(unit_interval(key, F.lit(node.name))) / node.weight).alias("draw"), F.lit(node.shard).alias("shard"))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches by going down to the child with the lowest draw at each level.

    A shard draws ``-ln(u) / weight`` from a hash of the key and its name. The
    lowest draw below a region or rack is its own, and is distributed as if it
    were drawn with the sum of the weights below. So each child wins in proportion to its
    weight, and a shard that is added or given more weight anywhere in the tree
    takes keys into itself alone: only the subtrees that hold it change.
    """
    return _draw(key, tree)["shard"]


def shard_listing(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard, its place there, and its shard after growing by one.

    ``size`` is the text's bytes plus one and ``text_crc32`` its checksum; a
    null text counts as an empty one. ``slot`` numbers a shard's rows from
    zero without gaps, in the order of a hash of the key. Rows with the same
    key, null included, share a shard.
    """
    content = text_or_empty(text).cast("binary")
    listed = docs.select(
        F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col(key), shard_tree(shards)).alias("shard"),
        shard_of(F.col(key), shard_tree(shards + 1)).alias("grown_shard"), F.lit(1).cast("long").alias("__one"))
    return (with_running_total(listed, "shard", [key, "size", "text_crc32"], "__one", "slot")
            .select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
