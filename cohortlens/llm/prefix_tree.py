"""Prefix tree of conversations: where they share their first turns, and how many tokens that saves.

Every distinct sequence of first turns is a node, from the root without turns on. A conversation is a
member of the nodes that it starts with. The tree shows what training or serving can reuse: a node's
text is needed once instead of once per member.

Turns are sorted over the whole table and cut into even parts, so one conversation may spread over
many tasks. A node's key is a hash of its turns, carried along each conversation; what a part hands
on to the next one is worked out from one small row per part.

Subtree totals come from a centroid decomposition, so that their number of steps grows with the
logarithm of the tree, not with its depth. A component's centroid is the deepest node that more than
half of its conversations pass. Its subtree's total is final for the centroid and is added to every
node on the path from there to the component's top. Then the centroid goes, and each piece left is a
component with at most half of the conversations. A component where no conversation ends is a bare
path, and its middle node is taken. Tails that only one conversation has stay outside: they hold one
leaf and save nothing.

A null role or text is empty. Turns go by number, null first, and those with one number by their
content. Rows without conv_id are left out. Repeated rows are turns of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import work_root

PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F % PRIME  # any large number serves
ROOT = bytes(16)
IDS_PER_PART = 100_000


def _key(number: int) -> bytes:
    return number.to_bytes(16, "big")


def sorted_turns(turns: DataFrame) -> DataFrame:
    """part, conv_id, digest and words of each turn, sorted over all parts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.sha2(role.cast("binary"), 256), text).cast("binary"), 256)), 1, 16)
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("bigint").alias("words"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    work_root(turns.sparkSession)
    return short.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", "digest", "words").checkpoint()


def _handed_on(rows: DataFrame) -> dict:
    """For each part: the conversation before it, its number of turns so far and their hash."""

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = conv = None
        turns = value = 0
        for batch in batches:
            part = part if part is not None or not len(batch) else batch["part"][0].as_py()
            for own, digest in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist()):
                if own != conv:
                    first = own if first is None else first
                    conv, turns, value = own, 0, 0
                turns, value = turns + 1, (value * BASE + int.from_bytes(digest, "big")) % PRIME
        if part is not None:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "first": first, "conv_id": conv, "turns": turns, "value": _key(value)}])

    ends = rows.select("part", "conv_id", "digest").mapInArrow(
        last, "part bigint, first bigint, conv_id bigint, turns bigint, value binary")
    carried, before = {}, (None, 0, 0)
    for r in sorted(ends.collect(), key=lambda r: r["part"]):  # one row per part
        carried[r["part"]] = before
        turns, value = r["turns"], int.from_bytes(r["value"], "big")
        if r["first"] == r["conv_id"] == before[0]:
            turns, value = before[1] + turns, (before[2] * pow(BASE, turns, PRIME) + value) % PRIME
        before = (r["conv_id"], turns, value)
    return carried


def memberships(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, depth, node, parent and words (of the node's last turn) for each node of each conversation.

    `conversations` (conv_id) adds those without turns, which are members of the root only.
    """
    rows = sorted_turns(turns)
    carried = _handed_on(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if state is None and len(batch):
                state = carried[batch["part"][0].as_py()]
            depths, nodes, parents = [], [], []
            for own, digest in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist()):
                conv, depth, value = state if state[0] == own else (own, 0, 0)
                parents.append(_key(value))
                value = (value * BASE + int.from_bytes(digest, "big")) % PRIME
                state = (conv, depth + 1, value)
                depths.append(depth + 1)
                nodes.append(_key(value))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(parents, pa.binary()), batch["words"]], names=["conv_id", "depth", "node", "parent", "words"])

    every = rows.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    roots = every.distinct().select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("words"))
    return rows.mapInArrow(run, "conv_id bigint, depth bigint, node binary, parent binary, words bigint").union(
        roots).checkpoint()


def _remove_centroids(state: DataFrame, chains: DataFrame) -> DataFrame:
    """One step of the decomposition: `state` with each component's centroid done and the rest split up.

    `weight` is the number of conversations that end in the node's subtree, inside its component.
    """
    sizes = state.groupBy("component").agg(
        F.max("weight").alias("total"), F.min("depth").alias("top"), F.max("depth").alias("bottom"))
    on_path = F.expr("total = 0 or 2 * weight > total")
    centroids = (
        state.join(sizes, "component").where(on_path & F.expr("total > 0 or depth = (top + bottom) div 2"))
        .groupBy("component").agg(F.max_by(F.struct("node", "depth", "weight", "total"), "depth").alias("c"))
        .select("component", F.col("c.node").alias("centroid"), F.col("c.depth").alias("c_depth"),
                F.col("c.weight").alias("c_weight"), F.col("c.total").alias("total"))
    )
    # A node lies below the centroid if its first member passes through one of the centroid's children.
    placed = state.join(centroids, "component").join(
        chains, F.expr("conv_id = member and c_depth + 1 = place and depth > c_depth"), "left").withColumn(
        "below", F.expr("coalesce(via = centroid, false)"))
    parts = placed.where("below or node = centroid").groupBy("component").agg(
        F.sum("leaves").alias("c_leaves"), F.sum("saved").alias("c_saved"))
    above = on_path & F.expr("depth < c_depth")
    gains = F.expr("node = centroid") | above
    return placed.join(parts, "component").select(
        "node", "conv_id", "depth", "leaves", "saved",
        F.expr("if(below, child, component)").alias("component"),
        F.when(above, F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
        (F.col("leaves_below") + F.when(gains, F.col("c_leaves")).otherwise(0)).alias("leaves_below"),
        (F.col("saved_below") + F.when(gains, F.col("c_saved")).otherwise(0)).alias("saved_below"),
        F.expr("node = centroid").alias("done"))


def subtree_totals(shared: DataFrame, chains: DataFrame) -> DataFrame:
    """node, n_leaves and saved_tokens of the subtrees of all nodes in `shared`.

    `shared` has node, conv_id (first member), depth, weight (members), leaves and saved (its own).
    `chains` has the nodes of those first members: member, place (depth), child (node) and via (parent).
    """
    zero = F.lit(0).cast("bigint")
    state = shared.select("node", "conv_id", "depth", "leaves", "saved", F.lit(ROOT).alias("component"), "weight",
                          zero.alias("leaves_below"), zero.alias("saved_below")).checkpoint()
    done = []
    while not state.isEmpty():
        stepped = _remove_centroids(state, chains).checkpoint()
        done.append(stepped.where("done"))
        state = stepped.where("not done").drop("done")
    found = reduce(DataFrame.union, done) if done else state
    return found.select("node", F.col("leaves_below").alias("n_leaves"), F.col("saved_below").alias("saved_tokens"))


def tree_nodes(members: DataFrame) -> DataFrame:
    """One row per node from `memberships`: node, conv_id (smallest member), depth, parent, parent_conv_id,
    n_convs, n_children, and n_leaves and saved_tokens of its subtree."""
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words")).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children", "single"]).checkpoint()
    shared = nodes.where("n_convs > 1").select(
        "node", "conv_id", "depth", F.col("n_convs").alias("weight"),
        F.expr("single + if(n_children = 0, 1, 0)").alias("leaves"), F.expr("(n_convs - 1) * words").alias("saved"))
    reach = shared.groupBy(F.col("conv_id").alias("member")).agg(F.max("depth").alias("reach"))
    chains = members.join(reach, F.expr("conv_id = member and depth <= reach")).select(
        "member", F.col("depth").alias("place"), F.col("node").alias("child"), F.col("parent").alias("via")).checkpoint()
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(subtree_totals(shared, chains), "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))


def member_checksums(members: DataFrame) -> DataFrame:
    """node and ends_sha256: SHA-256 of the ids of the conversations that end there, ascending, with commas.

    Ids are joined in parts of at most `IDS_PER_PART`, and a node's parts are hashed one by one.
    """
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch["node"].to_pylist(), batch["ids"].to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list = []
        for node, own in groupby(rows(batches), key=lambda r: r[0]):
            total = sha256(next(own)[1].encode())
            for _, ids in own:
                total.update(b"," + ids.encode())
            found.append({"node": node, "ends_sha256": total.hexdigest()})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(
        run, "node binary, ends_sha256 string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of `turns` (conv_id, turn, role, text), with a checksum of where conversations end."""
    members = memberships(turns, conversations)
    nothing = F.sha2(F.lit(b""), 256)
    return tree_nodes(members).join(member_checksums(members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
