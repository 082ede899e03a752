"""Prefix trie of conversations, with totals over every subtree.

A node is a sequence of first turns that some conversation begins with.  Each
row of a conversation knows the node it reaches by a hash of its turns so far,
so equal prefixes meet by equality, however many conversations share them.

Totals over subtrees are added up by centroid decomposition, since a trie can
be as deep as its longest conversation.  A component is a part of the trie
with one top.  Its centroid is the deepest node that still has half of the
component's weight below it.  What lies below the centroid is summed once and
added to every node from there up to the top.  Without the centroid the
component falls apart into parts of at most half its weight.  Large components
are split this way by joins over all of them at once; the rest are handed to
tasks whole, where the same steps go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.batches import run_starts
from fraudflow.operators.skew import salted_join
from fraudflow.session import ensure_checkpoint_dir

# Turns of one conversation that a task takes at once.
PART = 1024
# Weight up to which a component goes to a task whole.
WHOLE = 20_000
# Conversation ids joined to one string before their digest.
IDS = 1000

NODE = ["a", "b"]
PARENT = ["parent_a", "parent_b"]
TOP = ["top_a", "top_b"]
SUMS = ["n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with the node it reaches and that node's parent.

    Nodes are two 64-bit hashes, each the exclusive or of hashes of the turns
    with their positions; both are 0 before the first turn.  Long
    conversations are dealt over tasks in parts and joined by their parts' totals.
    """
    in_part = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / PART).cast("long"), F.lit(-(2**63))).alias("part"),
    )
    counts = rows.groupBy("conv_id", "part").count()
    counts = counts.select(
        "conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(whole).alias("length"),
    )
    placed = rows.withColumn("at", F.row_number().over(in_part)).join(counts, ["conv_id", "part"])
    depth = (F.col("at") + F.col("before")).alias("depth")
    hashed = placed.select("conv_id", "part", "length", depth, "role", "text").select(
        "conv_id", "part", "length", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64("text", "role", "depth").alias("own_b"),
    )
    parts = hashed.groupBy("conv_id", "part").agg(
        *[F.bit_xor(f"own_{c}").alias(c) for c in NODE],
        *[F.max(F.when(F.col("depth") == 1, F.col(f"own_{c}"))).alias(f"first_{c}") for c in NODE],
    )
    parts = parts.select(
        "conv_id", "part",
        *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in NODE],
        *[F.max(f"first_{c}").over(whole).alias(f"top_{c}") for c in NODE],
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    nodes = [F.bit_xor(f"own_{c}").over(so_far).alias(c) for c in NODE]
    reached = hashed.select("*", *nodes).join(parts, ["conv_id", "part"])
    reached = reached.withColumns({c: F.col(c).bitwiseXOR(F.col(f"before_{c}")) for c in NODE})
    parents = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in NODE]
    return reached.select("conv_id", "depth", "length", "bytes", *NODE, *parents, *TOP)


def _split(components: DataFrame, steps: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Takes the centroid out of every large component.

    Returns the parts that are left, and the sums to add to each node between
    a centroid and its component's top.
    """
    near = components.join(large.select(*TOP, F.col("weight").alias("total")), TOP).where("2 * weight >= total")
    place = F.max(F.struct("depth", *NODE, "conv_id", "weight")).alias("cut")
    cuts = near.groupBy(*TOP).agg(place, F.min("depth").alias("top_depth")).checkpoint()
    # The turn after the centroid tells which branch below it, if any, a node is on.
    turn = steps.select("conv_id", F.col("depth").alias("next"), *[F.col(c).alias(f"next_{c}") for c in NODE + PARENT])
    dealt = components.join(cuts, TOP).withColumn("next", F.col("cut.depth") + 1)
    dealt = salted_join(dealt, turn, ["conv_id", "next"], "left", spread_by=NODE)
    is_cut = (F.col("a") == F.col("cut.a")) & (F.col("b") == F.col("cut.b"))
    below = (F.col("next_parent_a") == F.col("cut.a")) & (F.col("next_parent_b") == F.col("cut.b"))
    below = F.coalesce(below & (F.col("depth") > F.col("cut.depth")), F.lit(False))
    dealt = dealt.select("*", is_cut.alias("is_cut"), below.alias("below")).checkpoint()
    totals = dealt.where("is_cut or below").groupBy(*TOP).agg(*[F.sum(c).alias(c) for c in SUMS])
    path = (
        cuts.join(totals, TOP)
        .select("top_depth", "cut", *SUMS, F.col("cut.conv_id").alias("conv_id"))
        .join(steps.select("conv_id", "depth", *NODE), "conv_id")
        .where("depth between top_depth and cut.depth")
        .select(*NODE, *SUMS, F.col("cut.weight").alias("gone"))
        .checkpoint()
    )
    left = dealt.where("not is_cut").join(path.select(*NODE, "gone"), NODE, "left")
    tops = [F.when(F.col("below"), F.col(f"next_{c}")).otherwise(F.col(f"top_{c}")).alias(f"top_{c}") for c in NODE]
    weight = (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight")
    return left.select("conv_id", "depth", *NODE, *PARENT, *SUMS, weight, *tops), path.select(*NODE, *SUMS)


def centroid_sums(parents: list[int], weights: list[int], values: np.ndarray) -> np.ndarray:
    """For every node of a forest, the sum of ``values`` over its subtree.

    ``parents`` holds each node's parent or -1, ``weights`` the weight of its
    subtree.  Splits one component after another at its centroid.
    """
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    weights, sums, cut = list(weights), np.zeros_like(values), [False] * len(parents)
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = tops.pop()
        centroid, half = top, weights[top] / 2
        while heavy := [c for c in children[centroid] if not cut[c] and weights[c] >= half]:
            centroid = heavy[0]
        below = [centroid]
        for node in below:
            below.extend(c for c in children[node] if not cut[c])
        total, gone, node = values[below].sum(axis=0), weights[centroid], centroid
        cut[centroid] = True
        tops.extend(c for c in children[centroid] if not cut[c])
        while True:
            sums[node] += total
            weights[node] -= gone
            if node == top:
                break
            node = parents[node]
        if centroid != top:
            tops.append(top)
    return sums


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of whole components, from rows in order of their tops."""

    def summed(rows: pa.Table) -> pa.RecordBatch:
        a, b, parent_a, parent_b, weights, *values = (rows.column(c).to_pylist() for c in names)
        at = {node: i for i, node in enumerate(zip(a, b))}
        parents = [at.get(parent, -1) for parent in zip(parent_a, parent_b)]
        sums = centroid_sums(parents, weights, np.array(values, np.int64).T)
        return pa.record_batch([rows.column("a").combine_chunks(), rows.column("b").combine_chunks(), *map(pa.array, sums.T)], NODE + SUMS)

    names = [*NODE, *PARENT, "weight", *SUMS]
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        # The last component may go on in the next batch.
        last = int(run_starts(*(held.column(c).to_numpy() for c in TOP))[-1]) if held.num_rows else 0
        if last:
            yield summed(held.slice(0, last))
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield summed(held)


def subtree_sums(nodes: DataFrame, steps: DataFrame, whole: int = WHOLE) -> DataFrame:
    """(a, b, n_leaves, saved_tokens) summed over the subtree of every node below the root."""
    found, components = [], nodes
    while True:
        large = components.where((F.col("weight") > whole) & (F.col("a") == F.col("top_a")) & (F.col("b") == F.col("top_b")))
        if large.isEmpty():
            break
        small = components.join(large, TOP, "left_anti")
        parts, sums = _split(components, steps, large)
        found.append(sums)
        components = small.select(*parts.columns).unionByName(parts).checkpoint()
    rest = components.repartition(*TOP).sortWithinPartitions(*TOP).mapInArrow(
        _sums, "a long, b long, n_leaves long, saved_tokens long"
    )
    for sums in found:
        rest = rest.unionByName(sums)
    return rest.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in SUMS]) if found else rest


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows in order of node and id, without holding a node's ids at once."""

    def closed(node: tuple[int, int], digest) -> pa.RecordBatch:
        return pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

    node = digest = None
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if node != (a, b):
                if node is not None:
                    yield closed(node, digest)
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node is not None:
        yield closed(node, digest)


def _ends(steps: DataFrame, conversations: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node."""
    ends = steps.where("depth = length").select("conv_id", *NODE)
    silent = conversations.join(ends, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE])
    return (
        ends.unionByName(silent)
        .groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "range")
        .mapInArrow(_digests, "a long, b long, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, whole: int = WHOLE) -> DataFrame:
    """One row for every node of the trie over all conversations, the root included.

    A node is named by ``conv_id``, the smallest conversation that begins with
    its turns, and ``depth``, their number.  With it come ``parent_conv_id``
    (null for the root), ``n_convs`` that begin so, ``n_children``,
    ``n_leaves`` below it or the node itself, ``saved_tokens`` (the UTF-8 bytes
    that its subtree stores once instead of once for each conversation) and
    ``ends_sha256``, a digest of the ids of conversations that end there.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns go by ``turn``, null first, then role and text.  A null role or text
    counts as empty, and a row without conv_id is left out.  ``conversations``
    (conv_id) may name conversations without turns, which end at the root.
    Without any conversation the result is empty.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    steps = prefixes(turns).checkpoint()
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    reached = steps.groupBy(*NODE, *PARENT, *TOP, "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"),
        # Turns of all conversations below the node, each counted as often as it occurs.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    children = reached.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(*[F.col(f"parent_{c}").alias(c) for c in NODE], "n_children")
    nodes = reached.join(children, NODE, "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "n_leaves": F.col("n_children").isNull().cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes"),
        }
    ).checkpoint()
    parts = nodes.select("conv_id", "depth", *NODE, *PARENT, *SUMS, "weight", *TOP)
    sums = subtree_sums(parts, steps, whole)
    members = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    below = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    both = members.unionByName(below, allowMissingColumns=True)
    root = (
        both.agg(*[F.max(c).alias(c) for c in both.columns])
        .where("n_convs > 0")
        .select("*", *[F.lit(0).cast("long").alias(c) for c in NODE], F.lit(0).alias("depth"))
    )
    parents = nodes.unionByName(root, allowMissingColumns=True).select(
        *[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id")
    )
    named = salted_join(nodes.drop(*SUMS), parents, PARENT, spread_by=NODE).join(sums, NODE)
    result = named.unionByName(root, allowMissingColumns=True).join(_ends(steps, ids), NODE, "left")
    return result.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
