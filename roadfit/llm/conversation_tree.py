"""The tree of turns that conversations share from their start.

A node is a distinct sequence of first turns, and the conversations that start with it are
its members. Equal conversations are one sequence with a count. The sequences are sorted
and cut into shards of similar size, so a first turn that a third of all conversations share
spreads over many shards, and only the nodes on a shard's two edges lie in others too.

Each shard is a double-array trie: its distinct turns get dense numbers, and the child of
node ``s`` for turn ``t`` lies at ``BASE[s] + t``, where ``CHECK`` names ``s``. All sequences
walk through it at once, a turn at a time. A shard knows the last sequence before it and the
first behind it, so every node, child and leaf is counted by one shard only, and the nodes on
the edges add up over the shards.

Defined cases: a null role or text is empty. Turns follow their order column, null first;
turns of equal order follow a hash of their role and text. Rows with a null conversation id
are left out. A conversation without turns ends at the root. Extra columns are ignored, and
without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadfit.llm.tables import growing, text_or_empty, written

#: Turns in a shard, on average.
SHARD_TURNS = 200_000
#: Bytes that stand for a turn in a sequence.
WIDTH = 16
NODE = {"key": pa.binary(), "parent_key": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ending": pa.int64()}
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: each conversation's turns as fixed-width digests in a row,
    and the code points of their texts."""
    turn = F.concat(F.octet_length(text_or_empty("role")), F.lit(":"), text_or_empty("role"), text_or_empty("text"))
    known = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.substring(F.sha2(turn, 256), 1, 2 * WIDTH).alias("digest"), F.length(text_or_empty("text")).alias("size")).alias("t"))
    paths = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conv_ids is not None:
        paths = conv_ids.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.unhex(F.array_join("t.digest", "")), F.lit(b"")).alias("path"),
                        F.coalesce(F.col("t.size"), F.array().cast("array<int>")).alias("sizes"))


class DoubleArray:
    """A trie over sequences of dense numbers, as the arrays BASE and CHECK; the root is at 0.

    ``parents`` and ``turns`` name the edge to every node but the root, which is node 0.
    """

    def __init__(self, parents: np.ndarray, turns: np.ndarray):
        n, order = len(parents) + 1, np.lexsort((turns, parents))
        parents, turns = parents[order], turns[order]
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(starts, len(parents)))
        places = np.zeros(n, np.int64)
        bases = np.zeros(n, np.int64)
        most = int(turns.max(initial=0)) + 1
        taken = np.zeros(4 * (n + most), bool)
        taken[:most] = True  # a base is never negative
        at = most
        for k in np.flatnonzero(counts > 1)[np.argsort(-counts[counts > 1], kind="stable")]:
            own = turns[starts[k]:starts[k] + counts[k]]
            base, tries = at - own[0], 0
            while taken[base + own].any():
                base, tries = base + 1 + tries // 8, tries + 1
                if base + most >= len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
            taken[base + own] = True
            bases[parents[starts[k]]] = base
            while taken[at]:
                at += 1
                if at + most >= len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
        single = starts[counts == 1]
        free = np.flatnonzero(~taken)
        if len(free) < len(single):
            free = np.append(free, len(taken) + np.arange(len(single) - len(free)))
        bases[parents[single]] = free[:len(single)] - turns[single]
        places[order + 1] = bases[parents] + turns
        self.base, self.check = np.zeros(places.max() + 1, np.int64), np.full(places.max() + 1, -1)
        self.base[places] = bases
        self.check[places[order + 1]] = places[parents]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``turns``, or -1."""
        found = self.base[nodes] + turns
        inside = found < len(self.check)
        found = np.where(inside, found, 0)
        return np.where(inside & (self.check[found] == nodes), found, -1)


def _common(a: bytes | None, b: bytes | None) -> int:
    """With how many equal turns two sequences start; -1 without one of them."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // WIDTH
    return next((i for i in range(n) if a[i * WIDTH:(i + 1) * WIDTH] != b[i * WIDTH:(i + 1) * WIDTH]), n)


def _shard_nodes(paths: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """All nodes of one shard. ``before`` and ``after`` are the sequences around it."""
    paths = paths.sort_by("path")
    lengths = pa.compute.binary_length(paths["path"]).to_numpy() // WIDTH
    counts, convs = paths["n"].to_numpy(), paths["conv_id"].to_numpy()
    row, depth = np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Turns are numbered level by level, so that siblings have close numbers and pack well.
    level = np.lexsort((row, depth))
    row, levels = row[level], np.append(np.searchsorted(depth[level], np.arange(lengths.max(initial=0))), len(level))
    digests = np.frombuffer(b"".join(paths["path"].to_pylist()), f"V{WIDTH}")[level].tobytes()
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(level), [None, pa.py_buffer(digests)]).dictionary_encode().indices.to_numpy()
    sizes = paths["sizes"].combine_chunks().flatten().to_numpy()[level]

    # The edges: in sorted order, a node starts where its parent or its turn changes.
    node, n_nodes, parents, edge_turns = np.zeros(len(lengths), np.int64), 1, [], []
    for start, end in zip(levels[:-1], levels[1:], strict=True):
        own, turn = row[start:end], turns[start:end]
        parent = node[own]
        new = (np.diff(parent, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0)
        node[own] = n_nodes + np.cumsum(new) - 1
        n_nodes += int(new.sum())
        parents.append(parent[new])
        edge_turns.append(turn[new])
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    trie = DoubleArray(join(parents), join(edge_turns).astype(np.int64))

    width = len(trie.check)
    n_convs, n_children, n_leaves, saved, ending, size, at_depth = (np.zeros(width, np.int64) for _ in range(7))
    smallest, passed, state = np.full(width, np.iinfo(np.int64).max), np.ones(width, bool), np.zeros(len(lengths), np.int64)
    n_convs[0], smallest[0] = counts.sum(), convs.min()
    # Edge nodes: the first ones of the first sequence also lie in earlier shards, the first
    # ones of the last sequence in later ones.
    shared = [_common(before, paths["path"][0].as_py()), _common(paths["path"][len(lengths) - 1].as_py(), after)]
    trails = [[0], [0]]
    by_level = [np.zeros(1, np.int64)]
    for start, end in zip(levels[:-1], levels[1:], strict=True):
        own = row[start:end]
        state[own] = trie.step(state[own], turns[start:end])
        nodes = state[own]
        np.add.at(n_convs, nodes, counts[own])
        np.minimum.at(smallest, nodes, convs[own])
        size[nodes], at_depth[nodes] = sizes[start:end], len(by_level)
        by_level.append(nodes[np.diff(nodes, prepend=-1) != 0])
        for trail, i in zip(trails, (0, len(lengths) - 1), strict=True):
            if lengths[i] >= len(by_level) - 1:
                trail.append(int(state[i]))
    ending[state], passed[state] = convs, False
    earlier = np.zeros(width, bool)
    earlier[trails[0][:shared[0] + 1]] = True
    n_leaves[trails[1][-1]] -= shared[1] == lengths[-1]  # the last sequence goes on in the next shard
    for nodes in reversed(by_level):
        parent = trie.check[nodes]
        saved[nodes] += (n_convs[nodes] - ~earlier[nodes]) * size[nodes]
        n_leaves[nodes] += n_children[nodes] == 0
        if parent[0] >= 0:
            np.add.at(n_children, parent, 1)
            np.add.at(n_leaves, parent, n_leaves[nodes])
            np.add.at(saved, parent, saved[nodes])
    for child in trails[0][1:shared[0] + 1]:
        n_children[trie.check[child]] -= 1

    keys: dict[int, bytes] = {}
    for trail, n, i in zip(trails, shared, (0, len(lengths) - 1), strict=True):
        digest, path = hashlib.sha256(), paths["path"][i].as_py() if n >= 0 else b""
        for d, node_at in enumerate(trail[:n + 1]):
            digest.update(path[(d - 1) * WIDTH:d * WIDTH] if d else b"")
            keys[node_at] = digest.copy().digest()
    nodes = np.concatenate(by_level)
    parent = trie.check[nodes]
    key, parent_key = ([keys.get(i) for i in own.tolist()] for own in (nodes, parent))
    known = np.array([k is None for k in parent_key]) & (parent >= 0)
    columns = {"key": key, "parent_key": parent_key, "conv_id": smallest[nodes], "depth": at_depth[nodes],
               "parent_conv_id": pa.array(smallest[parent], mask=~known), "n_convs": n_convs[nodes], "n_children": n_children[nodes],
               "n_leaves": n_leaves[nodes], "saved_tokens": saved[nodes], "ending": pa.array(ending[nodes], mask=passed[nodes])}
    return pa.table({name: pa.array(columns[name], kind) for name, kind in NODE.items()})


def turn_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may add
    conversations without turns. A node has ``conv_id``, its smallest member, ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below it or itself,
    ``saved_tokens``, the characters of turns below it or its own that members repeat, and
    ``ending``, the smallest conversation that ends there. The second table has each
    ``conv_id`` with its ``ending``.
    """
    paths = written(sequences(turns, conv_ids), "paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("sizes").alias("sizes"))
    shards = written(distinct.repartitionByRange(max(1, -(-total // SHARD_TURNS)), "path").withColumn("shard", F.spark_partition_id()), "shards")
    in_order = Window.orderBy("shard")
    edges = (shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))

    def run(own: pa.Table, edge: pa.Table) -> pa.Table:
        return _shard_nodes(own, edge["before"][0].as_py(), edge["after"][0].as_py())

    kinds = {pa.binary(): "binary", pa.int64(): "long"}
    nodes = written(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(run, ", ".join(f"{n} {kinds[k]}" for n, k in NODE.items())), "nodes")
    edge_nodes = written(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in SUMS], F.min("ending").alias("ending")), "edges")
    everything = nodes.where("key is null").unionByName(edge_nodes)
    above = edge_nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = (everything.where("parent_key is not null").join(growing(above), "parent_key")
             .withColumn("parent_conv_id", F.col("above")).drop("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ending"]
    endings = paths.select("conv_id", "path").join(growing(shards.select("path", F.col("conv_id").alias("ending"))), "path").select("conv_id", "ending")
    return everything.where("parent_key is null").select(columns).unionByName(below.select(columns)), endings


def ending_digests(endings: DataFrame) -> DataFrame:
    """``(ending, ends_sha256)``: the SHA-256 of the ids that end at a node, in order and
    joined by commas. Ids are joined in blocks first, and a task streams the blocks."""
    blocks = (endings.groupBy("ending", F.shiftright("conv_id", 12).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        row = lambda ids, digests: pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["ending", "ends_sha256"])
        for batch in batches:
            done: list[tuple[int, str]] = []
            for ending, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if ending == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = ending, hashlib.sha256(ids.encode())
            yield row(*(zip(*done, strict=True) if done else ([], [])))
        if last is not None:
            yield row([last], [digest.hexdigest()])

    return (blocks.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "ids")
            .mapInArrow(run, "ending long, ends_sha256 string"))


def tree_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree with a digest of the conversations that end at each."""
    nodes, endings = turn_tree(turns, conv_ids)
    ended = nodes.where("ending is not null").join(growing(ending_digests(endings)), "ending")
    passed = nodes.where("ending is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return ended.unionByName(passed, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", *SUMS[:2], "n_leaves", "saved_tokens", "ends_sha256")
