"""Near-duplicate texts: an exact Jaccard join of word shingles through count vectors.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at
least ``percent`` / 100. The join loses no link and lists no group's pairs exhaustively:

1. *Equal sets.* A text's set of shingle hashes gets a 64-bit fingerprint. Texts with
   equal sets are one node from here on, so thousands of copies cost no more than one.
2. *Blocks.* Shingles are hashed into groups. Similar sets differ in at most ``d``
   shingles, which spoil at most ``d`` groups, so with more than ``d`` groups at least
   one group holds the same shingles in both. Each group's content is a key, and only
   nodes that share a key can be linked. Sets are compared within size bands, and ``d``
   follows from the band.
3. *Stars.* Each node is tried with the least and the greatest node of its blocks. That is
   linear in the number of keys and links nearly every group of copies.
4. *Count-vector R-tree.* In blocks that still hold several components, the numbers of
   shingles per group are points of an R-tree. The summed coordinate minima of two points
   (or of a point and a box) bound the overlap from above, so most pairs and whole
   subtrees fall away. Pairs within a component are not looked at again.
5. *Verification.* The same bound from finer vectors, with an axis for each shingle or so,
   leaves few pairs that are not links. These are compared by their full shingle sets.

Defined cases: a null or empty text, or one without words, has no shingles and is linked
with nothing; a text with fewer words than a shingle has its whole word sequence as its
only shingle. Repeated rows belong together like other copies. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.llm.components import connected_components
from roadfit.llm.hashing import U64, distinct, mix, ngrams, pieces, utf8, words
from roadfit.llm.tables import ROW_KEY, growing, read_table, with_row_keys, without_rows, written

#: Coordinates of a count vector.
AXES = 128
#: Points of a leaf, and children of a split, in the R-tree.
LEAF = 32
#: Nodes of a block that one search holds in memory; larger blocks are searched tile by tile.
TILE = 4096
#: Keys that a node carries to tell in which block a pair is reported.
CARRIED = 16
#: Bits of a membership filter: at most 32 MB, whatever the number of keys.
MOST_BITS = 1 << 28


class Bands:
    """Size bands of shingle sets, with the number of groups that each band needs."""

    def __init__(self, percent: int):
        if not 67 <= percent <= 100:
            raise ValueError("percent must lie between 67 and 100")
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
        self.percent, self.edges = percent, np.array(edges)
        #: The most shingles in which two similar sets can differ, if the larger is in the band.
        self.differ = 2 * (self.edges[1:] - 1) * (100 - percent) // (100 + percent)
        least = self.edges[:-1] * percent / 100
        groups = np.zeros(len(self.differ), np.int64)
        for share in np.arange(3, 1, -0.02):  # so few groups that enough of them are not empty
            m = np.ceil(share * (self.differ + 1)) + 2
            empty = m * np.exp(-least / m)
            groups = np.where(m - empty - 2 * np.sqrt(empty) > self.differ + 1, m, groups).astype(np.int64)
        self.groups = np.where(self.differ > 0, np.where(groups > 0, groups, 2 * self.differ + 3), 0)

    def keys(self, shingles: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block keys of the rows' sorted shingle sets, and the row of each key."""
        sizes = np.diff(ends)
        own = np.searchsorted(self.edges, sizes, "right") - 1
        keys, rows = [], []
        for band, used in ((own, sizes > 0), (own + 1, (sizes > 0) & (sizes * 100 >= self.percent * self.edges[own + 1]))):
            groups = np.where(used, self.groups[np.maximum(band, 0)], 0)
            row = np.repeat(np.arange(len(sizes)), np.where(groups > 0, sizes, 0))
            chosen = shingles[np.repeat(groups > 0, sizes)]
            if not len(row):
                continue
            # Shingles are sorted, so those of a group follow each other.
            group = ((chosen >> U64(11)) * (groups[row] / 2.0**53)).astype(np.int64)
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (group[1:] != group[:-1])
            first = np.flatnonzero(new)
            place = (group[first].astype(U64) << U64(8)) + band[row[first]].astype(U64)
            keys.append(mix(np.add.reduceat(mix(chosen), first) + mix(place)))
            rows.append(row[first])
            # Rows with so many empty groups that only an empty one may be shared name those too.
            filled = np.bincount(row[first], minlength=len(sizes))
            for i in np.flatnonzero((groups > 0) & (filled <= self.differ[np.maximum(band, 0)])):
                empty = np.setdiff1d(np.arange(groups[i]), group[first][row[first] == i])
                keys.append(mix(~mix((empty.astype(U64) << U64(8)) + U64(band[i]))))
                rows.append(np.full(len(empty), i))
        return (np.concatenate(keys), np.concatenate(rows)) if keys else (np.zeros(0, U64), np.zeros(0, np.int64))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges of a batch ``(id, text)`` with their shingle sets, offsets and fingerprints."""
    data, offsets = utf8(batch.column(1))
    for a, b in pieces(offsets):
        shingles, ends = distinct(*ngrams(*words(data, offsets[a:b + 1]), size))
        sizes = np.diff(ends)
        node = np.zeros(b - a, U64)
        if len(shingles):
            node[sizes > 0] = np.add.reduceat(mix(~shingles), ends[:-1][sizes > 0])
        yield a, b, shingles, ends, mix(node + sizes.astype(U64))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64, copy=False) if values.dtype != U64 else values.view(np.int64))


def _nodes(texts: DataFrame, size: int) -> DataFrame:
    """``(id, node, n_shingles)`` for each row; equal sets have equal nodes."""
    def run(batches):
        for batch in batches:
            for a, b, _, ends, node in _sets(batch, size):
                yield pa.record_batch([batch.column(0)[a:b], _longs(node), _longs(np.diff(ends))],
                                      names=["id", "node", "n_shingles"])
    return texts.mapInArrow(run, "id long, node long, n_shingles long")


class Filter:
    """A fixed-size set of hashes that tasks use to leave out rows before a join.

    It may let rows pass that are not in the set; the join that follows is exact.
    """

    def __init__(self, rows: DataFrame, column: str):
        bits = 1 << min(28, max(16, (16 * rows.count()).bit_length()))
        place = F.pmod(F.col(column), F.lit(min(bits, MOST_BITS)))
        found = (rows.select(place.alias("p")).groupBy(F.shiftright("p", 6).cast("int").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("bits")).toArrow())
        table = np.zeros(min(bits, MOST_BITS) >> 6, np.int64)
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.last = U64(min(bits, MOST_BITS) - 1)
        self.shared = rows.sparkSession.sparkContext.broadcast(table.view(U64))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        place = values & self.last
        return (self.shared.value[place >> U64(6)] >> (place & U64(63))) & U64(1) == 1


def _keys(texts: DataFrame, size: int, bands: Bands, wanted: Filter | None = None) -> DataFrame:
    """``(key, node)``: the blocks of each row."""
    def run(batches):
        for batch in batches:
            for _, _, shingles, ends, node in _sets(batch, size):
                keys, rows = bands.keys(shingles, ends)
                if wanted:
                    hit = wanted(keys)
                    keys, rows = keys[hit], rows[hit]
                yield pa.record_batch([_longs(keys), _longs(node[rows])], names=["key", "node"])
    return texts.mapInArrow(run, "key long, node long")


def fine_vector(shingles: np.ndarray) -> bytes:
    """Numbers of shingles on at least as many axes as there are shingles, compressed."""
    axes = _fine_axes(len(shingles))
    counts = np.bincount((shingles & U64(axes - 1)).astype(np.int64), minlength=axes)
    return zlib.compress(counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1)


def _fine_axes(size: int) -> int:
    return max(AXES, 1 << (size - 1).bit_length())


def most_common(a: bytes, size_a: int, b: bytes, size_b: int) -> int:
    """The most shingles that two sets can share by their fine vectors.

    Axes are the low bits of a shingle, so a longer vector is folded to the length of the
    shorter one.
    """
    vectors = []
    for packed, size in ((a, size_a), (b, size_b)):
        raw = zlib.decompress(packed)
        vectors.append(np.frombuffer(raw, f"u{len(raw) // _fine_axes(size)}"))
    axes = min(map(len, vectors))
    return int(np.minimum(*(v.reshape(-1, axes).sum(axis=0, dtype=np.int64) for v in vectors)).sum())


def _points(texts: DataFrame, size: int, wanted: DataFrame, sets: bool) -> DataFrame:
    """``(node, size, values)`` of the ``wanted (node)``: their shingle ``sets``, or else their
    count vectors, with the ``fine`` ones beside them.

    Only wanted rows leave the tasks, so sets are moved for the few nodes that need them.
    """
    asked = Filter(wanted, "node")

    def run(batches):
        for batch in batches:
            for _, _, shingles, ends, node in _sets(batch, size):
                all_sizes = np.diff(ends)
                chosen = asked(node) & (all_sizes > 0)
                if not chosen.any():
                    continue
                sizes, values = all_sizes[chosen], shingles[np.repeat(chosen, all_sizes)]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                fine = []
                if not sets:
                    fine = [pa.array([fine_vector(values[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]
                    axis = (values & U64(AXES - 1)).astype(np.int64) + AXES * np.repeat(np.arange(len(sizes)), sizes)
                    values, offsets = np.bincount(axis, minlength=AXES * len(sizes)), AXES * np.arange(len(sizes) + 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), _longs(values))
                yield pa.record_batch([_longs(node[chosen]), _longs(sizes), lists, *fine], names=names)

    names = ["node", "size", "values"] + ([] if sets else ["fine"])
    found = texts.mapInArrow(run, "node long, size long, values array<long>" + ("" if sets else ", fine binary"))
    return written(found.join(growing(wanted), "node", "left_semi").dropDuplicates(["node"]), "points")


def _similar(overlap: Column, sizes: Column, percent: int) -> Column:
    """overlap / (sizes - overlap) >= percent / 100, in whole numbers."""
    return overlap * (100 + percent) >= sizes * percent


def _possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that may be similar by their count vectors."""
    for side in "ab":
        pairs = pairs.join(points.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                         F.col("values").alias(f"counts_{side}")), side)
    minima = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.where(_similar(minima, F.col("size_a") + F.col("size_b"), percent)).select("a", "b")


def _likely(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that may be similar by their fine vectors."""
    for side in "ab":
        pairs = pairs.join(growing(points.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                                 F.col("fine").alias(f"fine_{side}"))), side)

    def run(batches):
        for batch in batches:
            sizes = [batch[f"size_{side}"].to_pylist() for side in "ab"]
            rows = zip(batch["fine_a"], sizes[0], batch["fine_b"], sizes[1], strict=True)
            near = [most_common(x.as_py(), n, y.as_py(), m) * (100 + percent) >= (n + m) * percent for x, n, y, m in rows]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return pairs.mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, points: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar by their whole sets."""
    pairs = written(_likely(written(pairs, "pairs"), points, percent), "likely")
    if pairs.isEmpty():
        return pairs
    nodes = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted")
    sets = _points(texts, size, nodes, sets=True)
    for side in "ab":
        pairs = pairs.join(growing(sets.select(F.col("node").alias(side), F.col("values").alias(f"set_{side}"))), side)
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    similar = _similar(common, (F.size("set_a") + F.size("set_b")).cast("long"), percent)
    return written(pairs.where(similar).select("a", "b"), "links")


class CountTree:
    """An R-tree over count vectors that finds pairs whose overlap may be large enough."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.counts, self.sizes, self.percent = counts, sizes, percent
        self.root = self._pack(np.arange(len(sizes)))

    def _pack(self, rows: np.ndarray) -> tuple:
        own = self.counts[rows]
        children = None
        if len(rows) > LEAF:  # halve along the axis of the largest spread
            order = np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")
            children = [self._pack(part) for part in np.array_split(rows[order], 2)]
        return own.max(axis=0), self.sizes[rows].min(), rows, children

    def _enough(self, minima: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return minima * (100 + self.percent) >= sizes * self.percent

    def search(self, counts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs (query, point of the tree) that the bound lets pass."""
        open_nodes = [(self.root, np.arange(len(sizes)))]
        while open_nodes:
            (most, least, rows, children), asked = open_nodes.pop()
            asked = asked[self._enough(np.minimum(counts[asked], most).sum(axis=1), sizes[asked] + least)]
            if not len(asked):
                continue
            if children:
                open_nodes += [(child, asked) for child in children]
                continue
            for row in rows:
                near = self._enough(np.minimum(counts[asked], self.counts[row]).sum(axis=1), sizes[asked] + self.sizes[row])
                yield asked[near], np.full(int(near.sum()), row)


def _search_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components within the blocks that the R-tree lets pass.

    ``blocks`` has a row for each node and tile of a block. A pair that shares several
    blocks is reported in the one with the least key, as far as the carried keys tell.
    """
    def pairs(rows: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        block = pa.concat_tables(rows).combine_chunks()
        column = lambda name: block[name].to_numpy()
        node, component, tile, size = column("node"), column("component"), column("tile"), column("size")
        counts = np.asarray(block["counts"].combine_chunks().flatten()).reshape(-1, AXES)
        carried = block["carried"].to_pylist() if len(node) > 1 else []
        key, low, high = (block[x][0].as_py() for x in ("key", "low", "high"))
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        if not len(left) or not len(right):
            return
        a, b = [], []
        for asked, found in CountTree(counts[left], size[left], percent).search(counts[right], size[right]):
            x, y = left[found], right[asked]
            apart = (component[x] != component[y]) & ((low != high) | (node[x] < node[y]))
            for i, j in zip(x[apart].tolist(), y[apart].tolist(), strict=True):
                if min(set(carried[i]).intersection(carried[j]), default=key) >= key:
                    a.append(node[i])
                    b.append(node[j])
        if a:
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches):
        held, last = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            names = np.stack([table[x].to_numpy() for x in ("key", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if last is not None and tuple(names[start]) != last:
                    yield from pairs(held)
                    held = []
                last = tuple(names[start])
                held.append(table.slice(start, end - start))
        if held:
            yield from pairs(held)

    order = ["key", "low", "high"]
    return blocks.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long")


def _open_blocks(members: DataFrame, components: DataFrame, points: DataFrame) -> DataFrame:
    """Blocks of more than three nodes that still hold several components, dealt into tiles.

    In smaller blocks every pair has been tried with the least or the greatest node.
    """
    known = (members.select("key", "node").join(components, "node", "left")
             .select("key", "node", F.coalesce("component", "node").alias("component")))
    mixed = (known.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
             .where("n > 3 and x != y").select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    rows = written(known.join(mixed, "key"), "blocks")
    carried = rows.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, CARRIED).alias("carried"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (rows.withColumn("tile", tile).withColumn("other", other)
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .drop("tiles", "other").join(carried, "node").join(points.select("node", "size", F.col("values").alias("counts")), "node"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id that links lead to, the row's own included. Two texts
    link when the Jaccard similarity of their sets of ``size``-word shingles reaches
    ``percent`` / 100. A row with a null id keeps it and gets its group's component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    bands = Bands(percent)
    nodes = written(_nodes(texts, size), "nodes")
    repeated = written(_keys(texts, size, bands).groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                       .where("low != high"), "keys")
    members = written(_keys(texts, size, bands, Filter(repeated, "key")).distinct().join(repeated, "key"), "members")
    wanted = written(members.select("node").distinct(), "wanted")
    points = _points(texts, size, wanted, sets=False)
    stars = (members.select("node", F.explode(F.array("low", "high")).alias("b")).where("node != b")
             .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
    links = _verified(_possible(stars, points, percent), points, texts, size, percent)
    components = written(connected_components(links), "components")
    rest = _search_blocks(_open_blocks(members, components, points), percent).distinct()
    more = _verified(rest, points, texts, size, percent)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    labelled = written(nodes.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("least"))
                       .join(components, "node", "left")
                       .select("node", "least", F.coalesce("component", "node").alias("component")), "labels")
    named = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = labelled.join(named, "component").select("node", "component_id")
    return (nodes.join(by_node, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: sets of 4-word shingles at least 85 % alike."""
    return similar_groups(read_table(spark, source_dir, "documents"), size=4, percent=85)


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of every group of near duplicates, whatever their ids.

    Rows without words belong to no group and stay.
    """
    keyed = with_row_keys(docs)
    return without_rows(keyed, similar_groups(keyed, size, percent, id_column=ROW_KEY).where(f"{ROW_KEY} != component_id"))
