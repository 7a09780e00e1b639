"""Exact duplicates through a minimal perfect hash index of known texts.

Every distinct text is known by its SHA-256 digest. The digests are dealt into shards,
and each shard is one row that holds a minimal perfect hash: it maps ``n`` digests to the
slots 0 to n - 1 without a collision and costs a few bits for each. A slot holds the full
digest, the id of the row that stays and the number of equal rows. A digest that is not in
the index also lands in some slot, and the comparison of the full digest tells it apart.

An index written once serves later loads: a text found in it repeats an earlier one. Texts
that are not in it are grouped among themselves, by an index of their own.

Defined cases: a null text counts as empty. Of equal texts the row with the largest id
stays; rows that share that id all do. A null id never stays if an equal text has an id.
Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.llm.hashing import U64, mix
from roadfit.llm.tables import ROW_KEY, read_table, text_or_empty, with_row_keys, without_rows, written

#: Digests in a shard, on average: about 400 KB.
SHARD_DIGESTS = 8192
#: Rows that one shard answers in one task; a shard asked for more is copied.
SHARD_ROWS = 200_000
SLOTS = "levels array<int>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"


class PerfectHash:
    """A minimal perfect hash over 32-byte digests, kept as one bit array for each level.

    On each level the digests still left are thrown at twice as many places. Those alone
    in their place are done, and the others go on to the next level. A digest's slot is the
    number of places taken before its own.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.before = np.cumsum(bits) - bits

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        x = mix(digests[:, 0] + U64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        for k in (1, 2, 3):
            x = mix(x ^ digests[:, k])
        return (x % U64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(digests):
            size = 2 * len(digests) + 1
            place = cls._place(digests, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            digests = digests[~alone[place]]
        return cls(levels, np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; any slot or -1 for one that is not in the index."""
        slots, left, start = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, size in enumerate(self.levels):
            place = start + self._place(digests[left], level, size)
            hit = self.bits[place]
            slots[left[hit]] = self.before[place[hit]]
            left, start = left[~hit], start + size
        return slots


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), U64).reshape(-1, 4)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, digest)`` for every row."""
    text = text_or_empty(text_column).cast("string")
    return docs.select(F.col(id_column).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def build_index(rows: DataFrame) -> DataFrame:
    """An index of the distinct digests of ``rows (id, digest)``, one row for each shard."""
    known = written(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "digests")
    shards = max(1, -(-known.count() // SHARD_DIGESTS))

    def pack(shard: int, table: pa.Table) -> pa.RecordBatch:
        digests = _digests(table["digest"])
        perfect = PerfectHash.build(digests)
        order = np.argsort(perfect.slots(digests))
        sizes = table["group_size"].to_numpy()[order]
        return pa.RecordBatch.from_pylist([{
            "shards": shards, "shard": shard, "asked": int(sizes.sum()), "levels": perfect.levels,
            "bits": np.packbits(perfect.bits).tobytes(), "digests": digests[order].tobytes(),
            "keep_ids": table["keep_id"].take(pa.array(order)).to_pylist(), "group_sizes": sizes.tolist(),
        }], schema=pa.schema([("shards", pa.int32()), ("shard", pa.int32()), ("asked", pa.int64()), ("levels", pa.list_(pa.int32())),
                              ("bits", pa.binary()), ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())),
                              ("group_sizes", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            shard = table["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                if held and held[0]["shard"][0].as_py() != shard[start]:
                    yield pack(held[0]["shard"][0].as_py(), pa.concat_tables(held))
                    held = []
                held.append(table.slice(start, end - start))
        if held:
            yield pack(held[0]["shard"][0].as_py(), pa.concat_tables(held))

    dealt = known.withColumn("shard", _shard(shards)).repartition("shard").sortWithinPartitions("shard")
    return written(dealt.mapInArrow(run, f"shards int, shard int, asked long, {SLOTS}"), "index")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``(id, digest, keep_id, group_size)``: what the index knows of each row, else null.

    The shard's row and the rows that ask it meet in one task, the shard first, so a task
    holds one shard and streams the rest. A shard that a hot text is asked of is copied, and
    its rows are dealt among the copies.
    """
    first = index.select("shards").first()
    if first is None:
        return rows.select("id", "digest", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    asked = rows.select("id", "digest", _shard(first[0]).alias("shard"))
    copies = written(asked.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("copies")).where("copies > 1"),
                     "copies")
    share = lambda df: df.join(copies, "shard", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    shards = share(index).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    asked = share(asked).withColumn("copy", F.pmod(F.xxhash64("id", F.lit(1)), F.col("copies")).cast("int"))
    both = (shards.drop("shards", "asked", "copies").unionByName(asked.drop("copies"), allowMissingColumns=True)
            .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("levels").isNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            heads = np.flatnonzero(table["levels"].is_valid().to_numpy()).tolist()
            for start, end in zip([-1, *heads], [*heads, len(table)], strict=True):
                if start >= 0:
                    row = table.slice(start, 1).to_pylist()[0]
                    n = sum(row["levels"])
                    perfect = PerfectHash(row["levels"], np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=n).astype(bool))
                    shard = (perfect, np.frombuffer(row["digests"], U64).reshape(-1, 4), pa.array(row["keep_ids"], pa.int64()),
                             pa.array(row["group_sizes"], pa.int64()))
                part = table.slice(start + 1, end - start - 1)
                if not len(part):
                    continue
                if shard is None:
                    found = pa.nulls(len(part), pa.int64())
                    keep, sizes = found, found
                else:
                    perfect, digests, keep_ids, group_sizes = shard
                    own = _digests(part["digest"])
                    slots = perfect.slots(own)
                    same = (slots >= 0) & (digests[slots] == own).all(axis=1)
                    found = pa.array(slots, mask=~same)
                    keep, sizes = keep_ids.take(found), group_sizes.take(found)
                columns = [part["id"].combine_chunks(), part["digest"].combine_chunks(), keep, sizes]
                yield pa.record_batch(columns, names=["id", "digest", "keep_id", "group_size"])

    return both.select("shard", "copy", "id", "digest", "levels", "bits", "digests", "keep_ids", "group_sizes").mapInArrow(
        run, "id long, digest binary, keep_id long, group_size long")


def exact_copies(docs: DataFrame, history: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """For every row its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    With ``history``, an index of earlier loads, a text found there repeats the earlier row
    and is not kept. The other texts form groups of their own.
    """
    rows = fingerprints(docs, id_column, text_column)
    if history is None:
        found = look_up(rows, build_index(rows)).withColumn("earlier", F.lit(False))
    else:
        seen = written(look_up(rows, history), "seen")
        new = seen.where("group_size is null").select("id", "digest")
        found = (seen.where("group_size is not null").withColumn("earlier", F.lit(True))
                 .unionByName(look_up(new, build_index(new)).withColumn("earlier", F.lit(False))))
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("earlier")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_table(spark, source_dir, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of equal texts, whatever their ids."""
    keyed = with_row_keys(docs)
    return without_rows(keyed, exact_copies(keyed, id_column=ROW_KEY).where("not kept"))
