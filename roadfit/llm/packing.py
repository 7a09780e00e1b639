"""Packing token streams into training sequences that keep the mixture of sources.

The documents of a source form a queue of tokens. Sources are served by deficit round
robin: each earns credit in proportion to its tokens, gives one quantum of tokens whenever
its credit covers it, and carries the rest of its credit on. So every stretch of sequences
has the sources in their target proportions, up to one quantum of each.

The credits of a source depend only on its size, so the turn at which quantum ``j`` of
``n`` is served is known without serving the others: at the share (j + 1/2) / n of the
whole schedule. The schedule is cut into blocks of turns that are ordered separately, and
credit passes from block to block, and from partition to partition, by this formula. The
last tokens of each source, less than a quantum, follow at the end. Only the last sequence
is not full.

Defined cases: a null or empty text is the end token alone. A null source is a source of
its own. Repeated rows are packed once each. An empty table gives no pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.llm.tables import read_table, written
from roadfit.llm.tokens import encoder, token_ids, vocabulary

LENGTH = 1024
#: Tokens that a source gives when its turn comes; divides LENGTH.
QUANTUM = 256
#: Turns that are ordered in one task.
BLOCK_TURNS = 16_384
END = 0
#: Text bytes per batch of encoded documents.
BATCH_BYTES = 1 << 20
#: Documents that are cut into pieces at once.
CUT_ROWS = 512


def token_streams(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(part, before, doc_id, source, n, ids)``: each document's ids with the end token.

    ``before`` counts the tokens of the same source ahead of it in the same task, ``part``.
    Ids are little-endian, of two bytes if the vocabulary allows.
    """
    ranks = vocabulary(docs.sparkSession, ranks_path)

    def run(batches):
        kind = np.dtype("<u2" if encoder(ranks.value).n_vocab < 1 << 16 else "<u4")
        part, ahead = TaskContext.get().partitionId(), {}
        for batch in batches:
            step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
            for rows in (batch.slice(i, step) for i in range(0, len(batch), step)):
                before, sizes, ids = [], [], []
                for source, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                    own = np.append(token_ids(ranks.value, text), END).astype(kind)
                    before.append(ahead.get(source, 0))
                    ahead[source] = before[-1] + len(own)
                    sizes.append(len(own))
                    ids.append(own.tobytes())
                yield pa.record_batch([pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), rows.column(0), rows.column(1),
                                       pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["part", "before", "doc_id", "source", "n", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "part int, before long, doc_id long, source string, n long, ids binary")


def _cut(streams: DataFrame) -> DataFrame:
    """Pieces of documents, cut where a quantum ends and, in a source's last tokens, where a sequence ends."""
    names = ["doc_id", "start", "length", "doc_tokens", "source", "turn", "within", "ids"]

    def run(batches):
        for rows in (batch.slice(i, CUT_ROWS) for batch in batches for i in range(0, len(batch), CUT_ROWS)):
            out = {name: [] for name in names}
            for row in rows.to_pylist():
                ids, width = row["ids"], len(row["ids"]) // row["n"]
                at, end, full = row["at"], row["at"] + row["n"], row["turns"] * QUANTUM
                while at < end:
                    if at < full:
                        turn, within, room = at // QUANTUM, at % QUANTUM, QUANTUM - at % QUANTUM
                    else:  # ``tail`` is where the source's last tokens start in the packed whole
                        turn, within = None, row["tail"] + at - full
                        room = LENGTH - within % LENGTH
                    length, start = min(room, end - at), at - row["at"]
                    values = (row["doc_id"], start, length, row["n"], row["source"], turn, within, ids[start * width:(start + length) * width])
                    for name, value in zip(names, values, strict=True):
                        out[name].append(value)
                    at += length
            types = dict.fromkeys(names, pa.int64()) | {"source": pa.string(), "ids": pa.binary()}
            yield pa.record_batch([pa.array(out[name], types[name]) for name in names], names=names)

    return streams.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, source string, turn long, within long, ids binary")


def pack(docs: DataFrame, ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their sequence and their place in it.

    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source)``, and with
    ``with_ids`` each piece's ids as little-endian 32-bit integers. The ids move to their
    sequences either way, and the checksums are taken there.
    """
    streams = written(token_streams(docs, ranks_path), "tokens")
    parts = streams.groupBy("part", "source").agg(F.sum("n").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("ahead", F.coalesce(ahead, F.lit(0)))
    sources = (parts.groupBy("source").agg(F.sum("n").alias("total")).withColumn("turns", F.floor(F.col("total") / QUANTUM))
               .withColumn("rest", F.col("total") - F.col("turns") * QUANTUM))
    earlier = F.sum("rest").over(Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
    sources = written(sources.withColumn("tail", F.coalesce(earlier, F.lit(0)) + F.sum("turns").over(Window.partitionBy()) * QUANTUM), "sources")
    all_turns = sources.agg(F.sum("turns")).first()[0] or 0
    places = written(parts.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                     .select(F.col("part").alias("p"), F.col("source").alias("s"), "ahead", "turns", "tail"), "places")
    placed = (streams.join(places, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
              .select("doc_id", "source", "n", "ids", (F.col("ahead") + F.col("before")).alias("at"), "turns", "tail"))
    pieces = _cut(placed)

    blocks = -(-all_turns // BLOCK_TURNS) or 1
    turns = sources.select(F.col("source").alias("s"), "turns")
    share = (F.col("turn") + 0.5) / F.col("turns")
    block = F.least(F.floor(share * blocks), F.lit(blocks - 1)).cast("long")
    served = (pieces.where("turn is not null").join(turns, F.col("source").eqNullSafe(F.col("s"))).withColumn("share", share)
              .withColumn("block", block))
    # How many turns a block has follows from the sources alone. A large source counts in parts.
    first_turns = F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1, F.lit(BLOCK_TURNS).cast("long")))
    own_turns = F.explode(F.sequence("first", F.least(F.col("first") + BLOCK_TURNS, "turns") - 1))
    every_turn = turns.where("turns > 0").select("turns", first_turns.alias("first")).select("turns", own_turns.alias("turn"))
    sizes = every_turn.groupBy(block.alias("block")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.select("block", F.coalesce(earlier, F.lit(0)).alias("first"))
    turn = F.dense_rank().over(Window.partitionBy("block").orderBy("share", "source")) - 1
    served = served.withColumn("own", turn).join(first, "block").withColumn("position", (F.col("first") + F.col("own")) * QUANTUM + F.col("within"))
    columns = ["doc_id", "start", "length", "doc_tokens", "source", "position", "ids"]
    packed = served.select(columns).unionByName(pieces.where("turn is null").withColumn("position", F.col("within")).select(columns))
    # Two-byte ids are widened only here, so that half the bytes move.
    wide = F.unhex(F.regexp_replace(F.hex("ids"), "(....)", "$10000"))
    packed = packed.withColumn("ids", F.when(F.octet_length("ids") == 2 * F.col("length"), wide).otherwise(F.col("ids")))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "source", *(["ids"] if with_ids else []),
                         F.floor(F.col("position") / LENGTH).alias("sequence_id"), (F.col("position") % LENGTH).alias("offset"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, source_dir, "documents"))
