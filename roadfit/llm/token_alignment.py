"""Alignment of two tokenizers' tokens over the same texts.

The first tokenizer is a byte-level BPE, the second a SentencePiece model. Two tokens are
linked where their byte ranges overlap, and byte offsets at which tokens of both end cut a
text into groups. Both tokenizers see the text with a space in front.

The token ends of many texts, one behind the other, are two sorted lists. Merging them is
cut into pieces of equal work whatever the length of the texts: a binary search along each
diagonal of the merge finds where both lists stand after that many ends. Every piece gives
its links on its own, and groups that cross pieces are put together from the common ends.

How many texts link a pair of ids is counted over the whole corpus. Chunks of texts count
their distinct pairs first, so a frequent pair moves once for each chunk, and meet the
corpus-wide counts again chunk by chunk. Every text and every few thousand pairs are a row
of their own: Spark holds many rows at once when it writes, reads and sorts, so a row for a
whole chunk would let the memory of a task grow with the corpus.

Defined cases: texts that are null or empty, or that the joined tokens of either tokenizer
do not give back byte for byte, have no tokens and count nothing. Repeated rows and null
ids are texts of their own. Extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.llm.tables import growing, read_table, written
from roadfit.llm.tokens import encoder, token_ids, vocabulary

#: Text bytes whose links are counted together.
CHUNK_BYTES = 4 << 20
#: Distinct id pairs of a chunk that stand in one row.
PAIRS = 4096
#: Token ends that one piece merges.
PIECE = 1 << 18
#: Characters of a text that the second tokenizer gets at once.
PART = 1 << 20


@functools.lru_cache(maxsize=2)
def piece_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes of each of its tokens."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = (pieces.id_to_piece(i) for i in range(pieces.vocab_size()))
    return pieces, [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def _piece_ids(pieces: sentencepiece.SentencePieceProcessor, text: str) -> list[int]:
    """The ids of ``text``. A token has spaces only in front, so a long text may be cut at a
    space between two words, which the model then puts back."""
    ids, start = [], 0
    while len(text) - start > PART:
        cut = text.find(" ", start + PART)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 == len(text):
            break
        ids += pieces.encode(text[start:cut], num_threads=1)
        start = cut + 1
    return ids + pieces.encode(text[start:], num_threads=1)


def split_merge(a: np.ndarray, b: np.ndarray, work: int) -> Iterator[tuple[slice, slice]]:
    """Cut the merge of two sorted lists into pieces of ``work`` entries; equal entries stay together."""
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    other = diagonals - low
    parted = (low > 0) & (other < len(b)) & (a[np.maximum(low - 1, 0)] == b[np.minimum(other, len(b) - 1)])
    other = other + parted
    for k in range(len(diagonals) - 1):
        yield slice(low[k], low[k + 1]), slice(other[k], other[k + 1])


def links(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of linked tokens in ``a`` and ``b``, the sorted ends of both tokenizers'
    tokens, and whether both tokens of a link end together. Every end closes one link."""
    found = []
    for x, y in split_merge(a, b, work) if len(a) else ():
        ends = np.union1d(a[x], b[y])
        i, j = x.start + np.searchsorted(a[x], ends), y.start + np.searchsorted(b[y], ends)
        found.append((i, j, a[i] == b[j]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))


def _written_ids(vocabulary_size: int, within: str, last: str) -> np.ndarray:
    """The digits of every id and a mark behind it, as rows of bytes padded with zeros: first
    for ids within a group, then for a group's last id."""
    return np.array([f"{i}{mark}".encode() for mark in (within, last) for i in range(vocabulary_size)]).view(np.uint8).reshape(2 * vocabulary_size, -1)


@functools.lru_cache(maxsize=2)
def _tables(ranks: bytes, model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The byte lengths of both vocabularies, and how their ids are written in groups."""
    first, pieces = encoder(ranks), piece_model(model)[1]
    size = max(first.n_vocab, len(pieces))
    return (np.array([len(first.decode_single_token_bytes(i)) for i in range(first.n_vocab)]), np.array([len(p) for p in pieces]),
            np.concatenate([_written_ids(size, ",", "|"), _written_ids(size, ",", ";")]), size)


def _aligned(chunk: int, doc_ids: list[int | None], texts: list[str], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """One chunk: what is known of each text alone with its distinct id pairs, then the chunk's pairs."""
    pieces, piece_bytes = piece_model(model)
    a_lengths, b_lengths, marks, size = _tables(ranks, model)
    a_ids, b_ids = [], []
    for text in texts:
        b = _piece_ids(pieces, text) if text else []
        whole = bool(text) and b"".join([piece_bytes[i] for i in b]) == b" " + text.encode()
        a_ids.append(token_ids(ranks, " " + text, special=False) if whole else np.zeros(0, np.uint32))
        b_ids.append(np.array(b if whole else [], np.uint32))
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
    a, b = (np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
    i, j, common = links(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
    doc = np.repeat(np.arange(len(texts)), n_a)[i]
    n_links, n_groups = np.bincount(doc, minlength=len(texts)), np.bincount(doc[common], minlength=len(texts))

    # In the written groups, a token of ``a`` stands behind all tokens of ``b`` in earlier groups.
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[i[common]] = b_last[j[common]] = True
    b_before = np.concatenate([[0], j[common] + 1])
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + b_before[a_group]] = a + a_last * size
    order[np.arange(len(b)) + (i[common] + 1)[b_group]] = b + (2 + b_last) * size
    hashes, start = [], 0
    for n in (n_a + n_b).tolist():
        own = marks[order[start:start + n]].ravel()
        hashes.append(hashlib.sha256(own[own > 0].tobytes()[:-1]).hexdigest() if n else "")
        start += n

    # Distinct pairs of each text, then of the chunk.
    in_text, times = np.unique((doc * size + a[i]) * size + b[j], return_counts=True)
    of_text, first = np.divmod(in_text // size, size)
    pairs, slots, texts_with = np.unique(first << 32 | in_text % size, return_inverse=True, return_counts=True)
    ends = np.searchsorted(of_text, np.arange(len(texts) + 1))
    yield _rows(len(texts), chunk=np.full(len(texts), chunk), doc_id=doc_ids, n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links,
                groups_sha256=hashes, slots=_lists(ends, slots.astype(np.int32)), times=_lists(ends, times.astype(np.int32)))
    cuts = np.append(np.arange(0, len(pairs), PAIRS), len(pairs))
    yield _rows(len(cuts) - 1, chunk=np.full(len(cuts) - 1, chunk), first_slot=cuts[:-1], pairs=_lists(cuts, pairs), texts_with=_lists(cuts, texts_with))


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


TEXT_COLUMNS = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
#: Rows of texts have ``slots``, the places of their pairs in the chunk, and rows of pairs have ``pairs``.
CHUNK = {"chunk": "long", **TEXT_COLUMNS, "slots": "array<int>", "times": "array<int>", "first_slot": "long", "pairs": "array<long>", "texts_with": "array<long>"}
ARROW = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


def _rows(n: int, **columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    """``n`` rows with the given columns; the others are null."""
    return pa.record_batch([pa.array(columns[name], ARROW[kind]) if name in columns else pa.nulls(n, ARROW[kind]) for name, kind in CHUNK.items()],
                           names=list(CHUNK))


def chunks(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """The links of all texts, counted in chunks of about ``CHUNK_BYTES`` of text: a row for
    each text, and rows with the distinct id pairs of each chunk."""
    ranks = vocabulary(docs.sparkSession, ranks_path)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1]) + 64
                if held >= CHUNK_BYTES:
                    yield from _aligned(chunk, ids, texts, ranks.value, model.value)
                    chunk, ids, texts, held = chunk + 1, [], [], 0
        if ids:
            yield from _aligned(chunk, ids, texts, ranks.value, model.value)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in CHUNK.items()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how many texts link the two ids, and whether no other partner of
    the first id is linked in more. The first id stands in the upper half of ``pair``."""
    pairs = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "texts_with")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.texts_with").alias("n"))
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32))))


def align(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """For every text its numbers of tokens, groups and links, a digest of the groups' ids,
    ``n_best``, its links with the most frequent partner of the first id, and ``count_sum``,
    the corpus-wide counts of its links summed."""
    aligned = written(chunks(docs, ranks_path, model_path), "aligned")
    own = (aligned.where("pairs is not null").select("chunk", "first_slot", F.posexplode("pairs").alias("nth", "pair"))
           .select("chunk", (F.col("first_slot") + F.col("nth")).alias("slot"), "pair"))
    counts = own.join(growing(pair_counts(aligned)), "pair").select(F.col("chunk").alias("of_chunk"), "slot", "n", "best")
    texts = aligned.where("slots is not null").select("chunk", *TEXT_COLUMNS, "slots", "times")

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        slots, times = (texts[name].combine_chunks() for name in ("slots", "times"))
        ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy(), dtype=np.int64)])
        slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy()
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            values = np.zeros(len(counts), np.int64)
            values[counts["slot"].to_numpy()] = counts[column].to_numpy()
            texts = texts.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(times * values[slots])])[ends])))
        return texts.select([*TEXT_COLUMNS, "n_best", "count_sum"])

    result = texts.groupBy("chunk").cogroup(counts.groupBy("of_chunk")).applyInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in TEXT_COLUMNS.items()) + ", n_best long, count_sum long")
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the alignment of a byte-level BPE and a SentencePiece vocabulary."""
    return align(read_table(spark, source_dir, "documents"))
