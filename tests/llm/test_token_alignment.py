"""The alignment of two tokenizers against a comparison of all token pairs. Texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadfit.llm import token_alignment

TEXTS = [None, "", " ", "one", "one", "One two", "don't  stop\r\n\r\nNow! 12345", "ÉTÉ été 😀 漢字", "▁a literal mark", "\x00 nul", "<0x41> <s> <|endoftext|>",
         "tab\tand  spaces   ", "a" * 300, "x " * 400, " ".join(random.Random(3).choices(["plain", "wörd,", "unbelievably", "12", "\n"], k=600))]


def _ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True))


def _expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the bytes that stand for themselves in the vocabulary
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    links, rows, in_texts = [], [], collections.Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        x, y = _ranges(a_bytes), _ranges(b_bytes)
        links.append([(i, j) for i, (s, e) in zip(a, x, strict=True) for j, (u, v) in zip(b, y, strict=True) if s < v and u < e])
        in_texts.update(set(links[-1]))
        ends = sorted({e for _, e in x} & {e for _, e in y})
        groups = [",".join(str(i) for i, (_, e) in zip(a, x, strict=True) if s < e <= t) + "|" + ",".join(str(j) for j, (_, e) in zip(b, y, strict=True) if s < e <= t)
                  for s, t in zip([0, *ends[:-1]], ends, strict=True)]
        rows.append((len(a), len(b), len(ends), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = collections.defaultdict(int)
    for (i, _), n in in_texts.items():
        most[i] = max(most[i], n)
    return [(*row[:3], len(own), sum(in_texts[p] == most[p[0]] for p in own), sum(in_texts[p] for p in own), row[3])
            for row, own in zip(rows, links, strict=True)]


def test_long_texts_are_encoded_in_parts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces, _ = token_alignment.piece_model(file.read())
    monkeypatch.setattr(token_alignment, "PART", 20)
    for text in TEXTS[1:]:
        assert token_alignment._piece_ids(pieces, text) == pieces.encode(text)


@pytest.mark.parametrize("chunk_bytes", [1 << 22, 500])
def test_alignment(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n string, best int").repartition(2)
    rows = sorted(token_alignment.align(docs).collect())
    assert [tuple(r)[1:] for r in rows] == _expected(TEXTS)
    assert token_alignment.align(docs.limit(0)).collect() == []


def test_rows_between_the_steps_stay_small(spark):
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=7)) for _ in range(400)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = [r.asDict(recursive=True) for r in token_alignment.chunks(docs).collect()]
    assert len({r["chunk"] for r in rows}) == 1
    lengths = {name: [len(r[name]) for r in rows if isinstance(r[name], list)] for name in ("slots", "pairs")}
    assert len(lengths["slots"]) == len(texts)
    assert max(lengths["pairs"]) == token_alignment.PAIRS and len(lengths["pairs"]) > 1


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge(work):
    draw = random.Random(work)
    for _ in range(50):
        a, b = (np.array(sorted({*draw.sample(range(60), draw.randint(0, 30)), 60})) for _ in range(2))
        i, j, common = token_alignment.links(a, b, work)
        ends = sorted({*a.tolist(), *b.tolist()})
        assert i.tolist() == [int((a < e).sum()) for e in ends] and j.tolist() == [int((b < e).sum()) for e in ends]
        assert common.tolist() == [e in a and e in b for e in ends]
        sizes = [(x.stop - x.start) + (y.stop - y.start) for x, y in token_alignment.split_merge(a, b, work)]
        assert sum(sizes) == len(a) + len(b) and max(sizes) <= work + 1


def test_small_table(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()]
    short = spark.createDataFrame([(i, (t or "")[:400]) for i, t in enumerate(texts[:80])], "doc_id long, text string")
    assert [tuple(r)[1:] for r in sorted(token_alignment.align(short).collect())] == _expected([(t or "")[:400] for t in texts[:80]])
    assert token_alignment.aligned_documents(spark, small_dir).count() == len(texts)
