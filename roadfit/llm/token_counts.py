"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of some hundred characters, at spaces where a pre-token always
ends, so the tokens of the text are the tokens of its leaves. A segment tree holds the
characters and tokens of the leaves and their sums. An edit finds its leaves by their
character sums, encodes only them, together with a neighbour where the edit touches the
cut between them, and updates the sums above.

Defined cases: a null or empty text has no tokens, and null edits are no edits. Edits apply
in turn, each to the text that the ones before have left; positions beyond the end are
taken as the end, and an edit whose end lies before its start inserts. Repeated rows are
counted one by one, and extra columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfit.llm.tokens import token_ids, vocabulary

LEAF = 512


def leaves(text: str, size: int = LEAF) -> list[str]:
    """``text`` in parts of ``size`` characters or more, each but the first starting with a
    space after a character that is no white space."""
    parts, start = [], 0
    while start < len(text):
        end = text.find(" ", start + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        parts.append(text[start:end])
        start = end
    return parts or [""]


class TokenTree:
    """A segment tree over a text's leaves with sums of characters and tokens.

    ``known`` holds the characters and tokens of each leaf if they were counted before.
    """

    def __init__(self, text: str, count: Callable[[str], int], known: tuple[list[int], list[int]] | None = None):
        self.count, self.encoded = count, 0
        if known and sum(known[0]) == len(text):
            ends = list(itertools.accumulate(known[0]))
            self.leaves, tokens = [text[e - n:e] for e, n in zip(ends, known[0], strict=True)], known[1]
        else:
            self.leaves = leaves(text)
            tokens = [self._encode(leaf) for leaf in self.leaves]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        spare = [0] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in self.leaves] + spare
        self.tokens = [0] * self.width + list(tokens) + spare
        for i in range(self.width - 1, 0, -1):
            self._add_up(i)

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and where the leaf starts."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if position >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.width, start

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf], i = text, self.width + leaf
        self.chars[i], self.tokens[i] = len(text), self._encode(text) if text else 0
        while i > 1:
            i //= 2
            self._add_up(i)

    def edit(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``end``."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        # A cut holds as long as the characters on both sides of it do, so the leaf with the
        # character before the edit and the one with the character after it are included.
        first, offset = self._find(max(start - 1, 0))
        last, _ = self._find(end)
        region = "".join(self.leaves[first:last + 1])
        self._set(first, region[:start - offset] + text + region[end - offset:])
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "")


def edited_counts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every text before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``(start, end, text)`` in
    characters. The result has ``n_tokens``, ``n_tokens_edited``, ``n_chars_encoded`` for the
    edits alone, and ``leaf_chars`` and ``leaf_tokens``, the leaves of the edited text. Rows
    that bring these two columns along from an earlier run are not encoded again.
    """
    ranks = vocabulary(docs.sparkSession, ranks_path)
    known = {"leaf_chars", "leaf_tokens"} <= set(docs.columns)
    columns = ["n_tokens", "n_tokens_edited", "n_chars_encoded", "leaf_chars", "leaf_tokens"]

    def run(batches):
        count = lambda text: len(token_ids(ranks.value, text))
        for batch in batches:
            rows = []
            for text, edits, chars, tokens in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
                tree = TokenTree(text, count, (chars, tokens) if chars and tokens else None)
                before, encoded = tree.tokens[1], tree.encoded
                for e in edits or ():
                    if e and e["start"] is not None:
                        tree.edit(e["start"], e["start"] if e["end"] is None else e["end"], e["text"] or "")
                own = slice(tree.width, tree.width + len(tree.leaves))
                rows.append((before, tree.tokens[1], tree.encoded - encoded, tree.chars[own], tree.tokens[own]))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int32())] * 2
            yield pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                                  names=["doc_id", *columns])

    leaf = lambda name: (F.col(name) if known else F.lit(None)).cast("array<int>").alias(name)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.col("edits").cast("array<struct<start: int, end: int, text: string>>").alias("edits"), leaf("leaf_chars"), leaf("leaf_tokens"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, n_tokens_edited long, n_chars_encoded long, leaf_chars array<int>, "
                                 "leaf_tokens array<int>")
