"""Byte-pair token ids on executors.

The vocabulary is a ``.tiktoken`` rank file. The driver reads it once and its bytes go to
the tasks, so executors need no copy of the file. Each Python worker builds the encoder once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The pre-token pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text of the special token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"

_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The pattern looks behind the end of white space and gives up on very long runs of it.
LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{100000,}}+")


@functools.lru_cache(maxsize=8)
def encoder(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file's content; special tokens in a text are ordinary text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
                             special_tokens={})


def _parts(ranks: bytes, text: str) -> Iterator[np.ndarray]:
    encode = encoder(ranks)
    at = 0
    for space in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        # All of the run but its last character is one pre-token, unless the text ends there.
        end = space.end() - (space.end() < len(text))
        yield encode.encode_to_numpy(text[at:space.start()], disallowed_special=())
        yield encoder(ranks, r"\s+").encode_to_numpy(text[space.start():end], disallowed_special=())
        at = end
    yield encode.encode_to_numpy(text[at:], disallowed_special=())


def token_ids(ranks: bytes, text: str, special: bool = True) -> np.ndarray:
    """The ids of ``text``; with ``special``, ``<|endoftext|>`` in it is the special token."""
    texts = text.split(END_OF_TEXT) if special else [text]
    parts = [part for i, own in enumerate(texts) for part in ([np.array([encoder(ranks).n_vocab], np.uint32)] if i else []) + list(_parts(ranks, own))]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
