"""Packing tokenised documents into training windows of a fixed size.

Each document is placed as it comes. A window that is partly filled has a level, the
number of tokens in it, and an array counts the windows at each level. The next document
goes to the level that keeps the sum of the squared counts smallest: that keeps many
different gaps open, so most later documents find one that they fill exactly.

Only the windows a task has open are in memory. When its documents end, the emptiest of
them are taken apart to fill the gaps of the others, which leaves at most one window of a
task with padding.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How the vocabulary's training split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = 50_000  # characters

SPECIAL = {"<|endoftext|>": 50256}  # has its own id also where a text spells it out


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def encode(text: str, rank_file: str) -> np.ndarray:
    """The token ids of a text. The fast encoder gives up on a very long run of white space;
    such a text goes to the slower one, which gives the same ids."""
    if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s\s+", text)):
        return np.array(load_tokenizer(os.path.splitext(rank_file)[0] + ".json").encode(text, add_special_tokens=False).ids, np.uint32)
    return load_encoding(rank_file).encode_to_numpy(text, allowed_special="all")


class LevelPacker:
    """Windows of ``size`` tokens, filled online by the sum-of-squares rule.

    A window is a list of pieces ``(document, start, tokens)``; ``add`` and ``close`` give
    the windows that are finished.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]

    def level_for(self, n: int) -> int:
        """The level whose window should take ``n`` more tokens; 0 is a new window. Equal
        choices go to the fullest window."""
        here, there = self.counts[: self.size - n + 1], self.counts[n:]
        change = 2 * (there - here + 1)
        change[0] -= 1  # an empty window was not counted before, a full one is not after
        change[-1] -= 1
        change[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return self.size - n - int(np.argmin(change[::-1]))

    def add(self, document, tokens: np.ndarray) -> Iterator[list]:
        whole = len(tokens) - len(tokens) % self.size
        for start in range(0, whole, self.size):
            yield [(document, start, tokens[start : start + self.size])]
        rest = tokens[whole:]
        if not len(rest):
            return
        level = self.level_for(len(rest))
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append((document, whole, rest))
        level += len(rest)
        if level == self.size:
            yield window
        else:
            self.windows[level].append(window)
            self.counts[level] += 1

    def close(self) -> Iterator[list]:
        """The open windows, the fullest first, their gaps filled from the emptiest."""
        left = [(level, w) for level in range(self.size, 0, -1) for w in self.windows[level]]
        self.__init__(self.size)
        spare: list = []
        while left or spare:
            level, window = left.pop(0) if left else (0, [])
            while level < self.size and (spare or left):
                if not spare:
                    spare = left.pop()[1]
                document, start, tokens = spare.pop()
                fits = self.size - level
                window.append((document, start, tokens[:fits]))
                level += len(window[-1][2])
                if len(tokens) > fits:
                    spare.append((document, start + fits, tokens[fits:]))
            yield window


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, end_token: int = 0, rank_file: str | None = None
) -> DataFrame:
    """Pack every document, followed by ``end_token``, into windows of ``size`` tokens.

    A row per piece: the document's id, ``start`` (its tokens before the piece),
    ``tokens`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` in that window. A NULL text is empty, so it is the end
    token alone. Each row is a document of its own, ids repeated or NULL or not.
    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR; the
    same vocabulary must lie beside it as ``.json``.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(n, T.LongType()) for n in ("start", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def pack(batches):
        ranks = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        packer, sequence, kind = LevelPacker(size), TaskContext.get().partitionId() << 33, None

        def rows(windows):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for (doc, length), start, tokens in window:
                    out.append((doc, start, length, sequence, offset, tokens.tobytes()))
                    offset += len(tokens)
                sequence += 1
            if out:
                kinds = [kind, *[pa.int64()] * 4, pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.names)

        def finished(batch):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(encode(text.as_py() or "", ranks), end_token).astype("<u4")
                yield from packer.add((doc, len(tokens)), tokens)

        for batch in batches:
            kind = batch.schema.field(0).type
            for k in range(0, batch.num_rows, 500):
                yield from rows(finished(batch.slice(k, 500)))
        yield from rows(packer.close())

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
