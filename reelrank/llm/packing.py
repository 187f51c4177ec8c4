"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized where they are read; only the lengths of their pieces
are shuffled to place them.  Pieces are dealt to shards of a bounded size, and
each shard places one piece after the other, longest first, by the sum-of-squares
rule: where the squared numbers of open sequences per remaining gap add up to least.
A new sequence starts only when no open one has room.  The places then join the
pieces' token ids.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.common import BROADCAST_ROWS, stored

#: Pieces that one task packs.
SHARD = 200_000
#: Chunks of text whose ids a task remembers.
REMEMBERED = 1_000_000
#: White space whose ids may depend on what follows: three in a row, or two at the end.
_RUN_OF_BLANKS = re.compile(r"\s\s(?:\s|\Z)")


#: How the byte-level tokenizer parts a text before merging.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merger(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same vocabulary for ``tiktoken``, which merges short texts in half the time.

    The vocabulary writes a byte as the character of that number if it can be
    printed, and otherwise as one of the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}
    special = {t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()}
    return tiktoken.Encoding("merges", pat_str=_PARTS, special_tokens={},
                             mergeable_ranks={k: i for k, i in ranks.items() if k not in special})


class _Ids(dict):
    """Token ids, as little-endian 32-bit numbers, of text between blanks."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merger = _merger(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = np.array(self.merger.encode_ordinary(chunk), "<u4").tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a text.  The tokenizer joins nothing with a blank after it or
        with a single line break, so a text's ids are those of its chunks."""
        if "\0" in text or _RUN_OF_BLANKS.search(text) or any(s in text for s in self.special):
            return self.encode(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Tokenize ``text`` (null: empty), append the id ``end`` and cut what is longer than ``size``.

    One row for each piece: ``doc_id``, ``piece``, ``start``, ``length`` and
    its token ``ids``.  All pieces but the first are full.
    ``tokenizer`` is a ``tokenizers`` file that every executor can read, with
    byte-level pre-tokenization.
    """
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = _Ids(tokenizer)
        for batch in batches:
            rows, texts = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(ids := ids_of.of(text.as_py() or "") + last)
                n = len(ids) // 4
                first = n % size or size
                bounds = [0, *range(first, n + 1, size)]
                rows += [(doc_id, k, a, b - a) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            ends = np.cumsum([0, *columns[3]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), "<i4")))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), ids],
                                             names=["doc_id", "piece", "start", "length", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids array<int>")


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, for pieces of 1 to ``size`` tokens."""
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        after = counts[:size + 1 - n].copy()
        after[0] = -1  # a full sequence is not open any more
        change = after - counts[n:]
        change[counts[n:] == 0] = np.iinfo(np.int64).max
        change[size - n] = np.iinfo(np.int64).max - 1  # a new sequence, if no open one has room
        gap = int(change.argmin()) + n
        if gap == size:
            number, used = used, used + 1
        else:
            number = open_at[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, size - gap
        if gap > n:
            open_at[gap - n].append(number)
            counts[gap - n] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Pack the token pieces of ``docs`` into sequences of at most ``size`` tokens.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``.
    A sequence's pieces follow each other from offset 0 without gaps, so their
    ``ids`` in order of ``offset`` are the sequence.  Every row of ``docs`` is
    packed, repeated rows and rows without ``doc_id`` included.
    """
    pieces = stored(token_pieces(docs, tokenizer, size, end).withColumn("row", F.monotonically_increasing_id()), "pieces")
    count = pieces.count()
    shards = max(1, math.ceil(count / SHARD))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(pdf["length"].to_numpy(), size)
        return pd.DataFrame({"row": pdf["row"], "sequence_id": sequence + (pdf["shard"].to_numpy() << 32), "offset": offset})
    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    places = dealt.groupBy("shard").applyInPandas(pack, "row long, sequence_id long, offset long")
    # Hashing the narrow side spares the ids a sort.
    return pieces.join(places.hint("broadcast" if count <= BROADCAST_ROWS else "shuffle_hash"), "row").drop("row")
