"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

The distinct words of a block of documents lie in one array of symbols.  An index maps
each mergeable pair to all its positions.  Merge ranks that occur are applied in ascending
order, each to all its positions at once, and the lists of the pairs that a merge creates
are updated.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.pretokens import WORD_CLASSES, read_tokenizer, special_tokens, splitter
from sparkfit.llm.text import blocks, id_field, strings

# Bytes of text whose distinct words are encoded together.
ENCODE_BYTES = 2 << 20
# Documents per Arrow batch sent back to Spark.
OUTPUT_ROWS = 1000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Merges:
    """Merge rules of a vocabulary as sorted arrays."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.product = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.width = max(vocab.values()) + 1
        keys = self.left * self.width + self.right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], np.int64)
        self.last = np.array([vocab[c + end] for c in symbols], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where no rule merges it."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], -1)


def encode_words(words: list[str], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and the number of tokens of each word."""
    encoded = [word.encode() for word in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), lengths
    ends = np.cumsum(lengths)
    symbol = merges.inner[data]
    symbol[ends - 1] = merges.last[data[ends - 1]]
    after = np.arange(1, n + 1)
    after[ends - 1] = -1
    before = np.arange(-1, n - 1)
    before[ends - lengths] = -1

    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def index(positions: np.ndarray) -> None:
        """Add positions, each the start of a pair, to the lists of their pairs."""
        rank = merges.ranks(symbol[positions], symbol[after[positions]])
        known = rank >= 0
        if not known.any():
            return
        positions, rank = positions[known], rank[known]
        order = np.argsort(rank, kind="stable")
        positions, rank = positions[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for start, end, r in zip(starts, [*starts[1:], len(rank)], rank[starts].tolist()):
            if r not in waiting:
                waiting[r] = []
                heapq.heappush(ranks, r)
            waiting[r].append(positions[start:end])

    index(np.flatnonzero(after >= 0))
    while ranks:
        r = heapq.heappop(ranks)
        lists = waiting.pop(r)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        left, right = merges.left[r], merges.right[r]
        at = at[(symbol[at] == left) & (after[at] >= 0)]
        at = at[symbol[after[at]] == right]
        if not len(at):
            continue
        if left == right:  # of overlapping pairs in a run, every second one from its start
            new = np.append(True, at[1:] != after[at[:-1]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
        gone = after[at]
        following = after[gone]
        symbol[at] = merges.product[r]
        symbol[gone] = -1
        after[at] = following
        inside = following >= 0
        before[following[inside]] = at[inside]
        preceding = before[at]
        index(np.unique(np.concatenate([at[inside], preceding[preceding >= 0]])))
    alive = symbol >= 0
    counts = np.add.reduceat(alive, ends - lengths, dtype=np.int64)
    return symbol[alive], counts


def encode_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text and decode the ids: columns ``id_col``, token_ids, decoded.

    ``tokenizer_file`` is a tokenizers JSON file of a byte-level BPE model that splits
    words by character class, lower-cases and has no decoder, so decoded tokens are joined
    by a space.  No special tokens are added; special strings inside a text become their
    own ids.  A null or empty text gives an empty array and an empty string.  Each input
    row gives one output row, repeated and null ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        merges = Merges(json.loads(shared.value)["model"])
        specials = special_tokens(tokenizer)
        split = splitter(tokenizer, WORD_CLASSES, lower=True)
        special = re.compile("(" + "|".join(map(re.escape, specials)) + ")")
        names = np.full(max(tokenizer.get_vocab(True).values()) + 1, "", object)
        for token, i in tokenizer.get_vocab(True).items():
            names[i] = token
        for block in blocks(batches, "text", ENCODE_BYTES):
            number: dict[str, int] = {}
            texts = []
            for text in strings(block, "text"):
                pieces, found = split(text)
                if found:  # numbers below 0 stand for special tokens
                    codes = []
                    for part in special.split(text):
                        if part in specials:
                            codes.append(-1 - specials[part])
                        else:
                            codes += [number.setdefault(p, len(number)) for p in split(part)[0]]
                else:
                    codes = [number.setdefault(p, len(number)) for p in pieces]
                texts.append(np.array(codes, np.int32))
            ids, counts = encode_words(list(number), merges)
            starts = np.cumsum(counts) - counts
            column = block.column("id").combine_chunks()
            for first in range(0, len(texts), OUTPUT_ROWS):
                part = texts[first : first + OUTPUT_ROWS]
                yield _batch(column.slice(first, len(part)), part, ids, starts, counts, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"{id_field(docs, id_col)}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def _batch(column, texts, ids, starts, counts, names) -> pa.RecordBatch:
    """Join the words' token ids to the documents that hold them, and decode the ids."""
    token_ids, decoded = [], []
    for words in texts:
        known = np.maximum(words, 0)
        if len(words) and words.min() < 0:
            pieces = [np.array([-1 - w]) if w < 0 else ids[starts[w] : starts[w] + counts[w]] for w in words.tolist()]
            own = np.concatenate(pieces)
        elif len(words):
            size = counts[known]
            ends = np.cumsum(size)
            own = ids[np.arange(ends[-1]) + np.repeat(starts[known] - (ends - size), size)]
        else:
            own = np.zeros(0, np.int64)
        token_ids.append(own.astype(np.int32))
        decoded.append(" ".join(names[own].tolist()))
    offsets = np.cumsum([0, *map(len, token_ids)])
    values = pa.array(np.concatenate(token_ids) if token_ids else np.zeros(0, np.int32))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pa.RecordBatch.from_arrays([column, lists, pa.array(decoded, pa.string())], ["id", "token_ids", "decoded"])
