"""Removal of long repeated passages by recompression of the word sequences.

Rounds of naming shorten every document: first runs of one word, then pairs of neighbours
whose names fall on opposite sides of a hash bit, get a new name.  A name is a hash of its
content, so all tasks give equal passages the same interior names without coordination.
Spark then finds names that occur once in the whole collection: no window of words around
one can be repeated.  The few windows left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.text import blocks, mix, raw, word_hashes

WINDOW_WORDS = 20
ROUNDS = 9
# Names of so many words are not joined further.
FULL_WORDS = 4
# Shorter names are common words and prove nothing.
MIN_NAME_WORDS = 3
FAR = 1 << 40
MAX_INT = (1 << 31) - 1
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """The words of a block of documents as one array of hashes."""

    def __init__(self, texts: list[bytes]):
        words = [text.split() for text in texts]
        self.count = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.count) - self.count
        self.hash = np.concatenate([np.zeros(0, np.uint64), *map(word_hashes, words)])
        self.doc = np.repeat(np.arange(len(words)), self.count)


def recompress(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after all rounds, and the word range that fixes each.

    A name appears wherever all words of its range appear, whatever stands around them.
    Ranges that reach past the end of a document are left out, as are those too long for a
    window.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    name, doc = mix(words.hash), words.doc
    start = np.arange(n)
    end = start + 1
    joined = np.append(doc[1:] == doc[:-1], False)
    low = np.where(np.append(False, joined[:-1]), start - 1, -FAR)
    high = np.where(joined, end + 1, FAR)

    first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | ~joined[:-1]))
    last = np.append(first[1:], n) - 1
    length = (last - first + 1).astype(np.uint64)
    name = np.where(length > 1, mix(name[first] * FIRST + length), name[first])
    start, end, low, high, doc = start[first], end[last], low[first], high[last], doc[first]

    for turn in range(ROUNDS):
        joined = np.append(doc[1:] == doc[:-1], False)
        open_ = end - start < FULL_WORDS
        side = ((name >> np.uint64(turn)) & np.uint64(1)).astype(bool)
        left, right = side & open_, ~side & open_
        pair = left & np.append(right[1:], False) & joined
        taken = np.append(False, pair[:-1])
        next_high = np.where(joined, np.append(high[1:], FAR), FAR)
        last_low = np.where(np.append(False, joined[:-1]), np.append(-FAR, low[:-1]), -FAR)
        # A name that found no partner also depends on the neighbour that it looked at.
        high = np.where(pair, next_high, np.where(left, np.maximum(high, next_high), high))
        low = np.where(right & ~taken, np.minimum(low, last_low), low)
        end = np.where(pair, np.append(end[1:], 0), end)
        name = np.where(pair, mix(name * FIRST + np.append(name[1:], np.uint64(0)) * SECOND), name)
        name, start, end, low, high, doc = (v[~taken] for v in (name, start, end, low, high, doc))
    useful = (high - low <= WINDOW_WORDS) & (end - start >= MIN_NAME_WORDS)
    return name[useful], low[useful], high[useful]


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each name of a block: its count and where it first stands."""
    for block in blocks(batches, "text"):
        words = Words(raw(block, "text"))
        name, low, high = recompress(words)
        name, at, count = np.unique(name, return_index=True, return_counts=True)
        order = np.argsort(at)  # rows in reading order compress well in a shuffle
        name, at, count = name[order], at[order], count[order]
        doc = words.doc[low[at]]
        ids = block.column("id").combine_chunks().to_numpy(zero_copy_only=False)
        # The windows around a name start in a range that one number holds.
        range_ = (low[at] - words.start[doc]) * 32 + (WINDOW_WORDS - (high - low)[at])
        # Beyond 67 million words into one text, names count as repeated and prove nothing.
        count = np.where(range_ > MAX_INT, 2, count)
        range_ = np.minimum(range_, MAX_INT).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array(count.astype(np.int32)), pa.array(ids[doc]), pa.array(range_)],
            ["name", "n", "id", "range"],
        )


def _open_windows(block: pa.Table, words: Words) -> np.ndarray:
    """Starts of the windows that hold no unique name."""
    change = np.zeros(len(words.hash) + 1, np.int64)
    ranges = block.column("ranges").combine_chunks()
    size = np.diff(ranges.offsets.to_numpy()) if len(ranges) else np.zeros(0, np.int64)
    size = np.where(ranges.is_null().to_numpy(zero_copy_only=False), 0, size)
    values = ranges.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    offset, count = np.repeat(words.start, size), np.repeat(words.count, size)
    last = values // 32
    # Only rows that repeat an id with another text can have places past their end.
    np.add.at(change, offset + np.clip(last - values % 32, 0, count), 1)
    np.add.at(change, offset + np.minimum(last + 1, count), -1)
    fits = np.arange(len(words.hash)) + WINDOW_WORDS <= np.repeat(words.start + words.count, words.count)
    return np.flatnonzero((np.cumsum(change[:-1]) == 0) & fits)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different open window of a block: two hashes and where it first stands."""
    for block in blocks(batches, "text"):
        words = Words(raw(block, "text"))
        at = _open_windows(block, words)
        ids = block.column("id").combine_chunks().to_numpy(zero_copy_only=False)
        at = at[np.argsort(ids[words.doc[at]], kind="stable")]
        one, two = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for i in range(WINDOW_WORDS):
            word = words.hash[at + i]
            one, two = one * FIRST + word, two * SECOND + (word >> np.uint64(7))
        one, two = mix(one), mix(two) >> np.uint64(33)
        first = np.sort(np.unique(one, return_index=True)[1])
        one, two, at = one[first], two[first], at[first]
        doc = words.doc[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(one.view(np.int64)), pa.array(two.astype(np.int32)), pa.array(ids[doc]), pa.array((at - words.start[doc]).astype(np.int32))],
            ["one", "two", "id", "start"],
        )


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of open windows that are not the first of their kind."""
    for block in blocks(batches, "text"):
        texts = raw(block, "text")
        words = Words(texts)
        again = np.zeros(len(words.hash) + 1, bool)
        again[_open_windows(block, words)] = True
        firsts = block.column("firsts").combine_chunks()
        size = np.diff(firsts.offsets.to_numpy()) if len(firsts) else np.zeros(0, np.int64)
        size = np.where(firsts.is_null().to_numpy(zero_copy_only=False), 0, size)
        at = firsts.flatten().to_numpy(zero_copy_only=False)
        inside = at < np.repeat(words.count, size)
        again[(np.repeat(words.start, size) + at)[inside]] = False
        starts = np.flatnonzero(again)
        change = np.zeros(len(words.hash) + 1, np.int64)
        change[starts] += 1
        change[starts + WINDOW_WORDS] -= 1
        stays = np.cumsum(change[:-1]) == 0
        removed, kept = [], []
        for text, start, count in zip(texts, words.start.tolist(), words.count.tolist()):
            own = stays[start : start + count]
            n = int(own.sum())
            removed.append(count - n)
            kept.append(b" ".join(text.split() if n == count else [w for w, s in zip(text.split(), own.tolist()) if s] if n else []))
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id").combine_chunks(), pa.array(words.count), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            ["id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of 20 words that also starts earlier.

    Columns: ``id_col``, n_words, n_removed and kept_text, the kept words joined by a space.
    Words are separated by ASCII white space.  Earlier means in a document with a smaller
    id, or earlier in the same document; windows are judged on the texts as given.  Null and
    empty texts have no words.  Rows that repeat an id are judged as if they stood at the same
    place, so they don't repeat each other's windows; rows without an id are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    names = rows.mapInArrow(_names, "name long, n int, id long, range int")
    # What differs from row to row stands together, so that the shuffled rows compress well.
    unique = names.groupBy("name").agg(F.min("range").alias("range"), F.sum("n").alias("n"), F.min("id").alias("id")).where("n = 1")
    ranges = unique.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    ranged = rows.join(ranges, "id", "left").select("id", "text", "ranges")

    windows = ranged.mapInArrow(_windows, "one long, two int, id long, start int")
    first = windows.groupBy("one", "two").agg(F.min_by("start", "id").alias("start"), F.min("id").alias("id"))
    firsts = first.groupBy("id").agg(F.collect_list("start").alias("firsts"))
    judged = ranged.join(firsts, "id", "left").select("id", "text", "ranges", "firsts")
    return judged.mapInArrow(_keep, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
