"""Benchmark passages in documents, found by counting shared q-grams in diagonal bands.

A passage of m bytes that appears with at most k edits shares at least m - q + 1 - k * q
q-grams with the text, and these lie within k of one diagonal (text position minus passage
position).  Bands of diagonals that overlap by half therefore lose no match: regions that
share enough q-grams in one band are verified by a banded alignment.

Short passages count only as exact copies between word ends.  Upper-case ASCII letters and
lower-case ones are equal, and so are all ASCII white spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sparkfit.llm.text import id_field, map_rows, raw

Q = 10
# Edits allowed for each byte of a passage.
EDIT_SHARE = 0.06
# Edited copies of passages shorter than this can't be told from chance, only exact ones.
MIN_BYTES = 40
# Nor can exact copies of short passages with fewer words than this.
MIN_WORDS = 5
# Kana and Chinese characters count as words, since no spaces part the words there.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\u3040-\u30ff\u3400-\u9fff]+")
TABLE_BITS = 20
# Bytes of passages that one pass over the documents searches for.
PASS_BYTES = 8 << 20
# Text positions, and pairings of equal q-grams, that are looked at together.
PIECE = 1 << 20
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    head = np.ndarray((n,), "<u8", text, strides=(1,))
    tail = np.ndarray((n,), "<u2", text, 8, strides=(1,))
    return (head * np.uint64(0x9E3779B97F4A7C15)) ^ ((tail + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def searchable(passage: bytes) -> bool:
    """Whether a passage is long enough to be told from chance."""
    return len(passage) >= MIN_BYTES or len(passage) >= Q and len(WORD.findall(passage.decode())) >= MIN_WORDS


def cuts_word(text: bytes, at: int) -> bool:
    """Whether a position between two characters lies inside a word."""
    around = text[max(0, at - 4) : at].decode(errors="ignore")[-1:] + text[at : at + 4].decode(errors="ignore")[:1]
    word = WORD.match(around)
    return word is not None and word.end() == 2


class Passages:
    """Passages with an index from q-gram hash to (passage, position)."""

    def __init__(self, items: list[tuple[int, str]]):
        folded = [(i, text.encode().translate(FOLD).strip()) for i, text in items]
        self.items = [(i, text) for i, text in folded if searchable(text)]
        hashes = [gram_hashes(text) for _, text in self.items]
        sizes = np.array([len(h) for h in hashes], np.int64)
        order = np.argsort(every := np.concatenate([np.zeros(0, np.uint64), *hashes]), kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.position = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.edits = np.array([int(len(text) * EDIT_SHARE) if len(text) >= MIN_BYTES else 0 for _, text in self.items], np.int64)
        self.needed = sizes - self.edits * Q
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def bands(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals (passage << 40 | band) and the number of q-grams they share.

        A line of dashes pairs each of its q-grams with every one of a passage's own ruler
        line, so pairings are counted ``PIECE`` at a time and only the counts are kept.
        """
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, max(0, len(text) - Q + 1), PIECE):
            grams = gram_hashes(text[start : start + PIECE + Q - 1])
            at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
            if len(text) <= PIECE and len(at) < self.needed.min(initial=1 << 40):
                break
            low = np.searchsorted(self.hashes, grams[at])
            count = np.searchsorted(self.hashes, grams[at], side="right") - low
            ends = np.cumsum(count)
            cuts = np.searchsorted(ends, np.arange(PIECE, ends[-1] if len(ends) else 0, PIECE))
            for piece in np.split(np.arange(len(at)), cuts):
                n = count[piece]
                posting = np.repeat(low[piece] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                item, diagonal = self.item[posting], start + np.repeat(at[piece], n) - self.position[posting]
                band = (diagonal + (1 << 20)) // (2 * self.edits[item] + 1)
                # Each q-gram counts in its band and in the one before, which overlaps it by half.
                new, times = np.unique(np.concatenate([(item << 40) + band, (item << 40) + band - 1]), return_counts=True)
                if not len(keys):
                    keys, shared = new, times
                elif len(new):
                    keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                    shared = np.bincount(where, np.concatenate([shared, times])).astype(np.int64)
        return keys, shared

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Matches in a folded text: passage id, start, end and edits; the best of each region."""
        keys, shared = self.bands(text)
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        refused: set[tuple[int, bytes]] = set()  # stretches already aligned in vain, as ruler lines repeat
        for key in keys[shared >= np.maximum(1, self.needed[keys >> 40])].tolist():
            i, b = key >> 40, key & ((1 << 40) - 1)
            width = 2 * int(self.edits[i]) + 1
            name, passage = self.items[i]
            first = b * width - (1 << 20)
            stretch = i, text[max(0, first) : max(0, first + 2 * width + len(passage) + 1)]
            if stretch in refused:
                continue
            match = align(passage, text, first, first + 2 * width, int(self.edits[i]))
            if match is None and len(refused) < PIECE >> 8:
                refused.add(stretch)
            if match and (len(passage) >= MIN_BYTES or not (cuts_word(text, match[0]) or cuts_word(text, match[1]))):
                start, end, edits = match
                place = (i, end // len(passage))
                near = next((p for p in (place, (i, place[1] - 1), (i, place[1] + 1)) if p in found and abs(found[p][2] - end) < len(passage) // 2), place)
                if near not in found or edits < found[near][3]:
                    found[near] = (name, start, end, edits)
        return sorted(found.values(), key=lambda m: (m[1], m[0]))


def align(passage: bytes, text: bytes, first: int, last: int, edits: int) -> tuple[int, int, int] | None:
    """Best alignment of the whole passage to a stretch of text on diagonals ``first`` to ``last``.

    Returns start, end and edits of the match, or None if it needs more than ``edits``.
    """
    exact = text.find(passage, max(0, first), last + len(passage))
    if exact >= 0:
        return exact, exact + len(passage), 0
    width = last - first + 1
    padded = np.full(len(passage) + width, 256, np.int16)  # 256 lies outside the text
    start = max(0, first)
    piece = np.frombuffer(text[start : max(start, first + len(padded))], np.uint8)
    padded[start - first : start - first + len(piece)] = piece
    slots = np.arange(width)
    cost = np.zeros(width, np.int64)
    origin = slots.copy()
    for i, byte in enumerate(passage):
        change = cost + (padded[i : i + width] != byte)
        skip = np.append(cost[1:] + 1, 1 << 30)
        better = skip < change
        new = np.where(better, skip, change)
        source = np.where(better, np.append(origin[1:], 0), origin)
        # Extra text bytes: the cheapest slot to the left, one edit a step.
        reach = (new - slots) * width + slots
        best = np.minimum.accumulate(reach) % width
        cost, origin = new[best] + slots - best, source[best]
        if cost.min() > edits:
            return None
    slot = int(np.argmin(cost))
    return max(0, first + int(origin[slot])), min(len(text), first + len(passage) + slot), int(cost[slot])


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The stated passages in blocks of bounded size, each searched for in one pass.

    Passages stream through the driver, which holds one block at a time.
    """
    block: list[tuple[int, str]] = []
    size = 0
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    for row in rows.distinct().orderBy("id", "text").toLocalIterator():
        size += len(row.text)
        if size > PASS_BYTES and block:
            yield block
            block, size = [], len(row.text)
        block.append((row.id, row.text))
    yield block


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Passages of ``benchmark`` in the documents, one row for each match.

    Columns: ``id_col``, ``item_col``, start and end (UTF-8 bytes) and edits.  Documents
    without a match, null and empty texts give no row; repeated rows give repeated matches.
    Null passages are left out, and those too short to be told from chance.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema[item_col].dataType
    item_kind = to_arrow_type(item_type)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in passage_blocks(benchmark, item_col, "text"):
        shared = spark.sparkContext.broadcast(block)  # at most PASS_BYTES, or one passage

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                ids = batch.column("id").to_pylist()
                matches = [(i, *m) for i, text in zip(ids, raw(batch, "text")) for m in passages.find(text.translate(FOLD))]
                columns = list(zip(*matches)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [batch.schema.field("id").type, item_kind, *[pa.int32()] * 3])],
                    ["id", "item", "start", "end", "edits"],
                )

        part = rows.mapInArrow(search, f"{id_field(docs, id_col)}, item {item_type.simpleString()}, start int, end int, edits int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Each row is judged by its text alone; null texts hold nothing and stay.
    """
    at = docs.columns.index(text_col)
    for block in passage_blocks(benchmark, item_col, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)  # at most PASS_BYTES, or one passage

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                texts = raw(pa.record_batch([batch.column(at)], ["text"]), "text")
                yield batch.filter(pa.array([not passages.find(text.translate(FOLD)) for text in texts], pa.bool_()))

        docs = map_rows(docs, keep)
    return docs
