"""Quality rules: a line labeller marks content and boilerplate, and content share decides.

Lines are labelled by a linear-chain conditional random field with two states.  Its weights
are fitted on a bounded sample of documents labelled good or bad, whose lines inherit the
document's label; Viterbi decoding then labels the lines of every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.samples import labelled_sample
from sparkfit.llm.text import blocks, id_field, map_rows, raw

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
BLANK = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_ROWS = 1_500
# The fit cuts longer documents into several sequences of so many lines.
SEQUENCE_LINES = 30
FIT_STEPS = 100


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated triples."""
    words = text.split()
    chars = len(text.translate(None, BLANK + CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        count, done = Counter(triples), 0
        for i in [i for i, n in enumerate(map(count.__getitem__, triples)) if n > 1]:
            repeated += i + 3 - max(i, done)
            done = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def line_features(text: bytes) -> tuple[np.ndarray, list[int]]:
    """A row of features for each line with a word, and the lines' word counts."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        size = len(line)
        symbols = size - len(line.translate(None, SYMBOLS))
        upper = size - len(line.translate(None, UPPER))
        lower = size - len(line.translate(None, LOWER))
        digits = size - len(line.translate(None, DIGITS))
        rows.append((
            1.0,
            min(1.0, symbols / n),
            upper / (upper + lower + 1),
            digits / size,
            min(1.0, line.count(b"!") / n),
            float(line in seen),
            float(n < 4),
            float(line.rstrip()[-1:] in b".?!\"'"),
        ))
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, 8), sizes


@dataclass
class LineModel:
    """Emission weights of content against boilerplate, and scores of the four transitions."""

    emission: np.ndarray
    transition: np.ndarray


def fit_crf(documents: list[np.ndarray], labels: list[int]) -> LineModel:
    """Fit by gradient ascent on the mean log-likelihood of the documents' label sequences."""
    y = np.array(labels)
    # Both classes weigh the same, however rare bad documents are, and so do documents of a class.
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) / [len(rows) for rows in documents]
    pieces = [(i, rows[k : k + SEQUENCE_LINES]) for i, rows in enumerate(documents) for k in range(0, len(rows), SEQUENCE_LINES)]
    of = [i for i, _ in pieces]
    y, share = y[of], share[of]
    size = np.array([len(rows) for _, rows in pieces])
    longest = size.max()
    x = np.zeros((len(pieces), longest, documents[0].shape[1]))
    for i, (_, rows) in enumerate(pieces):
        x[i, : len(rows)] = rows
    there = np.arange(longest) < size[:, None]
    w, t = np.zeros(x.shape[2]), np.zeros((2, 2))
    first, second = [np.zeros_like(w), np.zeros_like(t)], [np.zeros_like(w), np.zeros_like(t)]
    for step in range(1, FIT_STEPS + 1):
        e = np.stack([np.zeros(x.shape[:2]), x @ w], -1)
        forward, backward = np.zeros_like(e), np.zeros_like(e)
        forward[:, 0] = e[:, 0]
        for k in range(1, longest):
            new = np.logaddexp.reduce(forward[:, k - 1, :, None] + t, axis=1) + e[:, k]
            forward[:, k] = np.where(there[:, k, None], new, forward[:, k - 1])
        for k in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(t + (e[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
            backward[:, k] = np.where(there[:, k + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(np.minimum(0, forward[..., 1] + backward[..., 1] - total[:, None])) * there
        gradient_w = np.einsum("ijk,ij,i->k", x, y[:, None] * there - content, share) - 0.002 * w
        gradient_t = -0.002 * t
        for k in range(1, longest):
            joint = forward[:, k - 1, :, None] + t + (e[:, k] + backward[:, k])[:, None, :] - total[:, None, None]
            weight = share * there[:, k]
            gradient_t -= np.einsum("iab,i->ab", np.exp(np.minimum(0, joint)), weight)
            gradient_t[0, 0] += weight[y == 0].sum()
            gradient_t[1, 1] += weight[y == 1].sum()
        for k, (value, gradient) in enumerate(((w, gradient_w), (t, gradient_t))):
            first[k] += 0.1 * (gradient - first[k])
            second[k] += 0.01 * (gradient**2 - second[k])
            value += 0.15 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return LineModel(w, t)


# With nothing to learn from, every line counts as content.
ALL_CONTENT = LineModel(np.array([1.0] + [0.0] * 7), np.zeros((2, 2)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LineModel:
    """Fit the line labeller on at most ``max_rows`` documents labelled by ``quality`` 0 or 1.

    Only numbers reach the driver: a row of features for each line of these documents.
    Without documents of both kinds, every line counts as content.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = [line_features(text)[0].tobytes() for text in raw(block, "text")]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").combine_chunks(), block.column("label").combine_chunks(), pa.array(rows, pa.binary())],
                ["id", "label", "features"],
            )

    sample = labelled_sample(docs, labels, "quality", max_rows)
    found = sample.mapInArrow(extract, "id long, label int, features binary").collect()
    found = sorted((r for r in found if r.features), key=lambda r: (r.id, bytes(r.features)))
    if len({r.label for r in found}) < 2:
        return ALL_CONTENT
    return fit_crf([np.frombuffer(r.features).reshape(-1, 8) for r in found], [r.label for r in found])


def decode(emission: list[float], transition: list[list[float]]) -> list[int]:
    """The likeliest labels of a document's lines (1: content) by the Viterbi algorithm."""
    (t00, t01), (t10, t11) = transition
    bad, good, back = 0.0, emission[0] if emission else 0.0, []
    for e in emission[1:]:
        from_bad_0, from_bad_1 = bad + t00 >= good + t10, bad + t01 > good + t11
        back.append((0 if from_bad_0 else 1, 0 if from_bad_1 else 1))
        bad, good = (bad + t00 if from_bad_0 else good + t10), (bad + t01 if from_bad_1 else good + t11) + e
    state = int(good >= bad)
    labels = [state] if emission else []
    for step in reversed(back):
        state = step[state]
        labels.append(state)
    return labels[::-1]


def content_share(text: bytes, model: LineModel) -> float:
    """Share of a text's words that lie in lines labelled content; 0 without words."""
    rows, sizes = line_features(text)
    labels = decode((rows @ model.emission).tolist(), model.transition.tolist())
    return sum(n for n, label in zip(sizes, labels) if label) / max(1, sum(sizes))


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text is too short or repeats itself too much to be judged by its lines."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count and judge each text.

    Columns: ``id_col``, the counts in ``NAMES``, base_failed, content_share and kept.  A null
    or empty text has no words and is not kept.  Each input row gives one output row,
    repeated and null ids included; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = raw(block, "text")
            counts = [text_counts(text) for text in texts]
            failed = [base_failed(c[0], c[4]) for c in counts]
            share = [content_share(text, model) for text in texts]
            kept = [not f and s >= MIN_CONTENT_SHARE for f, s in zip(failed, share)]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").combine_chunks(), *columns, pa.array(failed, pa.bool_()), pa.array(share, pa.float64()), pa.array(kept, pa.bool_())],
                ["id", *NAMES, "base_failed", "content_share", "kept"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"{id_field(docs, id_col)}, " + ", ".join(f"{n} long" for n in NAMES) + ", base_failed boolean, content_share double, kept boolean"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns.

    Each row is judged by its text alone; a null text is an empty one, which fails.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = []
            for text in raw(pa.record_batch([batch.column(at)], ["text"]), "text"):
                counts = text_counts(text)
                verdicts.append(not base_failed(counts[0], counts[4]) and content_share(text, model) >= MIN_CONTENT_SHARE)
            yield batch.filter(pa.array(verdicts, pa.bool_()))

    return map_rows(docs, keep)
