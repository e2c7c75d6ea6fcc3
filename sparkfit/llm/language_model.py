"""Log probabilities of whole texts from a log-bilinear language model.

The words before a position predict a vector; its products with the vectors of all output
classes give the next word's probabilities.  Common words are classes of their own, other
words share classes by their endings, and inside a class a word counts by its frequency.
Weights are trained in numpy by noise-contrastive estimation, next to the data: each task
trains a copy on its texts, and Spark averages the copies.

Word counts cover every training text.  The commonest words are sent to all tasks, in a
table of fixed size; the rest stay in Spark and are joined.  Words are told apart by
64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.text import blocks, word_hashes
from sparkfit.session import work_path

COMMON_WORDS = 1 << 20  # words with counts sent to every task, 13 bytes each
WORD_CLASSES, ENDINGS = 192, 63  # words with a class of their own, and classes by ending
CONTEXT, WIDTH = 6, 16  # words that predict the next one, and the length of a vector
ROUNDS = 3  # the training texts are split over so many rounds, averaged after each
NOISE, BATCH, RATE = 64, 1024, 0.1
CHUNK = 4096  # positions of one matrix product in scoring
END = b"\n"  # stands for the end of a text, and can't be a word


@dataclass
class Words:
    """The tokens of several texts: codes of distinct words, text after text."""

    codes: np.ndarray  # one code for each token, ends included
    ends: np.ndarray  # position after each text's last token
    hashes: np.ndarray  # of each distinct word
    distinct: list[bytes]


def tokenize(texts: pa.ChunkedArray) -> Words:
    """Lower-case A-Z and cut at white space; every text gets one end token."""
    text = pc.fill_null(texts, "")
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    lists = pc.ascii_split_whitespace(pc.ascii_lower(text))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = pc.cast(coded.dictionary, pa.binary()).to_pylist()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    if b"" in distinct:  # white space at an edge leaves an empty piece
        real = codes != distinct.index(b"")
        codes, owner = codes[real], owner[real]
    ends = np.cumsum(np.bincount(owner, minlength=len(lengths)) + 1)
    sequence = np.full(len(codes) + len(lengths), len(distinct), np.int32)
    sequence[np.arange(len(codes)) + owner] = codes
    distinct.append(END)
    return Words(sequence, ends, word_hashes(distinct), distinct)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the column text: word (its hash), n, ending (a class)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 24 << 20):
            words = tokenize(block.column("text"))
            totals = np.bincount(words.codes, minlength=len(words.distinct))
            endings = np.fromiter((zlib.crc32(w[-2:]) % ENDINGS for w in words.distinct), np.int16, len(words.distinct))
            used = totals > 0
            arrays = [pa.array(words.hashes[used].view(np.int64)), pa.array(totals[used]), pa.array(endings[used])]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n", "ending"])

    counted = docs.select("text").mapInArrow(count, "word long, n long, ending short")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.max("ending").alias("ending"))


@dataclass
class Vocabulary:
    """Common words by hash with their counts and classes, and totals over all words.

    Classes are the commonest words, then groups of words by ending, then rare words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int
    rare_below: int  # words counted less often aren't in the table
    rare_tokens: int
    unseen_share: float  # of the rare class, for words that training never saw

    @property
    def n_classes(self) -> int:
        return WORD_CLASSES + ENDINGS + 1

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each word; 0 and the rare class outside the table."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), self.n_classes - 1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return np.where(found, self.counts[at], 0), np.where(found, self.classes[at], self.n_classes - 1)

    def class_tokens(self) -> np.ndarray:
        """Tokens of each class, with one more for new words."""
        totals = np.bincount(self.classes, self.counts, self.n_classes)
        totals[-1] += self.rare_tokens + 1
        return totals


def read_vocabulary(counts: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """Choose the words that are common enough for a table of ``common_words`` rows.

    Words that occur once are always rare, so that the model learns where new words come.
    """
    totals = counts.agg(F.sum("n"), F.count("n"), F.sum((F.col("n") == 1).cast("long"))).first()
    # Words by the logarithm of their count: a few thousand rows for any corpus.
    steps = counts.where("n > 1").groupBy(F.floor(F.log2("n") * 64).alias("step")).agg(F.min("n").alias("least"), F.count("n").alias("words"))
    held, least = 0, None
    for step in sorted(steps.collect(), key=lambda s: -s.step):
        held += step.words
        if held > common_words:
            break
        least = step.least
    common = None if least is None else counts.where(F.col("n") >= least).toArrow()
    if common is None:
        least = 1 << 62
        common = pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "ending": pa.array([], pa.int16())})
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, n, ending = hashes[order], common["n"].to_numpy()[order], common["ending"].to_numpy()[order].astype(np.int64)
    classes = WORD_CLASSES + ending
    top = np.lexsort((hashes, -n))[:WORD_CLASSES]
    classes[top] = np.arange(len(top))
    # Words seen r + 1 times tell how much of a new text falls on words seen r times.
    once = totals[2] or 0
    again = counts.where((F.col("n") > 1) & (F.col("n") <= least)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tokens = totals[0] or 0
    rare = tokens - int(n.sum())
    share = (once + 1) / (once + again + 2) if rare else 1.0
    return Vocabulary(hashes, n, classes, tokens, totals[1], least, rare, share)


@dataclass
class Weights:
    """Vectors of context words (one more for the start), scales by distance, output vectors and biases."""

    context: np.ndarray
    scales: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in vars(self).values()])

    def replaced(self, flat: np.ndarray) -> Weights:
        parts, start = [], 0
        for part in vars(self).values():
            parts.append(flat[start : start + part.size].reshape(part.shape).astype(np.float32))
            start += part.size
        return Weights(*parts)


def first_weights(vocabulary: Vocabulary) -> Weights:
    """Small random vectors and the logarithms of the classes' shares; classes without words get none."""
    draw, n = np.random.default_rng(1), vocabulary.n_classes
    shares = vocabulary.class_tokens()
    return Weights(
        (draw.standard_normal((n + 1, WIDTH)) * 0.1).astype(np.float32),
        np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32),
        (draw.standard_normal((n, WIDTH)) * 0.1).astype(np.float32),
        np.log(np.maximum(shares / shares.sum(), 1e-30)).astype(np.float32),
    )


def with_starts(classes: np.ndarray, ends: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes with ``CONTEXT`` start symbols before each text, and where each token now is."""
    lengths = np.diff(ends, prepend=0)
    at = np.arange(len(classes)) + CONTEXT * np.repeat(np.arange(1, len(ends) + 1), lengths)
    padded = np.full(len(classes) + CONTEXT * len(ends), start, np.int32)
    padded[at] = classes
    return padded, at


def predicted(weights: Weights, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The vector that the words before each position predict."""
    total = np.zeros((len(at), WIDTH), np.float32)
    for distance in range(CONTEXT):
        total += (weights.context * weights.scales[distance]).take(padded[at - 1 - distance], axis=0)
    return total


def _add_rows(shape: tuple[int, int], rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` by row number."""
    total = np.zeros(shape, np.float32)
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    total[ordered[first]] = np.add.reduceat(values[order], first, axis=0)
    return total


def train(weights: Weights, noise_shares: np.ndarray, padded: np.ndarray, at: np.ndarray, squares: list[np.ndarray], draw) -> None:
    """One pass of noise-contrastive steps over the positions ``at``, changing ``weights``.

    Each step tells the true classes from ``NOISE`` drawn ones, with a step size for each weight.
    """
    log_noise = np.log(np.maximum(NOISE * noise_shares, 1e-30)).astype(np.float32)
    at = draw.permutation(at)
    for start in range(0, len(at), BATCH):
        now = at[start : start + BATCH]
        true, noise = padded[now], draw.choice(len(noise_shares), NOISE, p=noise_shares)
        before = padded[now[:, None] - np.arange(1, CONTEXT + 1)]
        vectors = weights.context[before]
        hidden = np.einsum("bcd,cd->bd", vectors, weights.scales)
        out, other = weights.output[true], weights.output[noise]
        off_true = 1 / (1 + np.exp(-((hidden * out).sum(axis=1) + weights.bias[true] - log_noise[true]))) - 1
        off_noise = 1 / (1 + np.exp(-(hidden @ other.T + weights.bias[noise] - log_noise[noise])))
        pull = off_true[:, None] * out + off_noise @ other
        context = _add_rows(weights.context.shape, before.ravel(), (pull[:, None] * weights.scales).reshape(-1, WIDTH))
        scales = np.einsum("bd,bcd->cd", pull, vectors)
        output = _add_rows(weights.output.shape, true, off_true[:, None] * hidden)
        np.add.at(output, noise, off_noise.T @ hidden)
        bias = np.bincount(true, off_true, len(weights.bias)) + np.bincount(noise, off_noise.sum(axis=0), len(weights.bias))
        for part, gradient, square in zip(vars(weights).values(), (context, scales, output, bias), squares):
            gradient = (gradient / len(now)).astype(np.float32)
            square += gradient * gradient
            part -= RATE * gradient / np.sqrt(square + 1e-8)


@dataclass
class Model:
    counts: DataFrame
    vocabulary: Vocabulary
    weights: Weights


def fit(docs: DataFrame, text_col: str = "text", common_words: int = COMMON_WORDS) -> Model:
    """Count the words of all texts and train on them.

    A null text counts as an empty one.  Repeated rows count each time.  Without any rows
    the model gives every word the probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    path = work_path(spark, "word-counts")
    count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary = read_vocabulary(counts, common_words)
    weights = first_weights(vocabulary)
    if vocabulary.tokens:
        shared = spark.sparkContext.broadcast(vars(vocabulary))  # common_words rows at most
        for number in range(ROUNDS):
            part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
            weights = _averaged(part, shared, weights)
    return Model(counts, vocabulary, weights)


def _averaged(texts: DataFrame, shared, weights: Weights) -> Weights:
    """Train a copy of the weights on each task's texts and average them by tokens read."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, own, read = Vocabulary(**shared.value), weights.replaced(weights.flat()), 0
        noise = vocabulary.class_tokens()
        squares, draw = [np.zeros_like(part) for part in vars(own).values()], np.random.default_rng(2)
        for block in blocks(batches, "text"):
            words = tokenize(block.column("text"))
            padded, at = with_starts(vocabulary.look_up(words.hashes)[1][words.codes], words.ends, vocabulary.n_classes)
            train(own, noise / noise.sum(), padded, at, squares, draw)
            read += len(at)
        if read:
            flat = own.flat().astype(np.float64)
            arrays = [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * read), pa.array(np.full(len(flat), float(read)))]
            yield pa.RecordBatch.from_arrays(arrays, ["at", "total", "tokens"])

    copies = texts.mapInArrow(learn, "at int, total double, tokens double").groupBy("at")
    # As many rows as the model has weights.
    mean = copies.agg((F.sum("total") / F.sum("tokens")).alias("value")).toArrow()
    if not mean.num_rows:
        return weights
    flat = np.empty(mean.num_rows)
    flat[mean["at"].to_numpy()] = mean["value"].to_numpy()
    return weights.replaced(flat)


def class_log_probabilities(weights: Weights, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's class probability, normalised over all classes."""
    found = np.empty(len(at), np.float32)
    for start in range(0, len(at), CHUNK):
        now = at[start : start + CHUNK]
        scores = predicted(weights, padded, now) @ weights.output.T
        scores += weights.bias
        true = scores[np.arange(len(now)), padded[now]]
        top = scores.max(axis=1)
        scores -= top[:, None]
        np.exp(scores, out=scores)
        found[start : start + len(now)] = true - top - np.log(scores.sum(axis=1))
    return found


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns ``id_col``, n_tokens (words and one end), n_known (tokens that training saw),
    train_tokens, base_score (by smoothed word frequency alone) and score (the model's).
    Each input row gives one output row, repeated and null ids included; a null text is
    an empty one, and other columns are ignored.
    """
    spark, vocabulary, weights = docs.sparkSession, model.vocabulary, model.weights
    shared = spark.sparkContext.broadcast(vars(vocabulary))
    unit = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    unseen = float(np.log10(vocabulary.unseen_share))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**shared.value)
        totals = np.maximum(vocabulary.class_tokens(), 1)
        row = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "text"):
            words = tokenize(block.column("text"))
            counts, classes = vocabulary.look_up(words.hashes)
            padded, at = with_starts(classes[words.codes], words.ends, vocabulary.n_classes)
            inside = np.where(counts > 0, np.log10(np.maximum(counts, 1) / totals[classes]), unseen)
            scores = inside[words.codes]
            if vocabulary.tokens:
                scores = scores + class_log_probabilities(weights, padded, at) / np.log(10)
            starts = np.append(0, words.ends[:-1])
            known = np.add.reduceat((counts > 0)[words.codes].astype(np.int64), starts)
            base = np.add.reduceat(np.log10(counts + 1.0)[words.codes], starts)
            lengths = words.ends - starts
            rare = np.flatnonzero(counts[words.codes] == 0)
            owner = np.searchsorted(words.ends, rare, side="right")
            borders = np.searchsorted(owner, np.arange(len(lengths) + 1)).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(borders, pa.array(words.hashes[words.codes[rare]].view(np.int64)))
            arrays = [pa.array(row + np.arange(len(lengths))), block.column("id").combine_chunks(), pa.array(lengths.astype(np.int64))]
            arrays += [pa.array(known), pa.array(base - lengths * unit), pa.array(np.add.reduceat(scores, starts)), rare_words]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "id", "n_tokens", "n_known", "base", "score", "rare"])
            row += len(lengths)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = work_path(spark, "text-scores")
    schema = f"row long, id {kind}, n_tokens long, n_known long, base double, score double, rare array<long>"
    rows.mapInArrow(apply, schema).write.parquet(path)  # row numbers must not change from here on
    scored = spark.read.parquet(path)

    # Rare words that training did see: correct what was assumed of them.
    n = F.col("n")
    share = float(np.log10(max(1e-300, 1 - vocabulary.unseen_share) / max(1, vocabulary.rare_tokens)))
    seen = model.counts.where(n < vocabulary.rare_below).select("word", F.log10(n + 1).alias("more"), (F.log10(n) + share - unseen).alias("change"))
    found = scored.select("row", F.explode("rare").alias("word")).join(seen, "word")
    found = found.groupBy("row").agg(F.count("more").alias("known"), F.sum("more").alias("more"), F.sum("change").alias("change"))

    def plus(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)

    return scored.drop("rare").join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        plus("n_known", "known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        plus("base", "more").alias("base_score"),
        plus("score", "change"),
    )
