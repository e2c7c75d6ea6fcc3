"""Near-duplicate groups by one-permutation MinHash with optimal densification.

Each document's set of word shingles is hashed once.  Hash bins keep their smallest value;
each empty bin borrows from the full bin that it ranks first, in an order of its own that is
alike for all documents.  Bands of bins give buckets.  A bucket proposes a star: one centre against its other members, so candidates
grow with the bucket's size, not its square.  Full shingle sets confirm each link.  Members
that the star leaves apart from its centre are then compared in bounded blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.text import blocks, mix, number_id, raw, word_hashes
from sparkfit.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
# Two documents are linked if they share at least this percentage of their joint shingles.
MIN_PERCENT = 80
# A pair at exactly 80 % shares no bucket with a probability of 3 in a million.
BANDS, BINS_PER_BAND = 32, 5
BINS = BANDS * BINS_PER_BAND
# Rows of ids that one task reads.
TASK_ROWS = 500_000
# At most this many groups of equal sets are sent to all tasks: those with the most rows.
LARGEST_GROUPS = 1000
# Shingles in one block of the comparison that follows the stars; a set counts as 1,024 or more.
BLOCK_SHINGLES = 1 << 20
# Distinct shingles that one block compares at a time.
COLUMNS = 2048
STEP = np.uint64(0x9E3779B97F4A7C15)
BIN_STARTS = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
# For each empty bin, the rank of every bin that it may borrow from; the lowest full one lends.
DONOR_RANKS = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    count = len(hashes) - size + 1
    rolled = hashes[:count] + np.uint64(size)
    for i in range(1, size):
        rolled = mix(rolled) * STEP + hashes[i : i + count]
    return np.unique(mix(rolled))


def band_keys(found: np.ndarray) -> np.ndarray:
    """A bucket key for each band of a document's densified bins."""
    first = np.searchsorted(found, BIN_STARTS)
    full = first < np.append(first[1:], len(found))
    source = np.arange(BINS)
    lenders = np.flatnonzero(full)
    source[~full] = lenders[DONOR_RANKS[~full][:, lenders].argmin(axis=1)]
    values = found[first[source]].reshape(BANDS, BINS_PER_BAND)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BINS_PER_BAND):
        keys = mix(keys * STEP + values[:, i])
    return keys.view(np.int64)


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sizes, prints, bands = [], [], []
            for text in raw(block, "text"):
                found = shingles(text, width)
                sizes.append(len(found))
                prints.append([int(v) for v in (found.sum().view(np.int64), mix(found + STEP).sum().view(np.int64))])
                bands.append(band_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id").combine_chunks(), pa.array(sizes, pa.int64()),
                    pa.array([p[0] for p in prints], pa.int64()), pa.array([p[1] for p in prints], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "size", "print1", "print2", "bands"],
            )

    return rows.mapInArrow(sign, "id long, size long, print1 long, print2 long, bands array<long>")


def _sets(rows: DataFrame, width: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = [shingles(text, width).tobytes() for text in raw(block, "text")]
            yield pa.RecordBatch.from_arrays([block.column("id").combine_chunks(), pa.array(sets, pa.binary())], ["id", "shingles"])

    return rows.mapInArrow(build, "id long, shingles binary")


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _joined_components(block: pa.Table) -> pa.Table:
    """Pairs of components (a, b) that a link between two sets of the block joins.

    Only sets apart from the centre are compared with all others.
    """
    component = block.column("component").to_numpy()
    apart = np.flatnonzero(block.column("apart").to_numpy(zero_copy_only=False))
    sets = [np.frombuffer(one, np.uint64) for one in block.column("shingles").to_pylist()]
    sizes = np.array([len(one) for one in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = uses > 1
    kept = repeated[column]
    row = np.repeat(np.arange(len(sets)), sizes)[kept]
    column = (np.cumsum(repeated) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(apart), len(sets)))
    for start in range(0, int(repeated.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        both += holds[apart] @ holds.T
    linked = 100 * both >= MIN_PERCENT * (sizes[apart][:, None] + sizes[None, :] - both)
    one, other = np.nonzero(linked & (component[apart][:, None] != component[None, :]))
    pairs = np.unique(np.sort(np.stack([component[apart[one]], component[other]], axis=1), axis=1), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def _links_beside_stars(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between components that share a bucket, found without its centre.

    Sets apart from the centre's component meet all sets of their bucket.  Both sides are
    dealt to blocks by a hash of the id, so a large bucket becomes many bounded tasks, and
    a bucket that its star joined almost whole costs a few passes over its rows.  Buckets
    with the same members are compared once.
    """
    now = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = now.where("id = centre").select("bucket", F.col("component").alias("main"))
    now = now.join(main, "bucket").withColumn("apart", F.expr("component != main"))
    weight = F.greatest("size", F.lit(1024))

    def n_blocks(total: Column) -> Column:
        return F.ceil(total / BLOCK_SHINGLES).cast("int")

    still_open = now.groupBy("bucket").agg(
        n_blocks(F.sum(F.when(F.col("apart"), weight))).alias("n_i"), n_blocks(F.sum(weight)).alias("n_j"),
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
    ).where("n > 2 and n_i > 0")
    still_open = still_open.groupBy("n", "x", "y").agg(F.min_by(F.struct("bucket", "n_i", "n_j"), "bucket").alias("o")).select("o.*")
    own_i, own_j = F.pmod(F.xxhash64("id", F.lit(2)), "n_i").cast("int"), F.pmod(F.xxhash64("id", F.lit(3)), "n_j").cast("int")

    def each(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    answers = F.transform(each("n_i"), lambda i: F.struct(i.alias("i"), F.col("own_j").alias("j")))
    asks = F.transform(each("n_j"), lambda j: F.struct(F.col("own_i").alias("i"), j.alias("j")))
    placed = now.join(still_open, "bucket").withColumns({"own_i": own_i, "own_j": own_j}).select(
        "id", "component", "apart", "bucket",
        F.explode(F.when(F.col("apart"), F.array_union(answers, asks)).otherwise(answers)).alias("block"),
    )
    rows = placed.join(sets, "id").select("bucket", "block.i", "block.j", "component", "apart", "shingles")
    return rows.groupBy("bucket", "i", "j").applyInArrow(_joined_components, "a long, b long").distinct()


def saved(rows: DataFrame) -> DataFrame:
    """The rows in the checkpoint folder, read by no more tasks than their number calls for.

    Later shuffles write a file for each task that reads them, so small tables would
    otherwise cost more files than rows.
    """
    rows = rows.checkpoint()
    return rows.coalesce(rows.count() // TASK_ROWS + 1)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): columns id and component, its smallest id.

    Every id takes the smallest label among its neighbours, then its label's label, until
    no label changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = saved(lower.join(target, "component").select("id", "old", F.least("component", "next").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Near-duplicate groups: columns ``id_col``, n_shingles and component_id.

    Ids are whole numbers.
    Words are separated by ASCII white space; upper-case ASCII letters equal lower-case
    ones.  ``component_id`` is the smallest id reachable over links.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows that repeat an id
    count as one document; each gives a row.  A row without an id joins its group of equal
    sets only.

    Equal sets are merged first.  Then each bucket proposes a star around the member that
    shares the most buckets with others: the least edited copy, which most others resemble.
    Members that stay apart from their centre are compared with the rest of their bucket,
    so no link is lost for want of a centre.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(rows, width).checkpoint()
    prints = ["size", "print1", "print2"]
    equal = signed.where("size > 0").groupBy(*prints).agg(F.min("id").alias("twin"), F.count("*").alias("copies")).checkpoint()
    # The id is part of the key, so copies of one text don't meet in one task.
    first = signed.where("size > 0").join(equal.select(*prints, F.col("twin").alias("id")), [*prints, "id"], "left_semi")

    single = first.select("id", "size", F.explode("bands").alias("bucket")).distinct()
    shared = single.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(single.join(shared, "bucket"))
    candidates = rows.join(members.select("id").distinct(), "id", "left_semi")
    sets = _sets(candidates, width).groupBy("id").agg(F.max("shingles").alias("shingles")).checkpoint()

    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(
        F.max_by(F.struct(F.col("id").alias("centre"), F.col("size").alias("centre_size")), F.struct("company", -F.col("id"))).alias("c")
    )
    members = saved(members.join(centres, "bucket").select("bucket", "id", "size", "c.*"))
    similar = f"100 * least(size, centre_size) >= {MIN_PERCENT} * greatest(size, centre_size)"
    rays = members.where("id != centre").where(similar)
    pairs = rays.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = saved(_confirm(saved(pairs), sets))
    labels = components(links)
    more = saved(_links_beside_stars(members, labels, sets))
    if not more.isEmpty():
        labels = components(links.union(more))

    groups = equal.join(labels.select(F.col("id").alias("twin"), "component"), "twin", "left")
    groups = groups.withColumn("component", F.coalesce("component", "twin")).where("copies > 1 or component != twin")
    found = _with_component(signed.select("id", *prints), groups.select(*prints, "copies", "component"), prints)
    return found.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _with_component(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the component of their group of equal sets, null for rows without a group.

    Groups that hold over a thousandth of all rows are fewer than a thousand.  They are sent
    to all tasks, so that their rows stay where they are; only the others are shuffled.
    """
    groups = groups.checkpoint()
    limit = rows.count() // LARGEST_GROUPS
    large, small = (groups.where(f"copies {sign} {limit}").drop("copies") for sign in (">", "<="))
    large = large.withColumnRenamed("component", "of_large")
    marked = rows.join(F.broadcast(large), keys, "left").withColumn("alone", F.expr("size = 0 or of_large is not null"))
    settled = marked.where("alone").select("id", *keys, F.col("of_large").alias("component"))
    return settled.unionByName(marked.where("not alone").select("id", *keys).join(small, keys, "left"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Of different ids the smallest stays.  Rows without an id, and ids that aren't numbers,
    go by a hash instead.  Of rows that repeat an id, one stays for each different text.
    Null texts and texts without words are near-duplicates of nothing, so all of them stay.
    """
    number = F.coalesce(number_id(docs, id_col), F.xxhash64(text_col))
    named = docs.select(number.alias("id"), F.col(text_col).alias("text"))
    lost = group(named, "id", "text").where("component_id != id").select(F.col("id").alias("lost")).distinct()
    kept = docs.join(lost, number == F.col("lost"), "left_anti")

    # What is left of repeated ids: only these rows are shuffled with their texts.
    repeated = saved(named.groupBy("id").count().where("count > 1").select(F.col("id").alias("again")))
    if repeated.isEmpty():
        return kept
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    plain = F.trim(F.regexp_replace(lower, r"[\x20\x09-\x0D]+", " "))
    several = kept.join(repeated, number == F.col("again"), "left_semi")
    names = [f"c{i}" for i in range(len(docs.columns))]
    several = several.select("*", number.alias("number"), F.sha2(plain, 256).alias("digest"), (F.coalesce(plain, F.lit("")) == "").alias("blank"))
    several = several.toDF(*names, "number", "digest", "blank")
    one = several.where("blank").unionByName(several.where("not blank").dropDuplicates(["number", "digest"]))
    alone = kept.join(repeated, number == F.col("again"), "left_anti")
    return alone.union(one.select(*names).toDF(*docs.columns))
