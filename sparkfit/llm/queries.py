"""Jobs that run the text operators over whole tables with production settings.

Each takes the session and the folder that holds the tables, and returns a DataFrame.
Jobs that need a vocabulary read it from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import bpe, decontaminate, hilbert, language_model, line_rules, near_duplicates, pii, site_quality
from sparkfit.llm import substrings, token_counts, toxicity, whitening
from sparkfit.session import read_table

N_SHARDS = 24
MAX_TOKENS = 512
DEDUP_SHINGLE_WORDS = 4


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by the checksum of their id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: score, prediction and whether its label was held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit(docs, labels, usable=~held_out(F.col("id")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def hilbert_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to equal shards along a Hilbert curve of source, language and size."""
    placed = hilbert.shard(read_table(spark, root, "documents"), N_SHARDS, ["source", "lang"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and their decoding, as digests."""
    encoded = bpe.encode_decode(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with each passage's place and edits."""
    return decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words or more that appear earlier."""
    return substrings.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def site_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and from its source, by language within it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return site_quality.assess(docs, site_quality.fit(docs, labels), F.col("source"), F.col("lang"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of each is kept."""
    groups = near_duplicates.group(read_table(spark, root, "documents"), width=DEDUP_SHINGLE_WORDS)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return line_rules.assess(docs, line_rules.fit(docs, labels))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.detect(read_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(kind) for kind in pii.BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that a seventh of them never trained."""
    docs = read_table(spark, root, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score(docs, language_model.fit(docs.where(~unseen)))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", unseen.alias("held_out"), *columns)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight leading components, scaled to unit variance."""
    whitened = whitening.whiten(read_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
