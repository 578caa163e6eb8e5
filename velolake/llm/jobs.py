"""Corpus jobs over a folder of tables: ``job(spark, root)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import (additive_model, alignment, bpe_stream, decontamination, harmonic, line_rules, pitman_yor, secrets,
                           sharding, simhash, surrogates, voronoi, whitening)
from velolake.session import read_table

# Score from which a document counts as good.
ACCEPTED_QUALITY = 0.7


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 40, its place there, and its shard once one more is added."""
    tree = sharding.even_tree(regions=4, racks=2, shards=5)
    placed = sharding.shard_documents(read_table(spark, root, "documents"), tree, sharding.with_new_region(tree, 40))
    return placed.withColumn("law", F.lit("key"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and line measures of every document and whether the line rules keep it."""
    return line_rules.judge_lines(read_table(spark, root, "documents")).drop("text_key", "boilerplate")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    counts = [secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_text(F.sort_array(F.concat("base", "added"))).alias("spans"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    path = path or tokenizer_file("byte_bpe_50k.json")
    both = read_table(spark, root, "documents").select("doc_id", bpe_stream.round_trip(F.col("text"), path).alias("both"))
    return both.select("doc_id", F.floor(F.octet_length("both.ids") / 4).alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("both.text").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    path = path or tokenizer_file("word_bpe_49k.json")
    return harmonic.pack_documents(read_table(spark, root, "documents"), path, end_id=2)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, root, "embeddings")
    return voronoi.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def quality_held_out() -> Column:
    """Whether a document's label is kept for testing the quality model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> additive_model.AdditiveModel:
    """The quality model of ``docs`` fitted on the labels that are not held out."""
    return additive_model.fit(docs, labels.where(~quality_held_out()).select("doc_id", "quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    score = quality_model(docs, read_table(spark, root, "labels")).score(F.col("text"))
    scored = docs.select("doc_id", quality_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def private_text_replaced(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """Every document's text with personal data replaced by keyed surrogates."""
    return surrogates.replace_private(read_table(spark, root, "documents").select("doc_id", "text"), key)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = pitman_yor.score_documents(docs, ~held_out)
    return scored.withColumn("held_out", held_out)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates on the first eight principal components, with variance 1."""
    whole = whitening.whiten(read_table(spark, root, "embeddings"), components=8, scale=1024, shift=100_000)
    places = F.arrays_zip("whitened", "explained")
    return whole.select("vec_id", "n", "deviation", "identity_error", F.posexplode(places).alias("place", "at")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def aligned_tokenizers(spark: SparkSession, root: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece-based tokenizer match in every document."""
    return alignment.align_tokenizers(read_table(spark, root, "documents"), byte_path or tokenizer_file("byte_bpe_50k.json"),
                                      piece_path or tokenizer_file("piece_bpe_32k.model"))
