"""Queries that run each corpus operator on the full tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from keelmark.llm import (
    bpe,
    language,
    mixing,
    quality,
    search,
    sharding,
    tables,
    toxicity,
)
from keelmark.llm.columns import in_fold
from keelmark.llm.line_dedup import dedup_lines
from keelmark.llm.near_duplicates import near_duplicate_groups
from keelmark.llm.token_counts import count_tokens, zipf_model
from keelmark.llm.vocabulary import load_vocabulary
from keelmark.sources.scratch import new_scratch_path

# Mix settings: round-robin source weights, a word budget of 1.5x the corpus, and at most two epochs per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2

SHARDS = 64


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        tables.read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = tables.read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 2, 4)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the rule that rejected it, if any."""
    docs = tables.read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(
        docs, tables.read_labels(spark, data_dir, "quality")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_cols = (
        f"quality.{name}"
        for name in (*count_fields, "base_failed", "kept", "rejected_by")
    )
    return quality.evaluate_quality(docs, rules).select("doc_id", *output_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = tables.read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, 3)
    model = toxicity.train_toxicity_model(
        docs, tables.read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding whose ID is divisible by 50."""
    vectors = search.quantized_vectors(
        tables.read_embeddings(spark, data_dir), "vec_id", "embedding"
    )
    return search.top_k(vectors.filter("id % 50 = 0"), vectors, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens, and its tokens under a unigram model of the 50k vocabulary."""
    token_counts = count_tokens(
        tables.read_documents(spark, data_dir), zipf_model(load_vocabulary())
    )
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute each source's target word count using the production weights."""
    return mixing.source_targets(
        sizes, mixing.round_robin_weights(sizes, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, source target and assigned shards in the weighted mix."""
    sizes = mixing.document_sizes(tables.read_documents(spark, data_dir))
    targets = mix_targets(sizes)
    report = mixing.mix_report(sizes, targets, mixing.plan_mix(sizes, targets))
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's shard and text length in bytes."""
    docs = tables.read_documents(spark, data_dir)
    output_path = new_scratch_path(spark, "shards")
    written = sharding.write_shards(
        docs, sharding.build_lookup_table(SHARDS), output_path
    )
    return written.selectExpr(
        "doc_id", "shard", "bigint(octet_length(text)) AS n_bytes"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(tables.read_documents(spark, data_dir).select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    return bpe.round_trip(
        tables.read_documents(spark, data_dir), load_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
