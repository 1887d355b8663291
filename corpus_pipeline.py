"""Pipeline from raw documents to a tokenized training mix. Each stage is written as Parquet and read by the next.

Every stage processes the full text of each document and supports empty input. All stages except the last preserve
the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from keelmark.frames import with_columns
from keelmark.llm import bpe, mixing, quality, tables
from keelmark.llm.columns import WORD
from keelmark.llm.line_dedup import dedup_lines
from keelmark.llm.near_duplicates import drop_near_duplicates
from keelmark.llm.queries import mix_targets
from keelmark.llm.staging import stage
from keelmark.llm.vocabulary import load_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed minimum thresholds or the rules learned from the quality labels.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    rules = quality.learn_quality_rules(
        docs, tables.read_labels(spark, sf_dir, "quality")
    )
    return quality.drop_low_quality(docs, rules)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Documents that lose all their words are dropped.

    A duplicate line is kept in the document with the smallest id. Null and empty texts pass through, and
    duplicate rows have the same lines removed.
    """
    deduped = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    filtered = deduped.filter((col("lines_removed") == 0) | col("text").rlike(WORD))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return filtered.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingle similarity of at least 0.8).

    Null and empty texts pass through. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards, using each document at most twice.

    Null is treated as a separate source. Texts without words are excluded, and duplicate rows are sampled together.
    """
    sizes = mixing.document_sizes(docs)
    packed = docs.select("doc_id", "source", struct("*").alias("original"))
    return mixing.mix_documents(
        packed, mixing.plan_mix(sizes, mix_targets(sizes))
    ).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    No rows are dropped. Null and empty texts have no tokens. Existing columns with these names are overwritten.
    """
    encoded = bpe.round_trip(docs, load_vocabulary())
    checked = with_columns(
        encoded,
        n_tokens="bigint(size(token_ids))",
        round_trips="decoded = binary(coalesce(text, ''))",
    )
    return checked.drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = tables.read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
