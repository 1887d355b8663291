"""Removes exact and near-duplicate lines across a corpus, using only built-in Spark functions.

A line's position (``place``) is its ``doc_id`` and ``line_no``. Each distinct line is represented by its first
position. The similarity search runs once per distinct line, so a line found in every document costs only a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    col,
    collect_set,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from keelmark.frames import with_columns, aliased_expressions
from keelmark.llm.columns import let, lines
from keelmark.llm.edit_join import find_similarity_edges, hash_words
from keelmark.llm.staging import stage
from keelmark.operators.components import connected_components
from keelmark.operators.skew import salted_join

# Any character other than a letter, digit or combining mark is a word separator.
_SEPARATORS = r"[^\p{LD}\p{M}]+"

# Lines are keyed by two hashes of their raw text. Case and punctuation variants are matched by the similarity join.
_LINE_KEY = ["key_a", "key_b"]


def normalized_words(line: Column | str) -> Column:
    """Split a line into lowercase words, dropping punctuation."""
    return array_remove(split(lower(line), _SEPARATORS), "")


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """Return every non-empty ``line`` with its ``place`` and key. Duplicate input rows yield duplicate positions."""
    exploded = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", posexplode(lines("text")).alias("line_no", "line")
    )
    occurrences = exploded.filter("line <> ''").select(
        struct("doc_id", "line_no").alias("place"), "line"
    )
    return with_columns(
        occurrences,
        **{name: f"xxhash64({seed}, line)" for seed, name in enumerate(_LINE_KEY)},
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the key, ``first`` position, ``count``, word ``codes`` and ``id`` of each distinct line that has words.

    Rows are sorted before ids are assigned, so the ids are deterministic across task retries.
    """
    aggregates = aliased_expressions(
        first="min(place)", count="count(*)", line="first(line)"
    )
    ordered = (
        _line_occurrences(docs)
        .groupBy(*_LINE_KEY)
        .agg(*aggregates)
        .sortWithinPartitions(*_LINE_KEY)
    )
    encoded = with_columns(
        ordered,
        codes=hash_words(normalized_words("line")),
        id=monotonically_increasing_id(),
    )
    return stage(encoded.filter("size(codes) > 0").drop("line"))


def _duplicate_occurrences(docs: DataFrame, similarity: float) -> DataFrame:
    """Return the rows of ``find_duplicate_lines``, once per copy of their document's row in ``docs``."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    distinct = _distinct_lines(docs)
    components = connected_components(
        find_similarity_edges(distinct.select("id", "codes"), similarity), stage
    ).toDF("id", "group")

    repeated = (
        distinct.drop("codes")
        .join(components, "id", "left")
        .filter("count > 1 OR group IS NOT NULL")
    )
    repeated = stage(with_columns(repeated, group="coalesce(group, id)"))
    first_positions = stage(
        repeated.groupBy("group").agg(
            *aliased_expressions(kept="min(first)", count="count(*)")
        )
    )
    repeated = salted_join(
        repeated, first_positions.drop("count"), ["group"], sizes=first_positions
    )
    repeated = stage(repeated.select(*_LINE_KEY, "count", "kept"))
    occurrences = salted_join(
        _line_occurrences(docs).drop("line"),
        repeated.drop("count"),
        _LINE_KEY,
        sizes=repeated,
    )
    duplicates = occurrences.filter("place <> kept")
    return duplicates.selectExpr(
        "place.*", "kept.doc_id AS kept_doc_id", "kept.line_no AS kept_line_no"
    )


def find_duplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``kept_doc_id`` and ``kept_line_no`` for each duplicate of an earlier line.

    Runs Spark jobs. Lines are split on line feeds, numbered from 0 and compared by their ``normalized_words``. Two
    lines match if their word edit distance is at most ``1 - similarity`` times the length of the longer one. In each
    connected component, the first occurrence by ``doc_id`` and then ``line_no`` is kept.

    Lines with no words, such as blank lines, are never duplicates. Rows with a null ``text`` or ``doc_id`` are
    ignored. Duplicate rows count as one document. Other columns are not read.
    """
    return _duplicate_occurrences(docs, similarity).distinct()


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``text``, and add their count as ``lines_removed``.

    Runs Spark jobs. All rows are returned, and the remaining lines are unchanged. A text with all its lines removed
    becomes empty, and a null text stays null.
    """
    lines_to_remove = (
        _duplicate_occurrences(docs, similarity)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("cut"))
    )
    packed = docs.select("doc_id", struct("*").alias("row"))
    # Arrays of line numbers are far larger in memory than on disk, so Spark must not broadcast them.
    joined = packed.filter("doc_id IS NOT NULL").join(
        stage(lines_to_remove).hint("merge"), "doc_id", "left"
    )
    joined = joined.unionByName(
        packed.filter("doc_id IS NULL"), allowMissingColumns=True
    )

    def remove_duplicate_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(all_lines) - 1), "cut")
        return array_join(
            transform(remaining_indices, lambda line_no: get(all_lines, line_no)), "\n"
        )

    is_unchanged = col("cut").isNull() | col("row.text").isNull()
    text = when(is_unchanged, col("row.text")).otherwise(
        let(lines("row.text"), remove_duplicate_lines)
    )
    removed_count = when(is_unchanged, 0).otherwise(size("cut")).cast("long")
    row = col("row").withField("text", text).withField("lines_removed", removed_count)
    return joined.select(row.alias("row")).select("row.*")
