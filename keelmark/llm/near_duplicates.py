"""Near-duplicate document detection using word shingles and HyperMinHash sketches."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from keelmark.frames import aliased_expressions
from keelmark.llm.batches import map_texts
from keelmark.llm.groups import find_spanning_edges
from keelmark.llm.hyperminhash import SKETCH, Sketches, band_keys, sketch
from keelmark.llm.staging import stage
from keelmark.operators.components import connected_components
from keelmark.operators.skew import salted_join

_SUMMARY_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("n_bytes", pa.int64()),
        ("set_key", pa.binary()),
        ("sketch", pa.binary()),
    ]
)
_SUMMARY_DDL = "n_shingles bigint, n_bytes bigint, set_key binary, sketch binary"


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct ASCII-lowercased ``width``-word shingles. Shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(
                *(words[start:] for start in range(min(width, len(words)))),
                strict=False,
            ),
        )
    )


def _summarize(texts: list[bytes], width: int) -> pa.Array:
    rows = []
    for text in texts:
        shingles = shingle_set(text, width)
        hashes = np.sort(
            np.fromiter(map(xxh3_64_intdigest, shingles), "<u8", len(shingles))
        )
        fingerprints = (
            (xxh3_128_digest(hashes), sketch(hashes)) if shingles else (None, None)
        )
        rows.append((len(shingles), len(text), *fingerprints))
    return pa.array(rows, _SUMMARY_TYPE)


class ShingleSets:
    """Full shingle sets for exact one-to-many Jaccard comparisons between texts."""

    def __init__(self, texts: list[bytes], width: int, threshold: Fraction) -> None:
        shingle_ids = defaultdict(count().__next__)
        self._sets = [
            np.fromiter(map(shingle_ids.__getitem__, shingle_set(text, width)), np.intp)
            for text in texts
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marks = np.zeros(len(shingle_ids), bool)
        self._threshold = threshold

    def matches(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` whose Jaccard similarity to ``row`` is at least the threshold."""
        sizes = self._sizes[others]
        self._marks[self._sets[row]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[other] for other in others.tolist()])
        ]
        self._marks[self._sets[row]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        union_sizes = self._sizes[row] + sizes - intersection_sizes
        return others[
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        ]


def _find_duplicate_components(
    docs: DataFrame, distinct_sets: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Find connected components of distinct sets: cluster candidates by sketch, then verify on the full sets."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    # If one extra shingle would put a set below the threshold, it can only match exact duplicates.
    large_enough = (
        col("n_shingles") * ratio.denominator
        >= (col("n_shingles") + 1) * ratio.numerator
    )
    bands = distinct_sets.filter(large_enough).select(
        explode(band_keys("sketch", threshold)).alias("group"),
        "id",
        lit(SKETCH.itemsize).alias("size"),
    )
    edges = find_spanning_edges(
        bands,
        distinct_sets.selectExpr("id", "sketch AS payload"),
        partial(Sketches, threshold=threshold),
    )
    clusters = connected_components(edges, stage).toDF("id", "group")
    candidates = stage(
        clusters.join(distinct_sets.selectExpr("id", "n_bytes AS size"), "id")
    )
    texts = docs.selectExpr("bigint(doc_id) AS id", "binary(text) AS payload").filter(
        r"text RLIKE '\\S'"
    )
    return connected_components(
        find_spanning_edges(
            candidates, texts, partial(ShingleSets, width=width, threshold=ratio)
        ),
        stage,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row. Runs Spark jobs.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Each connected
    component is identified by its smallest ``doc_id``, and that document is kept. Identical sets are
    deduplicated before comparison, and all other matches are verified on the full sets. For pairs exactly at
    the threshold, the sketches have a false negative rate of about 1 in 100,000.

    Null or blank text has no shingles and never matches. Rows with a null ``doc_id`` never match either, and are
    kept with a null component. Duplicate rows get the same result. Only ``doc_id`` and ``text`` are read.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    summary = map_texts(
        "text", lambda: partial(_summarize, width=shingle_words), _SUMMARY_DDL
    )
    summaries = docs.select(
        col("doc_id").cast("long"), summary.alias("summary")
    ).select("doc_id", "summary.*")
    summaries = stage(summaries)
    is_comparable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = summaries.filter(is_comparable).groupBy(
        "set_key", "n_shingles", "sketch"
    )
    distinct_sets = stage(
        distinct_sets.agg(
            *aliased_expressions(
                id="min(doc_id)", count="count(*)", n_bytes="max(n_bytes)"
            )
        )
    )

    components = _find_duplicate_components(
        docs, distinct_sets, shingle_words, threshold
    ).toDF("id", "component")
    duplicates = distinct_sets.select("set_key", "id", "count").join(
        components, "id", "left"
    )
    duplicates = duplicates.filter("count > 1 OR component IS NOT NULL")
    duplicates = stage(
        duplicates.selectExpr(
            "set_key", "count", "coalesce(component, id) AS component"
        )
    )
    summaries = summaries.select("doc_id", "n_shingles", "set_key")
    joined = salted_join(
        summaries.filter(is_comparable),
        duplicates.drop("count"),
        ["set_key"],
        "left",
        sizes=duplicates,
    )
    return joined.unionByName(
        summaries.filter(~is_comparable), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicate_groups``, with all columns. Runs Spark jobs.

    Rows are also deduplicated by ``doc_id``, except that all rows with a null ``doc_id`` are retained.
    """
    dropped_ids = stage(
        near_duplicate_groups(docs, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    deduped = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return deduped.join(
        dropped_ids, deduped["doc_id"] == dropped_ids["doc_id"], "left_anti"
    ).union(docs.filter("doc_id IS NULL"))
