"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keelmark.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "\n\nblank lines\n\n",
    "no break em\u0085next\x1cfile line",
    "İstanbul ǅ ß ﬁn é 日本語のテキスト 😀👩‍👩‍👧 \x00 ﻿",
    "it's they'RE we'll'd  '  <|endoftext|>   ",
]


def make_random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def make_random_text(count: int, seed: int) -> str:
    return " ".join(make_random_words(count, seed))


def replace_random_words(words: Sequence[str], edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``edits`` randomly chosen words replaced by new ones."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), edits),
            make_random_words(edits, -seed),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns, plus any in ``names``."""
    internal_names = (
        "id",
        "row",
        "count",
        "group",
        "size",
        "label",
        "words",
        "key",
        "cut",
        "slot",
        "document",
        "odd.name",
    )
    return docs.withColumns(dict.fromkeys((*internal_names, *names), lit("mine")))


def reference_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
