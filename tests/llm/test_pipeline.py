"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from keelmark.frames import create_local_dataframe
from keelmark.llm import edit_join, tables
from keelmark.llm.staging import stage
from tests.compare import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    make_random_words,
    make_random_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FOOTER = "Subscribe to our newsletter"


def write_tables(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    docs = with_clashing_columns(
        create_local_dataframe(spark, documents, DOCUMENTS_SCHEMA),
        "quality",
        "lines_removed",
        "kept",
        "shard",
    )
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        create_local_dataframe(spark, labels, LABELS_SCHEMA).toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def wrap_words(words: list[str], width: int) -> str:
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_each_stage_produces_expected_output(spark, tmp_path, vocabulary):
    clean = {
        doc_id: f"{make_random_text(80, doc_id)}\n{FOOTER}" for doc_id in range(60)
    }
    low_quality = {
        doc_id: make_random_text(80, doc_id).upper().replace(" ", "$$ ")
        for doc_id in range(100, 130)
    }
    words = make_random_words(300, 200)
    duplicates = {
        200: wrap_words(words, 11),
        201: wrap_words([*words, "more"], 17),
        202: clean[3],
    }
    texts = clean | low_quality | duplicates | dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], text and len(text) or None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n in clean), None) for n in [*clean, *low_quality] if n % 3]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[5]], labels)

    docs = tables.read_documents(spark, data_dir)
    results = []
    input_dtypes = docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        results.append(collect_records(docs))
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert sorted(row["doc_id"] for row in filtered) == sorted([*clean, *duplicates, 5])
    assert {row["doc_id"] for row in line_deduped} == {*clean, 200, 201}
    assert [row["doc_id"] for row in line_deduped if FOOTER in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in doc_deduped) == [*clean, 200]
    words_before, words_after = (
        sum(len(row["text"].split()) for row in records)
        for records in (doc_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 0.03 * words_before
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    decoded = [
        (row["doc_id"], b"".join(map(tokens_by_id.get, row["token_ids"])).decode())
        for row in encoded
    ]
    assert sorted(decoded) == sorted((row["doc_id"], row["text"]) for row in mixed)
    assert all(
        row["round_trips"] and row["shard"] == row["lines_removed"] == "mine"
        for row in encoded
    )


def test_lightly_edited_duplicate_is_removed_after_both_dedup_stages(spark, tmp_path):
    # A synthetic document, and a near duplicate with the same line breaks and one or two words changed in six lines.
    original = [make_random_words(30, line_no) for line_no in range(20)]
    edited = [
        replace_random_words(words, 1 + n % 2, 100 + n) if n < 6 else words
        for n, words in enumerate(original)
    ]
    texts = [
        *("\n".join(map(" ".join, lines)) for lines in (original, edited)),
        make_random_text(80, 200),
    ]
    line_deduped_df = stage(
        corpus_pipeline.remove_repeated_lines(
            spark, make_corpus(spark, texts), str(tmp_path)
        )
    )
    doc_deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, line_deduped_df, str(tmp_path)
    )
    assert values(doc_deduped_df, "doc_id", "text") == [(0, texts[0]), (2, texts[2])]


def test_shared_passage_does_not_produce_quadratic_line_pairs(
    spark, tmp_path, monkeypatch
):
    # Synthetic lines: half only quote the passage, and half are near duplicates of it.
    passage, staged_dfs = make_random_words(60, 0), []
    quoting_lines = [
        f"{make_random_text(30, seed)} {' '.join(passage)}" for seed in range(1, 201)
    ]
    near_duplicates = [
        " ".join(replace_random_words(passage, 1 + seed % 6, seed))
        for seed in range(1_001, 1_201)
    ]
    monkeypatch.setattr(
        edit_join, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    line_deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_corpus(spark, quoting_lines + near_duplicates), str(tmp_path)
    )
    assert values(line_deduped_df, "doc_id", "text") == list(
        enumerate([*quoting_lines, near_duplicates[0]])
    )
    assert max(
        df.count() for df in staged_dfs if df.columns[:2] == ["a", "b"]
    ) < 5 * len(quoting_lines + near_duplicates)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result.count() == 0 and "token_ids" in result.columns
