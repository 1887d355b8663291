"""Tests for line deduplication against a brute-force pairwise comparison in pure Python."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from keelmark.frames import create_local_dataframe, session_with
from keelmark.llm import edit_join, line_dedup, simhash
from keelmark.llm.line_dedup import dedup_lines, find_duplicate_lines
from keelmark.llm.staging import stage
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    make_random_words,
    get_physical_plan,
    make_random_text,
    reference_connected_components,
    with_clashing_columns,
)


def edit_distance(a: tuple[str, ...], b: tuple[str, ...]) -> int:
    costs = list(range(len(b) + 1))
    for row, left in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (left != right),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_duplicate_lines(
    texts: list[str | None], similarity: float = 0.8
) -> list[tuple]:
    """Return the position of each duplicate line, followed by that of the canonical line kept instead."""
    words_by_position = {
        (doc_id, line_no): words
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if (words := tuple(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower())))
    }
    first_seen = {words: pos for pos, words in reversed(words_by_position.items())}
    max_edit_ratio = 1 - Fraction(str(similarity))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if edit_distance(a, b) <= max_edit_ratio * max(len(a), len(b))
    ]
    canonical = reference_connected_components(first_seen.values(), edges)
    return [
        (*pos, *canonical[first_seen[words]])
        for pos, words in words_by_position.items()
        if canonical[first_seen[words]] != pos
    ]


@pytest.mark.parametrize(
    ("distance", "fingerprints"),
    [(0, 5), (3, 100), (3, 10**6), (3, 10**11), (6, 10**4)],
)
def test_fingerprints_within_hamming_distance_share_a_key(distance, fingerprints):
    masks = simhash.key_masks(distance, fingerprints)
    rng = random.Random(0)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() > fingerprints for mask in masks)


def test_simhash_matches_bitwise_majority_across_input_lengths(spark):
    arrays = [
        [f"w{i}" for i in range(length)]
        for length in (0, 1, 2, 126, 127, 128, 254, 255, 40_000)
    ]
    arrays += [["same"] * length for length in (127, 128, 1_000)]
    df = spark.createDataFrame(list(enumerate(arrays)), "id int, words array<string>")

    def reference_simhash(words: list[str]) -> int:
        hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    actual = sorted(
        (row.id, row.fingerprint % 2**64)
        for row in simhash.simhashes(df, "words").collect()
    )
    assert actual == [
        (i, reference_simhash(words)) for i, words in enumerate(arrays) if words
    ]


def test_each_similar_fingerprint_pair_is_found_once_under_key_skew(no_broadcast):
    rng = random.Random(0)
    uniform_hashes = [rng.getrandbits(63) for _ in range(100)]
    fingerprints = {
        *(rng.getrandbits(14) for _ in range(800)),
        *uniform_hashes,
        *(value ^ 0b101 for value in uniform_hashes),
    }
    df = no_broadcast.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (low, high)
        for low, high in combinations(sorted(fingerprints), 2)
        if (low ^ high).bit_count() <= 3
    ]
    assert (
        sorted(map(tuple, simhash.find_similar_fingerprints(df, 3).collect()))
        == expected
    )


def test_finds_near_duplicate_clusters_and_boilerplate_lines(no_broadcast):
    """Reordered lines share n-grams but are dissimilar, so comparing only to an n-gram's first line misses matches."""
    rng, lines = random.Random(0), []
    for cluster in range(6):
        words = make_random_words(70, cluster)
        variants = [
            words,
            words[::-1],
            *(words[shift:] + words[:shift] for shift in (6, 12, 18)),
        ]
        lines += [
            replace_random_words(
                rng.choice(variants), rng.randint(0, 2), rng.randint(1, 10**6)
            )
            for _ in range(25)
        ]
    rng.shuffle(lines)
    texts = [
        f"Home | About\n{' '.join(words)}\n\n{make_random_text(8, 100 + seed)}"
        for seed, words in enumerate(lines)
    ]
    texts += EDGE_CASE_TEXTS * 2
    actual = find_duplicate_lines(make_corpus(no_broadcast, texts))
    expected = brute_force_duplicate_lines(texts)
    assert values(actual, *actual.columns) == expected
    assert (
        sum(
            line_no == 1 and lines[doc_id] != lines[canonical_id]
            for doc_id, line_no, canonical_id, _ in expected
        )
        > 40
    )


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_finds_all_similar_lines_up_to_max_edit_distance(spark, similarity):
    """Use synthetic lines: evenly spaced edits change the most n-grams, and a three-token vocabulary repeats them."""
    rng, lines = random.Random(0), []
    for length in range(1, 22):
        for edit_type in range(4):
            words = make_random_words(length, 4 * length + edit_type)
            edits = int(length * (1 - Fraction(str(similarity)))) + (edit_type == 3)
            edit_positions = {
                (2 * edit + 1) * length // (2 * edits) for edit in range(edits)
            }
            edited = [
                (
                    ("" if edit_type in (1, 2) else f"{word}0")
                    if i in edit_positions
                    else word
                )
                for i, word in enumerate(words)
            ]
            lines += [edited, words] if edit_type == 2 else [words, edited]
    lines += [rng.choices("abc", (6, 2, 1), k=rng.randint(1, 16)) for _ in range(80)]
    texts = [" ".join(words) for words in lines]
    actual = find_duplicate_lines(make_corpus(spark, texts), similarity=similarity)
    expected = brute_force_duplicate_lines(texts, similarity)
    assert values(actual, *actual.columns) == expected
    assert len(expected) > 60


def test_removes_only_duplicate_lines_without_python_udfs(spark, monkeypatch):
    plans = []
    for module in (line_dedup, edit_join):
        monkeypatch.setattr(
            module, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
        )
    long_words = make_random_words(70_000, 1)
    near_dup_words = make_random_words(3_000, 2)
    rows = [
        *[(1, "All rights reserved.\n\nfirst words\n---\nall RIGHTS,  reserved")] * 2,
        (2, "---\nAll rights reserved!\r\n\nsecond words\n"),
        (3, "first words"),
        (4, None),
        (None, "first words"),
        (5, "again\n" * 20_000),
        (6, f"{' '.join(long_words)}\n{' '.join(near_dup_words)}"),
        (
            7,
            f"{' '.join(replace_random_words(near_dup_words, 1, 3))}\nlast words\n{' '.join(long_words).upper()}",
        ),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"),
        "line_no",
        "lines_removed",
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    assert values(result, "doc_id", "text", "lines_removed", "cut") == [
        (None, "first words", 0, "mine"),
        *[(1, "All rights reserved.\n\nfirst words\n---", 1, "mine")] * 2,
        (2, "---\n\nsecond words\n", 1, "mine"),
        (3, "", 1, "mine"),
        (4, None, 0, "mine"),
        (5, "again\n", 19_999, "mine"),
        (*rows[-2], 0, "mine"),
        (7, "last words", 2, "mine"),
    ]
    assert not regex.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        values(dedup_lines(make_corpus(spark, [])), "doc_id", "text", "lines_removed")
        == []
    )


def test_count_tables_are_not_inlined_in_plans_or_copied_per_row(spark):
    lines = stage(
        spark.range(50).selectExpr("id", "sequence(int(id), int(id) + 9) AS codes")
    )
    plan = get_physical_plan(edit_join._prefixes(lines, 0.8))
    assert len(plan) < 50_000
    assert " AS levels" not in plan


def test_tokenizes_once_and_only_after_exact_deduplication(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        line_dedup, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    result = dedup_lines(
        make_corpus(spark, ["Read more", "read, MORE!\n--", "--\nRead more"])
    )
    assert values(result, "doc_id", "text") == [(0, "Read more"), (1, "--"), (2, "--")]
    (tokenize_plan,) = (plan for plan in plans if "lower(" in plan)
    assert tokenize_plan.count("lower(") == 1 and tokenize_plan.index(
        "lower("
    ) < tokenize_plan.index("Exchange")


def count_replicated_rows(node) -> int:
    """Count the rows that an executed physical plan generated by replicating rows across a range of tasks."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_replicated_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_replicated_rows(node.plan())
    replicates_rows = name == "Generate" and "sequence(" in node.generator().toString()
    child_rows = sum(
        count_replicated_rows(node.children().apply(i))
        for i in range(node.children().size())
    )
    return child_rows + (
        node.metrics().apply("numOutputRows").value() if replicates_rows else 0
    )


def test_dissimilar_lines_sharing_a_passage_are_not_replicated_quadratically(
    no_broadcast, monkeypatch
):
    spark = session_with(no_broadcast, {"spark.sql.shuffle.partitions": "32"})
    replicated_counts = []

    def count_and_stage(df):
        if regex.search(r"Generate explode\(sequence.*\bgram#", get_physical_plan(df)):
            df.collect()
            replicated_counts.append(
                count_replicated_rows(df._jdf.queryExecution().executedPlan())
            )
        return stage(df)

    monkeypatch.setattr(edit_join, "stage", count_and_stage)
    codes_expr = "concat(sequence(0, 13), sequence(int(id) * 6 + 100, int(id) * 6 + 105)) AS codes"
    assert edit_join.find_similarity_edges(
        stage(spark.range(400).selectExpr("id", codes_expr)), 0.8
    ).isEmpty()
    assert 0 < sum(replicated_counts) <= 400 * 20


def test_multi_block_hot_gram_emits_each_pair_once_with_bounded_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_join, "_BLOCK_LINES", 4)
    line_expr = "struct(id, id >= 20 AS core) AS line"
    hot_gram_df = spark.range(200).selectExpr(
        "7L AS gram", "200 AS count", "20 AS loose", line_expr
    )
    pairs_df = edit_join._hot_gram_pairs(stage(hot_gram_df)).select("x.id", "y.id")
    assert sorted(map(tuple, pairs_df.collect())) == [
        (x, y) for x in range(20) for y in range(200)
    ]
    assert (
        count_replicated_rows(pairs_df._jdf.queryExecution().executedPlan())
        == 20 * 8 + 200 * 5
    )


def test_finds_similar_lines_among_dissimilar_lines_sharing_a_passage(
    spark, monkeypatch
):
    """Use synthetic lines, some too long for sketches. Edited copies share little beyond the common passage."""
    monkeypatch.setattr(edit_join, "_BLOCK_LINES", 8)
    lines = []
    for length, num_originals in ((20, 24), (240, 9)):
        passage, edits = [
            f"p{length}w{i}" for i in range(length * 7 // 10)
        ], length // 5
        for line_index in range(num_originals):
            unique_words = [
                f"l{length}n{line_index}w{i}" for i in range(length - len(passage))
            ]
            edit_positions = [
                *range(0, len(unique_words), 2),
                *range(1, len(unique_words), 2),
            ][: edits + (line_index % 3 == 0)]
            lines += [
                unique_words + passage,
                [
                    word + "x" * (i in edit_positions)
                    for i, word in enumerate(unique_words)
                ]
                + passage,
            ]
    texts = [" ".join(words) for words in lines]
    actual = find_duplicate_lines(make_corpus(spark, texts))
    expected = brute_force_duplicate_lines(texts)
    assert values(actual, *actual.columns) == expected
    assert len(expected) == 16 + 6
