"""Test BPE round trips and parity with tiktoken, and unigram token counts against brute-force segmentation."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import batched
from unicodedata import category

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from keelmark.frames import create_local_dataframe
from keelmark.llm import bpe, queries, token_counts
from keelmark.llm.rank_queue import RankQueue
from keelmark.llm.token_counts import PrefixTrie, UnigramModel, count_tokens, zipf_model
from keelmark.llm.vocabulary import Vocabulary
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
SHORT_TOKENS = st.text("ab ", min_size=2, max_size=5).map(str.encode)


def make_tiktoken_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def brute_force_token_count(model: UnigramModel, text: str | None) -> int:
    """Return the token count of the lowest-cost segmentation, found by recursively trying every prefix."""
    unknown_score = min(model.scores.values(), default=0.0) - 10

    @cache
    def score_best_segmentation(suffix: bytes) -> tuple[int, int]:
        candidates = []
        for split in range(1, len(suffix) + 1):
            if (
                score := model.scores.get(
                    suffix[:split], unknown_score if split == 1 else None
                )
            ) is not None:
                cost, n_tokens = score_best_segmentation(suffix[split:])
                candidates.append((cost + round(-score * 1e6), n_tokens + 1))
        return min(candidates, default=(0, 0))

    return sum(
        score_best_segmentation(pre_token.encode())[1]
        for pre_token in regex.findall(model.pattern, text or "")
    )


@pytest.mark.parametrize("ranks", [1, 64, 65, 300_000])
def test_rank_queue_yields_lowest_rank_with_interleaved_pushes(ranks):
    rng = random.Random(0)
    queue = RankQueue(ranks)
    pending = defaultdict(list)

    def push() -> None:
        rank = rng.randrange(ranks)
        position = rng.randrange(50)
        queue.bucket(rank).append(position)
        pending[rank].append(position)

    for _ in range(1_000):
        push()
    for limit in (ranks // 2, ranks):
        for rank, positions in queue.drain(limit):
            assert rank == min(pending) < limit and positions == sorted(
                pending.pop(rank)
            )
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                push()
        assert min(pending, default=ranks) >= limit


@HYPOTHESIS_SETTINGS
@given(
    st.lists(SHORT_TOKENS, unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=40), max_size=4),
)
def test_bpe_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = Vocabulary(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    expected = list(map(make_tiktoken_encoder(vocabulary).encode_ordinary, texts))
    assert (
        bpe.Encoder(vocabulary).encode([text.encode() for text in texts]).to_pylist()
        == expected
    )


def test_pre_tokenization_matches_tiktoken_across_unicode(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 10_000)
    encoder = bpe.Encoder(vocabulary)
    reference_encoder = make_tiktoken_encoder(vocabulary)
    # All letters, digits and whitespace are in the first four Unicode planes.
    encodable = [
        character
        for character in map(chr, range(0x40000))
        if category(character) != "Cs"
    ]
    for characters in batched(encodable, 5_000):
        text = "".join(f"a{character}'s  {character}1 " for character in characters)
        assert encoder.encode([text.encode()]).to_pylist() == [
            reference_encoder.encode_ordinary(text)
        ]


def test_bpe_query_digests_match_tiktoken(spark, sample_dir, vocabulary):
    reference_encoder = make_tiktoken_encoder(vocabulary)
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference_encoder.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    actual = queries.bpe_round_trip(spark, sample_dir)
    assert values(actual, *actual.columns) == sorted(expected)


def test_edge_case_texts_and_long_pre_tokens_round_trip(spark, vocabulary):
    long_pre_tokens = [
        "a" * 30_001,
        " " * 9_000,
        "=-" * 10_000,
        make_random_text(5_000, 0).replace(" ", ""),
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *long_pre_tokens, make_random_text(100_000, 1)]
    docs = with_clashing_columns(make_corpus(spark, texts), "token_ids", "decoded")
    result = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    encode = make_tiktoken_encoder(vocabulary).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "mine")
        for doc_id, text in enumerate(texts)
    ]
    assert values(result, "doc_id", "token_ids", "decoded", "row") == expected
    assert "Exchange" not in get_physical_plan(result)


def test_invalid_utf8_round_trips_and_unknown_ids_decode_to_null(spark, vocabulary):
    # The first bytes are deliberately not valid UTF-8.
    invalid_utf8_df = bpe.encode_texts(
        spark.sql("SELECT string(X'FF61C328F09F') AS text"), vocabulary
    )
    assert values(bpe.decode_tokens(invalid_utf8_df, vocabulary), "decoded") == [
        bytes.fromhex("FF61C328F09F")
    ]
    id_lists = [[0], None, [], [0, None], [-1], [10**6], [0, 0]]
    token_ids_df = create_local_dataframe(
        spark, enumerate(id_lists), "n int, token_ids array<int>"
    )
    decoded = [
        row[1]
        for row in values(
            bpe.decode_tokens(token_ids_df.coalesce(1), vocabulary), "n", "decoded"
        )
    ]
    assert decoded == [b"!", None, b"", None, None, None, b"!!"]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        SHORT_TOKENS | st.sampled_from([b"a", b"b"]),
        st.integers(-6, -1).map(float),
        max_size=25,
    ),
    st.lists(st.text("ab é", max_size=30), max_size=5),
)
def test_unigram_counts_match_brute_force_including_ties(scores, texts):
    model = UnigramModel(scores)
    counts = (
        PrefixTrie(model)
        .count([text.encode() for text in texts])
        .field("n_tokens")
        .to_pylist()
    )
    assert counts == [brute_force_token_count(model, text) for text in texts]


def test_trie_reuses_shared_prefixes_and_resets_when_full(monkeypatch):
    trie = PrefixTrie(
        UnigramModel({b"inter": -1.0, b"nal": -2.0, b"net": -2.0, b"intern": -1.5})
    )
    assert [
        trie.insert(word) for word in (b"internal", b"internet", b"intern", b"internal")
    ] == [2, 2, 1, 2]
    assert len(trie) == len("internal") + len("et")
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", 5)
    assert trie.count([b"net"]).to_pylist() == [{"n_pre_tokens": 1, "n_tokens": 1}]
    assert len(trie) == len("net")


def test_unigram_counts_for_sample_and_edge_case_texts(spark, data_root, vocabulary):
    model = zipf_model(vocabulary)
    data_dir = f"{data_root}/sf0.001"
    expected = [
        (row["doc_id"], brute_force_token_count(model, row["text"]))
        for row in read_sample_rows(data_dir, "documents")
    ]
    assert values(
        queries.unigram_token_counts(spark, data_dir), "doc_id", "n_tokens"
    ) == sorted(expected)

    docs = with_clashing_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS * 2, " the" * 300_000, "\x01" * 200_000]),
        "n_tokens",
    )
    counts = [
        row[1:]
        for row in values(count_tokens(docs, model), "doc_id", "n_tokens", "count")
    ]
    expected = [
        *(brute_force_token_count(model, text) for text in EDGE_CASE_TEXTS * 2),
        300_000,
        200_000,
    ]
    assert counts == [(count, "mine") for count in expected]


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = bpe.encode_texts(
        count_tokens(make_corpus(spark, []), zipf_model(vocabulary)), vocabulary
    )
    assert values(bpe.decode_tokens(encoded, vocabulary), "n_tokens", "decoded") == []
