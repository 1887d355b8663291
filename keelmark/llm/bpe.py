"""Byte-level BPE encoding and decoding. All transformations are narrow, so there is no shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keelmark.llm.batches import TextWorker, map_texts, slice_bounds
from keelmark.llm.rank_queue import RankQueue
from keelmark.llm.vocabulary import Vocabulary, pre_tokenize

# A task resets its cache of encoded pre-tokens once the estimated size exceeds this limit.
MEMO_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NONE = -1


class _Tokens(NamedTuple):
    """A doubly linked list of tokens, stored as arrays indexed by each token's starting byte offset.

    The arrays hold the token's id, the previous and next tokens' offsets, and its merge rank with the next token.
    """

    data: bytes
    ids: memoryview
    before: memoryview
    after: memoryview
    pairs: memoryview


class Encoder:
    """BPE encoder that merges the lowest-ranked adjacent pair, leftmost on ties, until no pair is in the vocabulary.

    Tokens form a linked list over byte offsets, and candidate pairs are held in a ``RankQueue``. The queue uses
    lazy deletion: entries invalidated by a merge are skipped when dequeued. The input is never rescanned, so a
    multi-megabyte pre-token takes about as long to encode as the same bytes split into short words.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._pattern = vocabulary.pattern
        self._rank_limit = max(self._ranks.values()) + 1
        self._queue = RankQueue(self._rank_limit)
        self._byte_ranks = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        )
        self._byte_pair_ranks = np.full((256, 256), _NONE, _TOKEN_ID_DTYPE)
        for token, rank in self._ranks.items():
            if len(token) == 2:
                self._byte_pair_ranks[token[0], token[1]] = rank
        self._forget()

    def _forget(self) -> None:
        """Reset the cache and seed it with the vocabulary.

        A pre-token that is in the vocabulary encodes as one token, even if no sequence of merges would produce it.
        """
        self._memo = {
            token: rank.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
            for token, rank in self._ranks.items()
        }
        self._memo_bytes = 0

    def _queue_bytes(self, data: bytes, bounds: np.ndarray) -> _Tokens:
        """Create one token per byte, in linked lists split at ``bounds``, and enqueue the mergeable pairs."""
        byte_values = np.frombuffer(data, np.uint8)
        prev_pos = np.arange(-1, len(data), dtype=_TOKEN_ID_DTYPE)
        next_pos = np.arange(1, len(data) + 1, dtype=_TOKEN_ID_DTYPE)
        pair_ranks = self._byte_pair_ranks[byte_values, np.roll(byte_values, -1)]
        pair_ranks[bounds[1:] - 1] = prev_pos[bounds] = _NONE
        rank_order = pair_ranks.argsort()
        ranks, starts = np.unique(pair_ranks[rank_order], return_index=True)
        for rank, positions in zip(
            ranks.tolist(), np.split(rank_order, starts[1:]), strict=True
        ):
            if rank != _NONE:
                self._queue.bucket(rank).extend(np.sort(positions).tolist())
        return _Tokens(
            data,
            *map(
                memoryview,
                (self._byte_ranks[byte_values], prev_pos, next_pos, pair_ranks),
            ),
        )

    def _merge_below(self, rank_limit: int, tokens: _Tokens) -> None:
        data, ids, prev_pos, next_pos, pair_ranks = tokens
        bucket = self._queue.bucket
        get_rank = self._ranks.get
        for rank, positions in self._queue.drain(rank_limit):
            for position in positions:
                if pair_ranks[position] != rank:
                    continue
                removed = next_pos[position]
                left = prev_pos[position]
                right = next_pos[position] = next_pos[removed]
                ids[position] = rank
                ids[removed] = pair_ranks[removed] = left_rank = right_rank = _NONE
                if prev_pos[right] != _NONE:
                    prev_pos[right] = position
                    right_rank = get_rank(data[position : next_pos[right]], _NONE)
                    if right_rank != _NONE:
                        bucket(right_rank).append(position)
                pair_ranks[position] = right_rank
                if left != _NONE:
                    left_rank = pair_ranks[left] = get_rank(data[left:right], _NONE)
                    if left_rank != _NONE:
                        bucket(left_rank).append(left)
                # Rarely, a merge creates a lower-ranked pair, which must be merged before the rest of this rank.
                if _NONE < left_rank < rank or _NONE < right_rank < rank:
                    self._merge_below(rank, tokens)

    def _merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each pre-token, merging all of them in one pass over the queue."""
        bounds = np.array([0, *accumulate(map(len, pre_tokens))])
        tokens = self._queue_bytes(b"".join(pre_tokens), bounds)
        self._merge_below(self._rank_limit, tokens)
        ids = np.asarray(tokens.ids)
        is_token_start = ids != _NONE
        packed = ids[is_token_start].tobytes()
        offsets = (
            np.append(0, is_token_start.cumsum())[bounds] * _TOKEN_ID_DTYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if self._memo_bytes > MEMO_BYTES:
            self._forget()
        pre_tokenized = pre_tokenize(texts, self._pattern)
        if uncached := [
            pre_token
            for pre_token in pre_tokenized.distinct
            if pre_token not in self._memo
        ]:
            merged = self._merge(uncached)
            self._memo.update(zip(uncached, merged, strict=True))
            self._memo_bytes += sum(
                map(len, uncached + merged)
            ) + _CACHE_ENTRY_BYTES * len(uncached)
        packed = list(map(self._memo.__getitem__, pre_tokenized.distinct))
        lengths = np.fromiter(map(len, packed), np.int32) // _TOKEN_ID_DTYPE.itemsize
        ids_by_pre_token = pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()),
            np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE),
        )
        return pa.ListArray.from_arrays(
            pre_tokenized.running_totals(lengths),
            ids_by_pre_token.take(pre_tokenized.numbers).flatten(),
        )


class Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        offsets = np.append(
            0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each row's full ``text``.

    Null and empty texts have no tokens. Special-token strings are encoded as ordinary text. Each row is encoded
    independently, including duplicates, and any existing ``token_ids`` column is overwritten.
    """
    return docs.withColumn(
        "token_ids", map_texts("text", lambda: Encoder(vocabulary).encode, "array<int>")
    )


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into the binary column ``decoded``.

    The result is null if the array is null, or if it contains a null or an out-of-vocabulary id.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for start, end in slice_bounds(
                pc.multiply(pc.list_value_length(batch), _TOKEN_ID_DTYPE.itemsize)
            ):
                yield decoder.decode(batch[start:end])

    return rows.withColumn("decoded", decode("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Equivalent to ``encode_texts`` then ``decode_tokens``, using one Python worker per task instead of two."""

    def create_worker() -> TextWorker:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    result = map_texts("text", create_worker, "token_ids array<int>, decoded binary")
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
