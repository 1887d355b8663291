"""Counts tokens under a unigram model without materializing them."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelmark.llm.batches import map_texts
from keelmark.llm.vocabulary import SPLIT_PATTERN, Vocabulary, pre_tokenize

# A task resets its trie once it exceeds this many nodes. Each node takes about 150 bytes.
MAX_TRIE_NODES = 750_000

# Log-probabilities are summed as fixed-point integers so that equally likely segmentations tie exactly.
_SCORE_SCALE = 1_000_000

# An out-of-vocabulary byte becomes its own token, with a log-probability this far below the rarest piece's.
_UNKNOWN_PENALTY = 10.0

# A path's cost packs its token count into this many low bits, with its negated score in the high bits.
_COUNT_BITS = 32

_COUNTS_TYPE = pa.struct([("n_pre_tokens", pa.int64()), ("n_tokens", pa.int64())])


@dataclass(frozen=True)
class UnigramModel:
    """Piece log-probabilities and the pre-tokenization pattern. Pieces never cross pre-token boundaries."""

    scores: dict[bytes, float]
    pattern: str = SPLIT_PATTERN


def zipf_model(vocabulary: Vocabulary) -> UnigramModel:
    """Build a unigram model for a vocabulary without scores, deriving probabilities from ranks by Zipf's law."""
    normalizer = sum(1 / (rank + 1) for rank in vocabulary.ranks.values())
    scores = {
        piece: -log((rank + 1) * normalizer) for piece, rank in vocabulary.ranks.items()
    }
    return UnigramModel(scores, vocabulary.pattern)


def _cost(score: float) -> int:
    return (round(-score * _SCORE_SCALE) << _COUNT_BITS) + 1


class PrefixTrie:
    """Trie of the pre-tokens seen so far. Each node caches its prefix's Viterbi forward score (best segmentation cost).

    The score depends only on the prefix, so it is computed once, when the node is created, and reused by every
    pre-token with that prefix. A pre-token's token count is read from its terminal node.
    """

    def __init__(self, model: UnigramModel) -> None:
        self._pattern = model.pattern
        unknown_cost = _cost(min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY)
        # A sentinel cost of 0 marks a suffix that is not itself a piece, so the backward scan continues past it.
        self._endings = {
            piece[start:]: 0 for piece in model.scores for start in range(1, len(piece))
        }
        self._endings |= {bytes([byte]): unknown_cost for byte in range(256)}
        self._endings |= {piece: _cost(score) for piece, score in model.scores.items()}
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._forward = [0]
        self._terminal_counts: dict[bytes, int] = {}

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: bytes) -> int:
        """Insert any missing nodes for ``pre_token`` and return its token count."""
        children = self._children
        forward = self._forward
        get_cost = self._endings.get
        node, prefix_costs = 0, [0]
        for end, byte in enumerate(pre_token, 1):
            node = children.setdefault(node << 8 | byte, len(forward))
            if node == len(forward):
                start = end - 1
                best_cost = prefix_costs[start] + get_cost(pre_token[start:end])
                while (
                    start and (cost := get_cost(pre_token[start - 1 : end])) is not None
                ):
                    start -= 1
                    if cost and prefix_costs[start] + cost < best_cost:
                        best_cost = prefix_costs[start] + cost
                forward.append(best_cost)
            prefix_costs.append(forward[node])
        num_tokens = self._terminal_counts[pre_token] = prefix_costs[-1] % (
            1 << _COUNT_BITS
        )
        return num_tokens

    def count(self, texts: list[bytes]) -> pa.StructArray:
        if len(self) > MAX_TRIE_NODES:
            self._clear()
        pre_tokens = pre_tokenize(texts, self._pattern)
        get_cached_count = self._terminal_counts.get
        counts = np.array(
            [
                get_cached_count(pre_token) or self.insert(pre_token)
                for pre_token in pre_tokens.distinct
            ],
            np.int64,
        )
        return pa.StructArray.from_arrays(
            [np.diff(pre_tokens.offsets), np.diff(pre_tokens.running_totals(counts))],
            type=_COUNTS_TYPE,
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for the full ``text`` of each row, without a shuffle.

    Each pre-token uses its most likely segmentation, with ties broken by fewest tokens. Null or empty text has
    zero counts. Duplicate rows are preserved, and existing columns with these names are overwritten.
    """
    counts = map_texts(
        "text", lambda: PrefixTrie(model).count, "n_pre_tokens bigint, n_tokens bigint"
    )
    return docs.withColumns({name: counts[name] for name in _COUNTS_TYPE.names})
