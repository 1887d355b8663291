"""Byte-level tokenizer vocabularies and pre-tokenization, which splits text into independently encoded pre-tokens."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, count, pairwise
from pathlib import Path

import numpy as np
import regex

# Pre-tokenization pattern of the 50k vocabularies: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added in Unicode 17 and 18. tiktoken follows Unicode 16 and treats them as symbols.
_NEWER_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# The leading wide range is a cheap prefilter that lets the search skip most text.
_NEWER_CHARACTER = re.compile(rf"[՘-\U0003FC3F](?<=[{_NEWER_RANGES}])")
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its rank, which is also its token ID. Every single byte must be a token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file, by default the 50k file in ``$TOKENIZER_DIR``. Executors do not need access to it."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    rank_file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    return Vocabulary({b64decode(token): int(rank) for token, rank in entries}, pattern)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens of a batch: ``numbers`` indexes ``distinct``. Text i starts at ``offsets[i]``."""

    distinct: list[bytes]
    numbers: np.ndarray
    offsets: np.ndarray

    def running_totals(self, values: np.ndarray) -> np.ndarray:
        """Return prefix sums of ``values`` (one per distinct pre-token) at each text's start, then the grand total."""
        return np.append(0, values.take(self.numbers).cumsum(dtype=np.int64))[
            self.offsets
        ]


def _split(text: str, find_all: Callable[..., list[str]]) -> list[str]:
    if text.isascii() or not _NEWER_CHARACTER.search(text):
        return find_all(text, concurrent=False)
    lengths = map(len, find_all(_NEWER_CHARACTER.sub(_REPLACEMENT_CHARACTER, text)))
    return [text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))]


def pre_tokenize(texts: list[bytes], pattern: str) -> PreTokens:
    """Split texts into pre-tokens. The matches of ``pattern`` must cover every character.

    Letter and digit classes follow Unicode 16. Invalid UTF-8 bytes are treated as symbols and preserved.
    """
    find_all = regex.compile(pattern).findall
    pre_token_to_id = defaultdict(count().__next__)
    ids, offsets = [], [0]
    for text in texts:
        ids += map(
            pre_token_to_id.__getitem__,
            _split(text.decode(errors="surrogateescape"), find_all),
        )
        offsets.append(len(ids))
    distinct = [
        pre_token.encode(errors="surrogateescape") for pre_token in pre_token_to_id
    ]
    return PreTokens(distinct, np.array(ids, np.int32), np.array(offsets))
