"""Quality filtering on text statistics: two fixed thresholds, then learned rules. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from keelmark.llm.columns import WORD, let, lines, or_empty, words
from keelmark.llm.decision_list import Rule, first_match, learn_rules
from keelmark.llm.sampling import labelled_sample

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Length of the word n-grams used to detect repetition.
_WINDOW = 3

# Statistics available to rules. All are ratios, so that rules apply to texts of any length.
RULE_STATISTICS = (
    "symbols_per_word",
    "upper_case_share",
    "non_letter_share",
    "mean_word_length",
    "repeat_word_share",
    "dup_line_share",
)


def _duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` is not unique. Items must sort by key so that duplicates are adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort much faster than strings, so n-grams are prefiltered by hash, with the start index in the low bits.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(_WINDOW)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(all_words) - _WINDOW)
    codes = transform(
        starts,
        lambda start: shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _duplicates_by_key(codes, lambda code: shiftright(code, 32)), decode_ngram
    )
    repeated_starts = _duplicates_by_key(
        candidates, lambda candidate: candidate["text"]
    )["start"]
    covered = flatten(
        transform(
            repeated_starts,
            lambda start: array(*(start + offset for offset in range(_WINDOW))),
        )
    )
    return when(size(all_words) > _WINDOW, size(array_distinct(covered))).otherwise(0)


def _text_counts(text: Column, all_words: Column, nonblank_lines: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": size(nonblank_lines) - size(array_distinct(nonblank_lines)),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_lines": size(nonblank_lines),
        "n_upper_case": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_ratios(counts: Column) -> Column:
    ratio_fields = (
        ("n_symbols", "n_words"),
        ("n_upper_case", "word_chars"),
        ("n_non_letters", "word_chars"),
        ("word_chars", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    )
    statistics = counts
    for name, (numerator, denominator) in zip(
        RULE_STATISTICS, ratio_fields, strict=True
    ):
        statistics = statistics.withField(
            name, counts[numerator] / greatest(counts[denominator], lit(1))
        )
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return statistics.withField(
        "base_failed", (counts["n_words"] < MIN_WORDS) | is_repetitive
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts and ratios for the full text. All are zero for null or empty text.

    ``n_words`` counts words and ``word_chars`` counts their code points. ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated word trigram. ``base_failed`` is true if there are fewer than
    ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT`` percent of them are in repeated trigrams.
    """
    full_text = or_empty(text)
    tokenized = struct(
        words(full_text).alias("words"),
        F.filter(lines(full_text), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return let(
        let(
            tokenized,
            lambda parts: _text_counts(full_text, parts["words"], parts["lines"]),
        ),
        _with_ratios,
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from documents with ``label`` 0 (reject) or 1 (keep). Runs Spark jobs.

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, excluding those that
    already fail the fixed thresholds. No rules are returned unless examples of both labels remain.
    """
    sample = labelled_sample(docs, labels, max_examples)
    sample_stats = sample.select(
        "doc_id", "label", inline(array(text_statistics("text")))
    ).filter("NOT base_failed")
    rows = sorted(
        sample_stats.select("doc_id", "label", *RULE_STATISTICS).distinct().collect()
    )
    examples = {
        name: np.array([row[name] for row in rows], float) for name in RULE_STATISTICS
    }
    return learn_rules(examples, np.array([row["label"] == 0 for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``quality`` struct containing the ``text_statistics`` fields, ``rejected_by`` and ``kept``.

    ``rejected_by`` is ``base`` if the text fails a fixed threshold (as null and empty texts do), otherwise the first
    matching rule. Rows, including duplicates, are evaluated independently. An existing ``quality`` is overwritten.
    """

    def apply_rules(statistics: Column) -> Column:
        reason = when(statistics["base_failed"], "base").otherwise(
            first_match(rules, statistics)
        )
        return statistics.withField("rejected_by", reason).withField(
            "kept", reason.isNull()
        )

    # Using a generator (explode) stops Spark from recomputing the struct for each field a filter or projection reads.
    return docs.withColumn(
        "quality", explode(array(let(text_statistics("text"), apply_rules)))
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` kept by ``evaluate_quality``, with only their original columns."""
    packed = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(packed, rules).filter("quality.kept").select("row.*")
