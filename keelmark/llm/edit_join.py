"""Similarity self-join of lines on word edit distance, using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

A line's *grams* are its word bigrams, padded with a boundary token at each end. An edit changes at most two grams,
which bounds how many of a line's grams can be missing from a similar line. Under a global gram ordering, two similar
lines must therefore overlap in their first few grams, their *prefixes*. Rare grams sort first to minimise candidates.
The ordering affects only the cost, never the result. Lines that share a gram become a candidate pair only if their
*sketches* pass the bitmap filter (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from math import isqrt, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    decode,
    lit,
    lpad,
    shiftleft,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from keelmark.frames import (
    with_columns,
    aliased_expressions,
    create_local_dataframe,
    shuffle_partitions,
)
from keelmark.llm.prefilter import bloom_prefilter
from keelmark.llm.staging import stage
from keelmark.operators.components import connected_components
from keelmark.operators.skew import SHARDS_PER_PARTITION, sharded_join

# Boundary token for both ends of a line. All word codes are smaller.
_END_CODE = 1 << 20
_CODE_BITS = _END_CODE.bit_length()
_CODE_MASK = (1 << _CODE_BITS) - 1
_GRAM_BITS = 2 * _CODE_BITS

# Approximate sample size and hash slot count for word and gram frequencies. The slots cap what the driver collects.
_FREQUENCY_SAMPLE_LINES = 100_000
_FREQUENCY_SLOTS = 1 << 19

# A sketch stores 64 bits in each of these columns, and stays selective for lines of up to about this many words.
_SKETCH_COLUMNS = [f"sketch_{part}" for part in range(4)]
_SKETCH_WORDS = 160

# Longer lines get one extra prefix gram per this many words, so a shared phrase alone does not generate candidates.
_WORDS_PER_EXTRA_GRAM = 24

# A gram in at least this many lines is hot: its lines are compared with a representative before any pairwise search.
_HOT_GRAM_THRESHOLD = 16

# A hot gram is split across tasks only above this many lines. Fewer are cheaper to compare than to replicate.
_BLOCK_LINES = 1024


def hash_words(words: Column | str) -> Column:
    """Hash each word to a 20-bit integer code."""
    return transform(
        words, lambda word: xxhash64(word).bitwiseAND(_END_CODE - 1).cast("int")
    )


def _codes_to_string(codes: str) -> Column:
    """Encode each word as one character, so that Levenshtein distance counts word edits."""
    code_points = transform(codes, lambda code: lpad(F.hex(code + (1 << 16)), 8, "0"))
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _allowed_edits(length: str, similarity: float) -> str:
    return f"int(({length}) * {1 - similarity}D + 1e-9D)"


def _frequency_level(count: int) -> int:
    """Quantise a count to a log-scale level that fits in an ASCII character."""
    return min(round(4 * log2(count + 1)), 127)


def _hash_slot(value: Column | str) -> Column:
    return F.hash(value).bitwiseAND(_FREQUENCY_SLOTS - 1)


def _with_frequency_levels(
    rows: DataFrame, array_col: str, sample: DataFrame, min_count: int, shift: int
) -> DataFrame:
    """Tag each element of ``array_col`` with its frequency level in ``sample``, packed above the low ``shift`` bits.

    Counts below ``min_count`` are ignored, and values that hash to the same slot share a level.
    """
    counts = (
        sample.selectExpr(f"explode_outer({array_col}) AS value")
        .groupBy("value")
        .count()
        .filter(f"count >= {min_count}")
    )
    slot_counts = counts.groupBy(_hash_slot("value")).sum("count").toArrow()
    levels = bytearray(_FREQUENCY_SLOTS)
    for slot, count in zip(
        *(column.to_numpy() for column in slot_counts.columns), strict=True
    ):
        levels[slot] = _frequency_level(count)
    # Use a scalar subquery: a literal would be inlined in every plan description, and Spark builds and retains many.
    lookup = stage(
        create_local_dataframe(rows.sparkSession, [(bytes(levels),)], "levels binary")
    ).scalar()

    def with_level(value: Column) -> Column:
        level = F.ascii(substring("levels", _hash_slot(value) + 1, 1).cast("string"))
        # Arrays with non-nullable elements sort much faster.
        return coalesce(shiftleft(level.cast("long"), shift).bitwiseOR(value), lit(0))

    return (
        rows.withColumn("levels", lookup)
        .withColumn(array_col, transform(array_col, with_level))
        .drop("levels")
    )


def _ordered_grams(lines: DataFrame, width: int, prefix_length: str) -> DataFrame:
    """Return each line's ``id``, ``length`` and sorted ``grams``, truncated to ``prefix_length``.

    Grams of rare words sort first, unless a sample shows that they belong to a common phrase.
    """
    line_count = lines.count()
    stride = max(line_count // _FREQUENCY_SAMPLE_LINES, 1)
    in_sample = f"pmod(xxhash64(id), {stride}) = 0"
    rows = lines.selectExpr("id", "size(codes) AS length", "codes AS words")
    rows = _with_frequency_levels(rows, "words", rows.filter(in_sample), 1, _GRAM_BITS)
    boundary = (
        f"array({_frequency_level(line_count // stride) << _GRAM_BITS | _END_CODE}L)"
    )
    bigram = f"(a & {~_CODE_MASK}L | shiftleft(a & {_CODE_MASK}L, {_CODE_BITS})) + b"
    bigrams = f"zip_with(concat({boundary}, words), concat(words, {boundary}), (a, b) -> {bigram})"
    rows = rows.selectExpr(
        "id", "length", f"{bigrams if width == 2 else 'words'} AS grams"
    )
    prefix = f"slice(sort_array(grams), 1, {prefix_length})"
    rows = _with_frequency_levels(
        rows,
        "grams",
        with_columns(rows.filter(in_sample), grams=prefix),
        2,
        _GRAM_BITS + 8,
    )
    return with_columns(rows, grams=prefix)


def _prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """Return one row per prefix ``gram``, with the line's ``id``, ``length`` and minimum gram overlap (``needed``).

    An insertion changes one gram fewer than other edits, so the bound from a line's own length also holds against
    longer lines. Prefixes include extra grams beyond that bound, and similar lines share at least as many grams as
    the shorter one has extras, counting duplicates. At a similarity of 0.5 or less, similar lines may share no
    bigram, so unigrams are used instead.
    """
    width = 2 if similarity > 0.5 + 1e-9 else 1
    max_changed_grams = _allowed_edits(f"{width} * length", similarity)
    min_match_length = f"length - {_allowed_edits('length', similarity)}"

    def extra_grams_sql(length: str) -> str:
        return f"1 + int(greatest({length} - {_SKETCH_WORDS}, 0) DIV {_WORDS_PER_EXTRA_GRAM})"

    rows = with_columns(
        _ordered_grams(
            lines, width, f"{max_changed_grams} + {extra_grams_sql('length')}"
        ),
        prefix="array_distinct(grams)",
    )
    min_overlap = f"least({extra_grams_sql(min_match_length)}, length + {width - 1} - {max_changed_grams})"
    rows = with_columns(
        rows, needed=f"greatest({min_overlap} - size(grams) + size(prefix), 1)"
    )
    rows = rows.selectExpr("explode_outer(prefix) AS gram", "id", "length", "needed")
    return with_columns(rows, gram=f"gram & {(1 << _GRAM_BITS) - 1}L")


def _length_filter(a: str, b: str, similarity: float) -> str:
    return f"abs({a} - {b}) <= {_allowed_edits(f'greatest({a}, {b})', similarity)}"


def _filter_shared_grams(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Keep rows whose gram occurs in another line of compatible length, and add the ``count`` of such rows per gram."""
    by_gram = "OVER (PARTITION BY gram)"
    by_length = "OVER (PARTITION BY gram ORDER BY length)"
    rows = with_columns(prefixes, count=f"count(*) {by_gram}").filter("count > 1")
    rows = rows.selectExpr(
        "*", f"lag(length) {by_length} AS below", f"lead(length) {by_length} AS above"
    )
    rows = rows.filter(
        " OR ".join(
            _length_filter("length", neighbour, similarity)
            for neighbour in ("below", "above")
        )
    )
    return stage(rows.selectExpr(*prefixes.columns, f"count(*) {by_gram} AS count"))


def _sketches(lines: DataFrame) -> DataFrame:
    """Return each line's ``id`` and bitmap sketch, built by XORing one bit per word."""
    column_index = f"shiftright(code, 6) % {len(_SKETCH_COLUMNS)}"
    aggregates = {
        name: f"bit_xor(if({column_index} = {i}, shiftleft(1L, code & 63), 0L))"
        for i, name in enumerate(_SKETCH_COLUMNS)
    }
    return stage(
        lines.selectExpr("id", "explode_outer(codes) AS code")
        .groupBy("id")
        .agg(*aliased_expressions(**aggregates))
    )


def _sketch_filter(similarity: float) -> str:
    """Build a SQL predicate that holds for all similar lines ``x`` and ``y``.

    An edit either flips up to two bits, or flips one bit and changes the length.
    """
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH_COLUMNS
    )
    within_bound = f"{hamming_distance} + abs(x.length - y.length) <= 2 * {_allowed_edits('greatest(x.length, y.length)', similarity)}"
    return f"{_length_filter('x.length', 'y.length', similarity)} AND {within_bound}"


def _verify_pairs(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Keep the candidate ``pairs`` whose lines ``a`` and ``b`` are within the allowed edit distance."""
    joined = pairs = stage(pairs)
    id_counts = stage(
        pairs.select("a").union(pairs.select("b")).toDF("id").groupBy("id").count()
    )
    encoded = stage(
        bloom_prefilter(lines, id_counts, "id").select(
            "id", _codes_to_string("codes").alias("spelling")
        )
    )
    for side in "ab":
        encoded_side = encoded.toDF(side, f"spelling_{side}")
        joined = sharded_join(
            joined, encoded_side, [side], sizes=id_counts.toDF(side, "count")
        )
    max_edits = _allowed_edits(
        "greatest(length(spelling_a), length(spelling_b))", similarity
    )
    return joined.filter(
        f"levenshtein(spelling_a, spelling_b, {max_edits}) >= 0"
    ).select(pairs.columns)


def _representative_pairs(
    hot_rows: DataFrame, sketches: DataFrame, similarity: float
) -> DataFrame:
    """Pair each line ``b`` with a representative ``a`` per gram: the most typical line in its length bucket.

    A typical line has few rare grams, so it is among the least edited of its near-duplicates. Each gram offsets the
    bucket boundaries and uses one of two tie-breakers, so a line that misses one representative may match another.
    """
    typicality = "sum(ceil(log2(count))) OVER (PARTITION BY id) / length"
    length_bucket = (
        f"floor(log({max(1 / similarity, 1.01)}D, length) + (hash(gram) & 255) / 256)"
    )
    line_struct = f"struct(typical, hash(id, gram & 1) AS lot, id, length, {', '.join(_SKETCH_COLUMNS)})"
    rows = with_columns(hot_rows.join(sketches.hint("merge"), "id"), typical=typicality)
    rows = rows.selectExpr(
        f"xxhash64(gram, {length_bucket}) AS cell", f"{line_struct} AS y"
    )
    pairs = with_columns(rows, x="max(y) OVER (PARTITION BY cell)").filter(
        f"x.id <> y.id AND {_sketch_filter(similarity)}"
    )
    return pairs.selectExpr("x.id AS a", "y.id AS b").distinct()


def _hot_gram_pairs(members: DataFrame) -> DataFrame:
    """Pair each non-core ``line`` of a ``gram`` (``x``) once with every line of that gram (``y``).

    A gram has ``count`` lines, of which ``loose`` are non-core. Both sets are split into blocks, and each pair of
    blocks is joined in one cell of a grid. A line is replicated along only one row or column, and the grid is capped
    at the size needed to balance all tasks, so the replication factor is bounded regardless of skew.
    """
    num_partitions = shuffle_partitions(members.sparkSession)
    max_blocks = isqrt(SHARDS_PER_PARTITION * num_partitions)

    def replicate_to_grid(
        rows: DataFrame, side: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        num_blocks, num_other_blocks = (
            f"int(least(ceil({size} / {_BLOCK_LINES}), {max_blocks}))"
            for size in (size_col, other_size_col)
        )
        return rows.selectExpr(
            "gram",
            f"line AS {side}",
            f"pmod(hash(line.id), {num_blocks}) AS {size_col}_block",
            f"explode(sequence(0, {num_other_blocks} - 1)) AS {other_size_col}_block",
        ).repartition(num_partitions, *join_keys)

    join_keys = ["gram", "loose_block", "count_block"]
    non_core = replicate_to_grid(members.filter("NOT line.core"), "x", "loose", "count")
    return non_core.join(
        replicate_to_grid(members, "y", "count", "loose").hint("merge"), join_keys
    )


def _cross_component_candidates(
    shared: DataFrame, sketches: DataFrame, components: DataFrame, similarity: float
) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` from different components that meet the minimum gram overlap.

    The ``families`` column holds both component ids. A hot gram's largest component is its core. Only non-core lines
    probe for matches, so core lines are never compared with each other.
    """
    line_columns = ["id", "length", "needed", "family", "previous", *_SKETCH_COLUMNS]

    def with_filter_columns(rows: DataFrame) -> DataFrame:
        previous_gram = "lag(gram) OVER (PARTITION BY id ORDER BY count DESC, gram)"
        return with_columns(
            rows.join(sketches.hint("merge"), "id"), previous=previous_gram
        )

    def with_component(rows: DataFrame) -> DataFrame:
        return with_columns(
            rows.join(components, "id", "left"), family="coalesce(family, id)"
        )

    def filter_candidates(pairs: DataFrame) -> DataFrame:
        # Lines with the same previous gram were already paired on it, which suffices unless they need several matches.
        is_needed = (
            "x.needed > 1 OR y.needed > 1 OR coalesce(x.previous <> y.previous, true)"
        )
        return pairs.filter(
            f"x.family <> y.family AND ({is_needed}) AND {_sketch_filter(similarity)}"
        ).selectExpr(
            "least(x.id, y.id) AS a",
            "greatest(x.id, y.id) AS b",
            "struct(least(x.family, y.family) AS a, greatest(x.family, y.family) AS b) AS families",
            "greatest(x.needed, y.needed) AS needed",
        )

    rare_rows = (
        with_filter_columns(
            with_component(shared.filter(f"count < {_HOT_GRAM_THRESHOLD}"))
        )
        .select("gram", *line_columns)
        .hint("merge")
    )
    rare_pairs = (
        rare_rows.alias("x").join(rare_rows.alias("y"), "gram").filter("x.id < y.id")
    )

    min_component, max_component, core_component = (
        f"{name}(family) OVER (PARTITION BY gram)" for name in ("min", "max", "mode")
    )
    hot_rows = with_columns(
        with_component(shared.filter(f"count >= {_HOT_GRAM_THRESHOLD}")),
        core=f"family = {core_component}",
        mixed=f"{min_component} < {max_component}",
    )
    hot_rows = with_filter_columns(
        with_columns(
            hot_rows.filter("mixed"),
            loose="count_if(NOT core) OVER (PARTITION BY gram)",
        )
    )
    hot_pairs = _hot_gram_pairs(
        stage(
            hot_rows.select(
                "gram", "count", "loose", struct(*line_columns, "core").alias("line")
            )
        )
    )

    candidates = filter_candidates(rare_pairs).union(
        filter_candidates(hot_pairs.filter("y.core OR x.id < y.id"))
    )
    overlap_counts = candidates.groupBy("a", "b", "families").agg(
        *aliased_expressions(count="count(*)", needed="max(needed)")
    )
    return overlap_counts.filter("count >= needed").drop("count", "needed")


def find_similarity_edges(lines: DataFrame, similarity: float) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph. Runs Spark jobs.

    ``lines`` must have a unique ``id`` and non-empty ``codes`` from ``hash_words``, and is read more than once. Two
    lines are similar if their word edit distance is at most ``1 - similarity`` times the length of the longer one.

    Lines that share a hot gram are first compared with a few representatives, which clusters near-duplicates into
    components. All cross-component candidates are then verified, and each pair of linked components gets one edge.
    """
    shared = _filter_shared_grams(_prefixes(lines, similarity), similarity)
    sketches = _sketches(lines)
    representative_pairs = _representative_pairs(
        shared.filter(f"count >= {_HOT_GRAM_THRESHOLD}"), sketches, similarity
    )
    components = connected_components(
        stage(_verify_pairs(representative_pairs, lines, similarity)), stage
    ).toDF("id", "family")
    cross_pairs = _verify_pairs(
        _cross_component_candidates(shared, sketches, components, similarity),
        lines,
        similarity,
    )
    return stage(cross_pairs.select("families.*").distinct()).union(
        components.filter("id <> family").select("family", "id")
    )
