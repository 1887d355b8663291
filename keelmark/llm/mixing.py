"""Mix sources to target weights and distribute a random portion of every source to each shard.

Each source's documents are hashed into *blocks*. Its target is met with full passes over the blocks (*epochs*),
followed by a partial pass over the leading blocks, the last of which is trimmed to fit. A *draw* is one block in
one epoch. A splitting tree sets each shard's draw count per source, and a permutation selects the draws.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from keelmark.frames import with_columns, aliased_expressions, shuffle_partitions
from keelmark.llm.columns import word_count
from keelmark.llm.splitting_tree import permute_indices, split_quotas
from keelmark.llm.staging import stage
from keelmark.operators.ordering import add_global_row_number
from keelmark.operators.skew import salted_join

# Approximate upper bounds on what a single task processes sequentially.
SOURCES_PER_TREE = 4_096
SHARDS_PER_TASK = 256
BLOCKS_PER_STRETCH = 16_384
DOCUMENTS_PER_BLOCK = 1_024

# IDs and sources may be null. Nulls compare equal inside a struct, which makes these join keys null-safe.
_SOURCE_KEY = "struct(source) AS origin"
_DOCUMENT_KEY = "struct(doc_id, source) AS document"


@dataclass(frozen=True)
class Layout:
    """Approximate shard and block sizes in words. The sampler requires fewer than a billion draws per tree."""

    shard_words: int = 2_000_000
    block_words: int = 50_000
    seed: int = 0


DEFAULT_LAYOUT = Layout()


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words (0 for null or empty text). Runs a Spark job.

    Rows with the same ``doc_id`` and ``source`` are sampled as one document, and their sizes are summed.
    """
    return stage(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count("text")).alias("size"))
    )


def round_robin_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, nulls last. Runs Spark jobs."""
    sources, _ = add_global_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place", stage
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        array(*(lit(float(weight)) for weight in cycle))[cycle_index].alias("weight"),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_size``, the ``documents`` count and the word ``target`` per ``source``. Runs Spark jobs.

    A budget of ``share`` times the total word count is split by ``weight``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed until no cap is exceeded. Null is
    treated as a regular source. Sources without a positive weight get a target of zero.
    """
    if not (0 <= share < inf and 0 < max_epochs < inf):
        raise ValueError(
            "the share must be finite and not negative, and the epochs finite and positive"
        )
    totals = sizes.groupBy("source").agg(
        *aliased_expressions(source_size="sum(size)", documents="count(*)")
    )
    by_source = totals.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    ).groupBy("source")
    sources = by_source.agg(
        *aliased_expressions(
            source_size="max(source_size)",
            documents="max(documents)",
            weight="greatest(max(weight), 0D)",
        )
    )
    sources = stage(sources.filter("documents > 0"))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # The rate is in words per unit of weight. It only increases as more sources are capped, so the loop terminates.
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= rate * weight)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        rate = max(rate, (share * total_words - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped
    return sources.select(
        "source", "source_size", "documents", least(cap, rate * weight).alias("target")
    )


def _with_word_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's word offset within its source. A two-level prefix sum avoids moving a whole source to one task."""
    blocks = with_columns(blocks, stretch=f"block DIV {BLOCKS_PER_STRETCH}")
    stretch_totals = blocks.groupBy("origin", "stretch").agg(
        F.sum("words").alias("words")
    )

    def exclusive_prefix_sum(order_col: str, *partition_cols: str):
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("words")

    stretch_offsets = stretch_totals.select(
        "origin", "stretch", exclusive_prefix_sum("stretch", "origin").alias("start")
    )
    local_offsets = blocks.withColumn(
        "inside", exclusive_prefix_sum("block", "origin", "stretch")
    )
    return with_columns(
        local_offsets.join(stretch_offsets, ["origin", "stretch"]),
        words_before="start + inside",
    )


def _fill_last_blocks(members: DataFrame) -> DataFrame:
    """Select documents to fill the remaining capacity (``room``) of each source's last block.

    Uses first-fit in hash order, then adds the smallest skipped document if that gets closer to the target.
    """
    queue_expr = "sort_array(collect_list(struct(luck, size, document)))"
    queues = members.groupBy("origin", "room").agg(
        *aliased_expressions(queue=queue_expr)
    )
    next_state = "named_struct('room', fit.room - next.size, 'taken', concat(fit.taken, array(next)))"
    initial_state = "named_struct('room', room, 'taken', slice(queue, 1, 0))"
    first_fit = f"aggregate(queue, {initial_state}, (fit, next) -> if(next.size <= fit.room, {next_state}, fit))"
    fitted = with_columns(queues, fit=first_fit)
    smallest_skipped = "array_min(transform(array_except(queue, fit.taken), left -> struct(left.size, left.document)))"
    selected = "if(spare.size < 2 * fit.room, array_append(fit.taken.document, spare.document), fit.taken.document)"
    return with_columns(fitted, spare=smallest_skipped).selectExpr(
        f"explode({selected}) AS document", "true AS fitted"
    )


def _assign_draws_to_shards(
    quotas: DataFrame, shards: int, num_trees: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``draw``. Each source's draws are numbered from 0 to ``quota - 1``."""

    def assign_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_struct_array()):
            sources = task["sources"].values
            first_shard = task["first_shard"].as_py()
            totals, salts = (
                sources.field("quota").to_numpy(),
                sources.field("salt").to_pylist(),
            )
            shard_range = range(first_shard, first_shard + SHARDS_PER_TASK)
            for shard, offsets, counts in split_quotas(
                totals, shards, shard_range, [seed, task["tree"].as_py()]
            ):
                draws = [
                    permute_indices(
                        offsets[source] + np.arange(counts[source]),
                        int(totals[source]),
                        [seed, salts[source]],
                    )
                    for source in np.flatnonzero(counts)
                ]
                if draws:
                    source_keys = sources.field("origin").take(
                        np.repeat(np.arange(len(counts)), counts)
                    )
                    shard_ids = np.full(len(source_keys), shard, np.int32)
                    yield pa.record_batch(
                        {
                            "origin": source_keys,
                            "draw": np.concatenate(draws),
                            "shard": shard_ids,
                        }
                    )

    salted = with_columns(quotas, salt="shiftrightunsigned(xxhash64(origin), 1)")
    roots = salted.groupBy(expr(f"salt % {num_trees} AS tree")).agg(
        expr("sort_array(collect_list(struct(origin, salt, quota))) AS sources")
    )
    tasks = with_columns(
        roots, first_shard=f"explode(sequence(0, {shards - 1}, {SHARDS_PER_TASK}))"
    )
    num_partitions = min(
        shuffle_partitions(quotas.sparkSession),
        num_trees * ceil(shards / SHARDS_PER_TASK),
    )
    output_schema = f"origin {quotas.schema['origin'].dataType.simpleString()}, draw bigint, shard int"
    return tasks.repartition(num_partitions, "tree", "first_shard").mapInArrow(
        assign_draws, output_schema
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per sampled document copy: ``doc_id``, ``source``, ``size``, ``epoch`` and ``shard``.

    Runs Spark jobs on IDs and sizes only. Each source's word count is within half a document of its target,
    and a document is sampled at most once per epoch. Documents with no words are excluded. Sampling depends
    on IDs and the seed, so it is deterministic across reruns and task retries.
    """
    source_plans = targets.filter("target > 0").selectExpr(
        _SOURCE_KEY,
        "documents AS count",
        f"ceil(greatest(source_size / {layout.block_words}, documents / {DOCUMENTS_PER_BLOCK})) AS blocks",
        "floor(target / source_size) AS epochs",
        "target - floor(target / source_size) * source_size AS rest",
    )
    members = sizes.filter("size > 0").selectExpr(
        _SOURCE_KEY, _DOCUMENT_KEY, "size", f"xxhash64({layout.seed}, doc_id) AS luck"
    )
    members = with_columns(
        salted_join(
            members, source_plans.drop("count"), ["origin"], sizes=source_plans
        ),
        block="pmod(luck, blocks)",
    )

    blocks = members.groupBy("origin", "block", "blocks", "epochs", "rest").agg(
        F.sum("size").alias("words")
    )
    blocks = with_columns(_with_word_offsets(blocks), room="rest - words_before")
    blocks = stage(
        blocks.select("origin", "block", "blocks", "epochs", "words", "room")
    )
    quotas = blocks.groupBy("origin").agg(
        expr("max(epochs * blocks + if(room > 0, block + 1, 0)) AS quota")
    )
    target_words, num_sources = targets.agg(F.sum("target"), count("*")).first()
    num_shards = ceil((target_words or 1) / layout.shard_words)
    num_trees = ceil((num_sources or 1) / SOURCES_PER_TREE)
    draws = stage(_assign_draws_to_shards(quotas, num_shards, num_trees, layout.seed))

    members = members.join(
        blocks.select("origin", "block", "words", "room"), ["origin", "block"]
    )
    members = members.join(
        stage(_fill_last_blocks(members.filter("room > 0 AND room < words"))),
        "document",
        "left",
    )
    copies = with_columns(
        members, copies="epochs + int(room >= words OR fitted IS NOT NULL)"
    ).filter("copies > 0")
    sampled = with_columns(
        with_columns(copies, epoch="explode(sequence(0, int(copies) - 1))"),
        draw="epoch * blocks + block",
    )
    return sampled.join(draws, ["origin", "draw"]).select(
        "document.*", "size", "epoch", "shard"
    )


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in ``plan``, with its ``epoch`` and ``shard``.

    Each shard's rows are contiguous within one partition and sorted by hash, ready to be written in that order.
    Existing ``epoch`` and ``shard`` columns are overwritten.
    """
    assignments = plan.groupBy(expr(_DOCUMENT_KEY)).agg(
        expr("collect_list(struct(epoch, shard)) AS takes")
    )
    rows = (
        docs.selectExpr(_DOCUMENT_KEY, "struct(*) AS row")
        .join(assignments, "document")
        .select("*", inline("takes"))
    )
    shuffled = rows.drop("takes").repartition(
        shuffle_partitions(docs.sparkSession), "shard"
    )
    shuffled = shuffled.sortWithinPartitions(
        "shard", xxhash64(lit(seed), "epoch", "document")
    )
    row = col("row").withField("epoch", col("epoch")).withField("shard", col("shard"))
    return shuffled.select(row.alias("row")).select("row.*")


def mix_report(sizes: DataFrame, targets: DataFrame, plan: DataFrame) -> DataFrame:
    """Report the source size, source target, sampled words (``taken``) and ``shards`` for each document in ``sizes``."""
    by_document = sizes.unionByName(plan, allowMissingColumns=True).groupBy(
        "doc_id", "source", "size"
    )
    usage = by_document.agg(
        *aliased_expressions(
            taken="size * count(shard)", shards="sort_array(collect_list(shard))"
        )
    )
    sources = targets.selectExpr(
        _SOURCE_KEY, "source_size", "target", "documents AS count"
    )
    return salted_join(
        usage.selectExpr("*", _SOURCE_KEY),
        sources.drop("count"),
        ["origin"],
        sizes=sources,
    ).drop("origin")
