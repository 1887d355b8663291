"""Finds connected members within groups of any size, without enumerating pairs or loading a large group in one task.

Each task processes one block of a group at a time and emits only its spanning edges. Multi-block groups take two
passes. First, a few members (the probes) are replicated to every block, and members connected to the highest-degree
probe form the core. Then the non-core (loose) members are compared against every block. Core blocks are never paired
with each other, so a large group of near-duplicates costs about as much as a scan, yet no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema

from keelmark.frames import with_columns, aliased_expressions, shuffle_partitions
from keelmark.llm.batches import SLICE_BYTES, slice_bounds
from keelmark.llm.prefilter import bloom_prefilter
from keelmark.llm.staging import stage
from keelmark.operators.skew import salted_join

# A block holds about this many members, or fewer if they would exceed this many bytes.
BLOCK_MEMBERS = 256
BLOCK_BYTES = 4 << 20

PROBES = 16

_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("group", "id", "root")]
    + [("core", pa.bool_()), ("payload", pa.binary())]
)
_RESULT_ROW_BYTES = 32


class Block(Protocol):
    def matches(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the row indices in ``candidates`` that match ``row``."""


def _find_roots(block: Block, ids: list[int]) -> np.ndarray:
    """Return the smallest id in each row's connected component. Rows that are already connected are not compared."""
    roots = np.array(ids)
    for row in range(len(ids) - 1):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        if len(candidates) and len(matched := block.matches(row, candidates)):
            roots_to_merge = np.append(roots[matched], roots[row])
            roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()
    return roots


def _block_results(
    group: int, rows: list[dict], block_factory: Callable[[list[bytes]], Block]
) -> Iterator[tuple]:
    """Yield a block's spanning edges and, if it has probes, its non-probe members with payloads for the second pass."""
    block = block_factory([row["payload"] for row in rows])
    roots = _find_roots(block, [row["id"] for row in rows])
    probes = np.flatnonzero([row["probe"] for row in rows])
    core_mask = np.zeros(len(rows), bool)
    if len(probes):
        best_probe = max(probes, key=lambda probe: len(block.matches(probe, probes)))
        core_mask = roots == roots[best_probe]
        roots[core_mask] = rows[best_probe]["id"]
    for row, root, in_core in zip(
        rows, roots.tolist(), core_mask.tolist(), strict=True
    ):
        is_pending = len(probes) > 0 and not row["probe"]
        if is_pending or root != row["id"]:
            yield group, row["id"], root, in_core, (
                row["payload"] if is_pending else None
            )


def _search_blocks(
    blocks: DataFrame, block_factory: Callable[[list[bytes]], Block]
) -> DataFrame:
    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, end in slice_bounds(pc.binary_length(batch["payload"])):
                yield from batch[start:end].to_pylist()

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(_RESULT_SCHEMA))
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for (group, _), rows in groupby(
            iter_records(batches), itemgetter("group", "block")
        ):
            for result in dict.fromkeys(
                _block_results(group, list(rows), block_factory)
            ):
                buffer.append(result)
                buffer_bytes += _RESULT_ROW_BYTES + len(result[-1] or b"")
            if buffer_bytes > SLICE_BYTES:
                yield to_batch(buffer)
                buffer, buffer_bytes = [], 0
        yield to_batch(buffer)

    block_rows = blocks.select("group", "block", "probe", "id", "payload")
    block_rows = block_rows.repartition(
        shuffle_partitions(blocks.sparkSession), "group", "block"
    )
    ordered = block_rows.sortWithinPartitions(
        "group", "block", desc("probe"), "id", "payload"
    )
    return stage(
        ordered.mapInArrow(search_partition, from_arrow_schema(_RESULT_SCHEMA))
    )


def _block_count_sql(row_bytes: str, rows: str = "true") -> str:
    """Build a SQL aggregate for the number of blocks needed by a group's members that match the ``rows`` predicate."""
    by_count = f"count_if({rows}) / {BLOCK_MEMBERS}"
    by_size = f"sum(if({rows}, {row_bytes}, 0)) / {BLOCK_BYTES}"
    return f"ceil(greatest({by_count}, {by_size}))"


def _assign_blocks(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assign members to blocks and join their payloads. Groups with identical members are deduplicated."""
    group_stats = members.groupBy("group").agg(
        *aliased_expressions(
            count="count(*)",
            first="min(id)",
            lineup="bit_xor(xxhash64(id))",
            blocks=_block_count_sql("size"),
        )
    )
    groups = stage(
        group_stats.where("count > 1")
        .groupBy(group_stats.columns[1:])
        .agg(F.min("group").alias("group"))
    )
    flagged = salted_join(
        members.drop("size"), groups.drop("lineup"), ["group"], sizes=groups
    ).selectExpr(
        "group",
        "id",
        "blocks",
        f"blocks > 1 AND (id = first OR pmod(xxhash64(id, 0), count) < {PROBES}) AS probe",
    )
    flagged = stage(flagged)
    block = "explode(if(probe, sequence(0, blocks - 1), array(pmod(xxhash64(id, 1), blocks))))"
    return with_columns(
        flagged.hint("merge").join(bloom_prefilter(payloads, flagged, "id"), "id"),
        block=block,
    )


def _pair_blocks(pending: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each non-core block with every other block in its group, replacing member ids with their root ids."""
    assigned = with_columns(
        salted_join(pending, groups, ["group"], sizes=groups),
        own="if(core, loose_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), loose_blocks))",
    )
    paired = with_columns(
        assigned,
        other="explode(sequence(0, loose_blocks + if(core, 0, core_blocks) - 1))",
    )
    paired = paired.where("own <> other OR loose_blocks + core_blocks = 1")
    return with_columns(
        paired,
        block="shiftleft(least(own, other), 32) + greatest(own, other)",
        probe="false",
        id="root",
    )


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    block_factory: Callable[[list[bytes]], Block],
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all within-group matches. Runs Spark jobs.

    ``members`` has a ``group``, an ``id`` and the ``size`` in bytes of that id's binary ``payload`` in
    ``payloads``. ``block_factory`` prepares the payloads of one block for comparison.
    """
    results = _search_blocks(_assign_blocks(members, payloads), block_factory)
    pending = results.where("payload IS NOT NULL")
    groups = pending.groupBy("group").agg(
        *aliased_expressions(
            count="count(*)",
            loose_blocks=_block_count_sql("length(payload)", "NOT core"),
            core_blocks=_block_count_sql("length(payload)", "core"),
        )
    )
    if not pending.where("NOT core").isEmpty():
        block_pairs = _pair_blocks(pending, stage(groups.where("loose_blocks > 0")))
        results = results.union(_search_blocks(block_pairs, block_factory))
    return results.where("id <> root").selectExpr("root AS a", "id AS b")
