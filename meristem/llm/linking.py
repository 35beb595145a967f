"""Verify similarity links within candidate groups, in tiles of bounded size.

Only connectivity matters, so two sets are compared only if they are not known to be connected, and
each tile emits a spanning forest instead of all matching pairs. A group too large for one tile is
split into blocks. The first pass compares each block with itself and with the hub (the most central
member), which connects a cluster of near duplicates in linear time. The second pass compares only
the members outside the largest component with all other blocks. Together, the two passes cover
every pair that could merge two components.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    sum_segments,
)
from meristem.llm.components import connected_components
from meristem.llm.signatures import SignatureLayout
from meristem.llm.tasks import map_batches, runs
from meristem.operators.skew import broadcast_or_salted_join, salted_join
from meristem.sources.folders import save

# A member's weight is its shingle count plus this overhead, which bounds the members per block.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class Linker:
    """Links sets that are within the signature radius and meet the Jaccard similarity threshold."""

    layout: SignatureLayout
    similarity: Fraction
    block_shingles: int

    def components(
        self, members: DataFrame, shingle_sets: DataFrame, folder: str
    ) -> DataFrame:
        """Return the ``(node, component)`` rows of :func:`connected_components` over all links.

        ``members`` has ``(leader, node, company)`` rows, where ``company`` measures centrality.
        ``shingle_sets`` has each node's ``n_shingles``, ``shingles`` and ``signature``.
        Intermediate results are written to ``folder``.
        """
        weights = shingle_sets.select(
            "node", (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
        )
        weighted = members.join(weights, "node")
        hub = F.max_by("node", F.struct("company", "node"))
        totals = weighted.groupBy("leader").agg(
            F.sum("weight").alias("total"), hub.alias("hub")
        )
        large_groups = totals.where(F.col("total") > self.block_shingles)
        members = save(
            broadcast_or_salted_join(weighted, large_groups, ["leader"], "left"),
            f"{folder}/weighed",
        )
        initial_components = connected_components(
            self._links(self._within_blocks(members), shingle_sets)
        )

        large_group_members = members.where(F.col("hub").isNotNull())
        if large_group_members.isEmpty():
            return initial_components
        assignments = save(
            self._across_blocks(large_group_members, initial_components),
            f"{folder}/seats",
        )
        return connected_components(
            self._links(assignments, shingle_sets).union(initial_components)
        )

    def _within_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member to its block's tile, replicating the hub to all its group's tiles."""
        block_count = F.coalesce(self._blocks("total"), F.lit(1))
        all_blocks = F.sequence(F.lit(0).cast("long"), block_count - 1)
        blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
            F.array(_assign_block(block_count))
        )
        assignments = members.select("leader", "node", F.explode(blocks).alias("block"))
        return assignments.withColumns(
            {"component": F.col("node"), "opposite": F.col("block")}
        )

    def _across_blocks(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Pair each block outside the largest component with every block, including itself."""
        labelled = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        disconnected_groups = (
            labelled.groupBy("leader", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("leader")
            .agg(
                F.max_by("component", F.struct("weight", "component")).alias("largest"),
                F.max("weight").alias("inside"),
                (F.sum("weight") - F.max("weight")).alias("outside"),
            )
            .where(F.col("outside") > 0)
        )
        outside_blocks = self._blocks("outside")
        inside_blocks = self._blocks("inside")
        in_largest = F.col("component") == F.col("largest")
        block = F.when(
            in_largest, outside_blocks + _assign_block(inside_blocks)
        ).otherwise(_assign_block(outside_blocks))
        last_paired_block = (
            F.when(in_largest, outside_blocks).otherwise(outside_blocks + inside_blocks)
            - 1
        )
        paired_block = F.explode(F.sequence(F.lit(0).cast("long"), last_paired_block))
        return broadcast_or_salted_join(
            labelled, disconnected_groups, ["leader"]
        ).select(
            "leader",
            "node",
            "component",
            block.alias("block"),
            paired_block.alias("opposite"),
        )

    def _blocks(self, weight_col: str) -> Column:
        return F.ceil(F.col(weight_col) / self.block_shingles)

    def _links(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        def link_partition(batches):
            for _, tile_batches in runs(batches, "tile"):
                yield self._link_tile(pa.concat_batches(list(tile_batches)))

        block_pair = F.least("block", "opposite"), F.greatest("block", "opposite")
        tile_members = salted_join(
            assignments, shingle_sets, ["node"], salt_by=["block", "opposite"]
        ).select(
            F.concat_ws("/", "leader", *block_pair).alias("tile"),
            F.signum(F.col("block") - F.col("opposite")).alias("side"),
            "component",
            "signature",
            "shingles",
        )
        partitioned = tile_members.repartition("tile").sortWithinPartitions(
            "tile", "side"
        )
        return map_batches(partitioned, link_partition, "node long, other long")

    def _link_tile(self, tile: pa.RecordBatch) -> dict:
        """Compare side -1 with side 1, or side 0 with itself, and return components to merge."""
        sides = tile["side"].to_numpy()
        initial_labels = tile["component"].to_numpy()
        symbols = self.layout.symbols(tile["signature"].flatten().to_numpy())
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        distinct, codes = factorize(tile["shingles"].flatten())
        shingle_sets = to_list_array(codes, lengths_to_offsets(sizes))
        in_current = np.zeros(len(distinct), bool)
        labels = initial_labels.copy()
        right_start = np.searchsorted(sides, 0)
        for i in np.flatnonzero(sides[:-1] <= 0):
            start = max(i + 1, right_start)
            unlinked = start + np.flatnonzero(labels[start:] != labels[i])
            candidates = unlinked[
                (symbols[unlinked] != symbols[i]).sum(axis=1) <= self.layout.radius
            ]
            if not len(candidates):
                continue
            current_shingles = shingle_sets[i].values.to_numpy()
            in_current[current_shingles] = True
            overlaps = sum_segments(
                in_current[shingle_sets.take(candidates).flatten()],
                lengths_to_offsets(sizes[candidates]),
            )
            in_current[current_shingles] = False
            union_sizes = sizes[i] + sizes[candidates] - overlaps
            is_link = (
                overlaps * self.similarity.denominator
                >= union_sizes * self.similarity.numerator
            )
            if is_link.any():
                merged_labels = np.append(labels[candidates[is_link]], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return {
            "node": initial_labels[initial_labels != labels],
            "other": labels[initial_labels != labels],
        }


def _assign_block(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), block_count)
