"""Hamming-distance similarity join on 64-bit fingerprints via anchor points (Afrati et al., 2014).

The anchors are the 2^26 codewords of the perfect Hamming code of length 31, with covering radius 1.
Each point is replicated to every anchor within that radius plus the threshold. Two points within
the threshold then share the nearest anchor of either, so comparing per anchor finds every pair.

Covering all 64 bits at once would take about 10,000 replicas of each fingerprint at distance 3.
But two fingerprints within distance d are within d // 2 in one of their halves, so each half is
covered separately with that threshold. That takes 32 replicas, spread over 2^27 anchors.
"""

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.llm.components import find_local_roots
from costward.workspace import materialize_as_table, ship_package

CODE_LENGTH = 31
COVERING_RADIUS = 1
# To handle skew, hot anchors are split into tiles of about this many fingerprints per side.
TILE_SIDE = 256


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` linking distinct ``fingerprint`` values within ``max_distance``.

    The edges have the same connected components as the full set of matching pairs. Each tile emits
    only a spanning forest, so a dense cluster's edge count is not quadratic in the tile size.
    """
    ship_package(fingerprints.sparkSession)
    replicas = replicate_to_anchors(fingerprints, max_distance)
    anchor_counts = replicas.groupBy("anchor").agg(
        F.count_if("is_home").alias("n_residents"), F.count("*").alias("n_members")
    )
    candidate_anchors = materialize_as_table(
        anchor_counts.filter("n_residents > 0 AND n_members > 1")
    )
    tiles = (
        replicas.join(candidate_anchors, "anchor")
        .select("anchor", "fingerprint", F.inline(_tile_assignments()))
        .groupBy("anchor", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("resides"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("resides"), F.col("fingerprint"))).alias(
                "members"
            ),
        )
    )
    compare = functools.partial(_compare_tiles, max_distance=max_distance)
    return tiles.select("residents", "members").mapInArrow(
        compare, "a bigint, b bigint"
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``anchor`` within the search radius.

    ``is_home`` marks the nearest anchor for each half of the fingerprint.
    """
    mask = 2**CODE_LENGTH - 1
    low = F.col("fingerprint").bitwiseAND(mask)
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseAND(mask) + 2**CODE_LENGTH
    points = fingerprints.select(
        "fingerprint", F.explode(F.array(low, high)).alias("point")
    )
    masks_json = F.lit(
        str(_flip_masks_by_syndrome(COVERING_RADIUS + max_distance // 2))
    )
    flip_masks = F.from_json(masks_json, "array<array<bigint>>")[
        _syndrome(F.col("point"))
    ]
    return points.withColumn("step", F.explode(flip_masks)).select(
        "fingerprint",
        F.col("point").bitwiseXOR(F.col("step")).alias("anchor"),
        (F.bit_count("step") <= COVERING_RADIUS).alias("is_home"),
    )


def _syndrome(point: Column) -> Column:
    """Return the XOR of the 1-based positions of a point's set bits, which is 0 for a codeword."""
    syndrome = F.lit(0)
    for parity_bit in range(CODE_LENGTH.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> parity_bit & 1
        )
        syndrome += F.bit_count(point.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    return syndrome


def _flip_masks_by_syndrome(reach: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most ``reach`` bits that yield a codeword."""
    flip_masks: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for n_flips in range(reach + 1):
        for bits in itertools.combinations(range(CODE_LENGTH), n_flips):
            syndrome = functools.reduce(operator.xor, (bit + 1 for bit in bits), 0)
            flip_masks[syndrome].append(sum(1 << bit for bit in bits))
    return flip_masks


def _tile_assignments() -> Column:
    """Assign a replica to tiles in its anchor's comparison grid.

    Every replica goes to one full column of tiles (``members``). A replica at its nearest anchor
    also goes to one full row (``residents``).
    """
    n_rows, n_cols = (
        F.ceil(F.col(name) / TILE_SIDE) for name in ("n_residents", "n_members")
    )
    row_idx, col_idx = (
        F.pmod(F.xxhash64("fingerprint"), size) for size in (n_rows, n_cols)
    )

    def assign(row: Column, column: Column, is_resident: bool) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(is_resident).alias("resides"),
        )

    col_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda i: assign(i, col_idx, False)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), n_cols - 1), lambda i: assign(row_idx, i, True)
    )
    return F.when(F.col("is_home"), F.concat(col_tiles, row_tiles)).otherwise(col_tiles)


def _compare_tiles(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        edges = [np.empty((2, 0), np.int64)]
        for tile in zip(batch["residents"], batch["members"]):
            left, right = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                nodes, node_ids = np.unique(np.append(left, right), return_inverse=True)
                roots = find_local_roots(
                    node_ids[rows], node_ids[len(left) + columns], len(nodes)
                )
                edges.append(np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]])
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])
