"""Block Gauss-Jordan elimination for a linear system's solution and the diagonal of its inverse.

The matrix is partitioned into square tiles that stay on the executors, and each task holds four at
a time. Elimination takes one pass per tile row, regardless of the values. A diagonally dominant
matrix needs no pivoting across tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.runtime import materialize, create_rolling_store

_TILE_SCHEMA = "tile_row int, tile_column int, cells binary"
_RHS_INDEX = -1


def _build_tiles(cells: DataFrame, size: int) -> DataFrame:
    def build_dense_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tile = np.zeros((size, size))
        np.add.at(
            tile,
            (group["row"].to_numpy(), group["column"].to_numpy()),
            group["value"].to_numpy(),
        )
        if key[0] == key[1]:
            zero_rows = np.flatnonzero(~tile.any(axis=1))
            tile[zero_rows, zero_rows] = 1
        return pa.table(
            {"tile_row": key[:1], "tile_column": key[1:], "cells": [tile.tobytes()]}
        )

    return cells.groupBy("tile_row", "tile_column").applyInArrow(
        build_dense_tile, _TILE_SCHEMA
    )


def _eliminate_pivot(
    tiles: DataFrame, pivot: int, blocks: list[int], size: int
) -> DataFrame:
    """Run one elimination pass, accumulating the inverse in place of the eliminated columns."""

    def update_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        row, column = (scalar.as_py() for scalar in key)
        buffers = {
            (t["tile_row"], t["tile_column"]): t["cells"] for t in group.to_pylist()
        }

        def get_tile(*coords: int) -> np.ndarray:
            return np.frombuffer(buffers.get(coords) or bytes(8 * size * size)).reshape(
                size, size
            )

        rhs = np.eye(size) if column == pivot else get_tile(pivot, column)
        result = np.linalg.solve(get_tile(pivot, pivot), rhs)
        if row != pivot:
            result = (0 if column == pivot else get_tile(row, column)) - get_tile(
                row, pivot
            ) @ result
        return pa.table(
            {"tile_row": key[:1], "tile_column": key[1:], "cells": [result.tobytes()]}
        )

    def explode_targets(index: Column, all_indices: list[int]) -> Column:
        return F.explode(
            F.when(index == pivot, F.lit(all_indices)).otherwise(F.array(index))
        )

    replicated = tiles.withColumn("to_row", explode_targets(F.col("tile_row"), blocks))
    replicated = replicated.withColumn(
        "to_column", explode_targets(F.col("tile_column"), [*blocks, _RHS_INDEX])
    )
    return replicated.groupBy("to_row", "to_column").applyInArrow(
        update_tile, _TILE_SCHEMA
    )


def _extract_solution(tiles: DataFrame, size: int) -> DataFrame:
    def unpack_block(group: pa.Table) -> pa.Table:
        buffers = group.sort_by("tile_column")["cells"].to_pylist()
        solution, inverse = (
            np.frombuffer(buffer).reshape(size, size) for buffer in buffers
        )
        positions = {
            "block": pa.repeat(group["tile_row"][0], size),
            "place": np.arange(size),
        }
        return pa.table(
            positions
            | {"solution": solution[:, 0], "inverse_diagonal": inverse.diagonal()}
        )

    grouped_tiles = tiles.filter(f"tile_column IN (tile_row, {_RHS_INDEX})").groupBy(
        "tile_row"
    )
    return grouped_tiles.applyInArrow(
        unpack_block, "block int, place long, solution double, inverse_diagonal double"
    )


def solve(entries: DataFrame, tile_size: int = 1_024) -> DataFrame:
    """Return each ``unknown`` with its ``solution`` and the ``inverse_diagonal`` of the matrix.

    ``entries`` has columns ``equation``, ``unknown`` and ``value``. Entries with the same
    coordinates are summed. Each equation is named after its unknown, and a null unknown marks the
    right-hand side.
    """
    unknowns = entries.select(*named_columns(unknown="equation")).distinct()
    num_blocks = max(1, math.ceil(unknowns.count() / tile_size))
    offset_sql = "row_number() OVER (PARTITION BY block ORDER BY unknown) - 1 AS place"
    block_assignments = unknowns.selectExpr(
        "unknown", f"pmod(hash(unknown), {num_blocks}) AS block"
    )
    positions = materialize(block_assignments.selectExpr("*", offset_sql))
    size, blocks = positions.selectExpr(
        "max(place) + 1", "sort_array(collect_set(block))"
    ).first()

    cells = entries.join(positions.toDF("equation", "tile_row", "row"), "equation")
    cells = cells.join(
        positions.toDF("unknown", "tile_column", "column"), "unknown", "left"
    )
    tiles = _build_tiles(cells.fillna({"tile_column": _RHS_INDEX, "column": 0}), size)
    checkpoint = create_rolling_store(entries.sparkSession)
    for pivot in blocks:
        tiles = checkpoint(_eliminate_pivot(tiles, pivot, blocks, size))
    return positions.join(_extract_solution(tiles, size), ["block", "place"]).drop(
        "block", "place"
    )
