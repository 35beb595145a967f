"""Distributed inversion of a block matrix partitioned into square tiles."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.sources.folders import materialize
from meristem.sources.library import ship_library

_TILE_SCHEMA = "tile_row INT, tile_column INT, cells BINARY"


def fundamental_matrix(
    transitions: DataFrame, num_tiles: int, tile_size: int
) -> DataFrame:
    """Invert ``I - P``, where ``P`` is the transition matrix of an absorbing Markov chain.

    Input and output rows are ``(origin, target, value)``. A state is a struct of ``tile`` (an index
    below ``num_tiles``) and ``place`` (the offset within that tile). Block Gauss-Jordan elimination
    materializes one step per diagonal tile, in which a task holds at most four tiles. This type of
    matrix needs no pivoting.
    """
    spark = transitions.sparkSession
    ship_library(spark)
    tile_ids = F.sequence(F.lit(0), F.lit(num_tiles - 1))

    def build_tile(key: tuple[int, int], cells: pd.DataFrame) -> pd.DataFrame:
        tile = np.eye(tile_size) * (key[0] == key[1])
        cells = cells.dropna()
        tile[cells.row.astype(int), cells.column.astype(int)] -= cells.value
        return pd.DataFrame([(*key, tile.tobytes())])

    def extract_nonzero_cells(key: tuple[int, int], tile: pd.DataFrame) -> pd.DataFrame:
        values = _decode_tile(tile.cells.item())
        rows, columns = np.nonzero(values)
        return pd.DataFrame(
            dict(enumerate([*key, rows, columns, values[rows, columns]]))
        )

    cell_cols = ("tile_row", "tile_column", "row", "column", "value")
    entries = transitions.select(
        "origin.tile", "target.tile", "origin.place", "target.place", "value"
    )
    grid = (
        spark.range(num_tiles)
        .select(F.col("id").cast("int"), F.explode(tile_ids))
        .toDF(*cell_cols[:2])
    )
    cells = entries.toDF(*cell_cols).unionByName(grid, allowMissingColumns=True)
    matrix = cells.groupBy(*cell_cols[:2]).applyInPandas(build_tile, _TILE_SCHEMA)
    for pivot in range(num_tiles):
        for axis in ("row", "column"):
            tile_id = F.col(f"tile_{axis}")
            destinations = F.when(tile_id == pivot, tile_ids).otherwise(
                F.array(tile_id)
            )
            matrix = matrix.withColumn(f"to_{axis}", F.explode(destinations))
        grouped = matrix.groupBy("to_row", "to_column", F.lit(pivot).alias("pivot"))
        matrix = materialize(
            grouped.applyInPandas(_eliminate_tile, _TILE_SCHEMA), "tiles"
        )

    schema = "tile_row INT, tile_column INT, row INT, column INT, value DOUBLE"
    inverse_cells = matrix.groupBy(*cell_cols[:2]).applyInPandas(
        extract_nonzero_cells, schema
    )
    origin, target = (
        F.struct(F.col(f"tile_{axis}").alias("tile"), F.col(axis).alias("place"))
        for axis in ("row", "column")
    )
    return inverse_cells.select(origin.alias("origin"), target.alias("target"), "value")


def _eliminate_tile(key: tuple[int, int, int], received: pd.DataFrame) -> pd.DataFrame:
    row, column, pivot = key
    tiles = {
        (t.tile_row, t.tile_column): _decode_tile(t.cells)
        for t in received.itertuples()
    }
    result = np.linalg.inv(tiles[pivot, pivot])
    if column != pivot:
        result = result @ tiles[pivot, column]
    if row != pivot:
        result = (tiles[row, column] if column != pivot else 0) - tiles[
            row, pivot
        ] @ result
    return pd.DataFrame([(row, column, result.tobytes())])


def _decode_tile(buffer: bytes) -> np.ndarray:
    values = np.frombuffer(buffer)
    return values.reshape(math.isqrt(len(values)), -1)
