"""Unbroken blocks of neighbouring cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.sources.tables import written_once

# Blocks are joined inside ancestors so many resolutions coarser at a time.
STEPS = (4, 2)


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each end of the links (a, b), and the smallest end that a chain of links leads to from it."""
    ends, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    first, second = place[: len(a)], place[len(a) :]
    found = np.arange(len(ends))
    while (found[first] != found[second]).any():
        low = np.minimum(found[first], found[second])
        np.minimum.at(found, found[first], low)
        np.minimum.at(found, found[second], low)
        while (found != found[found]).any():
            found = found[found]
    return ends, ends[found]


def cell_links(cells: DataFrame, cell: str) -> DataFrame:
    """(a, b) for every two of the distinct cells that share an edge, in both orders."""
    def around(batches):
        for batch in batches:
            yield pd.DataFrame(dict(zip("ab", G.neighbours(batch[cell].to_numpy()))))

    pairs = cells.select(cell).mapInPandas(around, "a bigint, b bigint")
    return pairs.join(cells.select(F.col(cell).alias("b")), "b", "left_semi").select("a", "b")


def connected_cells(cells: DataFrame, cell: str, res: int) -> DataFrame:
    """Each distinct cell with its ``block``: the smallest cell that a chain of neighbours leads to.

    Links are followed inside ancestors first, then between what is left on
    their borders, inside coarser ancestors and at last everywhere. So a task
    never holds more than the cells of a small ancestor or the borders of larger
    ones, however far a block reaches, and the number of rounds is fixed.
    """
    covered = written_once(cells.select(cell).where(F.col(cell).isNotNull()).distinct(), "covered_cells")
    links = cell_links(covered, cell)
    levels = [res - STEPS[0]]
    while levels[-1] > 0:
        levels.append(max(0, levels[-1] - STEPS[1]))

    def join_up(links: pd.DataFrame) -> pd.DataFrame:
        ends, smallest = smallest_linked(links["a"].to_numpy(), links["b"].to_numpy())
        moved = ends != smallest
        return pd.DataFrame({"end": ends[moved], "smallest": smallest[moved]})

    moves = None
    for level in [*(r for r in levels if r >= 0), None]:
        ancestor = lambda end: C.parent(end, level) if level is not None else F.lit(0)
        links = written_once(links, "cell_links")
        inside = links.where(ancestor("a") == ancestor("b"))
        merged = written_once(inside.groupBy(ancestor("a").alias("ancestor")).applyInPandas(join_up, "end bigint, smallest bigint"), "block_moves")
        now = lambda end: merged.select(F.col("end").alias(end), F.col("smallest").alias(f"{end}_now"))
        moves = merged if moves is None else moves.join(now("smallest"), "smallest", "left").select(
            "end", F.coalesce("smallest_now", "smallest").alias("smallest")).unionByName(merged)
        left = links.where(ancestor("a") != ancestor("b"))
        for end in ("a", "b"):
            left = left.join(now(end), end, "left").withColumn(end, F.coalesce(f"{end}_now", end)).drop(f"{end}_now")
        links = left.distinct()
    return covered.join(moves, F.col(cell) == F.col("end"), "left").select(cell, F.coalesce("smallest", cell).alias("block"))
