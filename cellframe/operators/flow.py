"""Totals of everything upstream in a network that only flows together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.sources.tables import written_once


def upstream_totals(nodes: DataFrame, key: str, ahead: str, values: list[str]) -> DataFrame:
    """Each node with the sums of `values` over itself and all nodes whose flow reaches it.

    `ahead` is the key of the node that a node flows into; null or an unknown key
    ends the flow. Keys must be unique. After each round, a node holds the totals of
    twice the distance and points twice as far ahead, so rounds grow with the
    logarithm of the longest way. A network that runs in a circle raises an error.
    """
    known = nodes.select(F.col(key).alias(ahead))
    state = written_once(nodes.select(key, ahead, *values).join(known.withColumn("known", F.lit(True)), ahead, "left").select(
        key, F.when(F.col("known"), F.col(ahead)).alias(ahead), *values), "upstream")
    reach, size = 1, state.count()
    while not state.where(F.col(ahead).isNotNull()).isEmpty():
        if reach > size:
            raise ValueError(f"{ahead} leads in a circle")
        arriving = state.where(F.col(ahead).isNotNull()).groupBy(F.col(ahead).alias(key)).agg(*[F.sum(v).alias(f"{v}_arriving") for v in values])
        farther = state.select(F.col(key).alias(ahead), F.col(ahead).alias("farther"))
        state = written_once(state.join(arriving, key, "left").join(farther, ahead, "left").select(
            key, F.col("farther").alias(ahead), *[(F.col(v) + F.coalesce(f"{v}_arriving", F.lit(0))).alias(v) for v in values]), "upstream")
        reach *= 2
    return state.drop(ahead)
