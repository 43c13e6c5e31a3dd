"""Finding which names occur within which others, without comparing every two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(name: Column, length) -> Column:
    """The different runs of `length` characters in a name; none if it is shorter."""
    length = F.lit(length) if isinstance(length, int) else length
    starts = F.when(F.length(name) >= length, F.sequence(F.lit(1), F.length(name) - length + 1))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: name.substr(at, length)))


def contained_names(parts: DataFrame, wholes: DataFrame) -> DataFrame:
    """Each pair (part, whole) of different names where `whole` contains `part` as literal text.

    Takes one column `part` and one column `whole`. A part can only lie in names
    that hold all its letter triples, so it is looked up by the one that the
    fewest wholes have; a part with a triple that no whole has is never compared.
    Parts of one or two characters are looked up as they are. Null and empty
    names are in no pair, and a repeated name counts once.
    """
    parts = parts.select("part").where(F.col("part") != "").distinct()
    wholes = wholes.select("whole").where(F.col("whole") != "").distinct()
    every = F.flatten(F.array(*[_grams(F.col("whole"), n) for n in range(1, GRAM + 1)]))
    index = wholes.select("whole", F.explode(every).alias("gram"))
    common = index.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    own = parts.select("part", F.explode(_grams(F.col("part"), F.least(F.length("part"), F.lit(GRAM)))).alias("gram"))
    rarest = own.join(common, "gram", "left").groupBy("part").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("key"))
    looked_up = rarest.where("key.n > 0").select("part", F.col("key.gram").alias("gram"))
    return looked_up.join(index, "gram").where(
        F.col("whole").contains(F.col("part")) & (F.col("whole") != F.col("part"))).select("part", "whole")
