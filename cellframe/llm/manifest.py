"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves. In each group the leaves of one tree are hashed in runs of
sixteen, level by level, and the groups' roots make up a tree of their own. A
proof lists what stands before and after a hash in its run on each level up to
the root, so that any row can be checked without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellframe.llm.prefix import running_totals
from cellframe.llm.storage import written

FANOUT = 16
#: The tree over the roots of all groups; the others are numbered from 0.
TOP = -1


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    coded = []
    for value in values:
        text = value.cast("string")
        coded.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*coded), 256)


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The runs of each level, from leaves (tree, index, size, hash), where ``size`` is the number of leaves in the tree.

    A run has its tree, its index there, the number of runs of this level
    (``size``), the hashes in it (``children``) and its own. Only a tree of one
    leaf has that leaf as its root (``lone``). A level is at most a sixteenth
    of the one below it.
    """
    found, nodes = [], leaves
    while True:
        runs = nodes.groupBy("tree", F.floor(F.col("index") / FANOUT).alias("run"), F.col("size").alias("below")).agg(
            F.array_sort(F.collect_list(F.struct("index", "hash")))["hash"].alias("children"))
        lone = F.col("below") == 1
        found.append(written(runs.select(
            "tree", F.col("run").alias("index"), F.ceil(F.col("below") / FANOUT).alias("size"), "children", lone.alias("lone"),
            F.when(lone, F.col("children")[0]).otherwise(F.sha2(F.array_join("children", ""), 256)).alias("hash")), "levels"))
        nodes = found[-1].where("size > 1")
        if nodes.isEmpty():
            return found


def step(children: Column, place: Column) -> Column:
    """What stands before and after one hash of a run."""
    part = lambda start, length: F.array_join(F.slice(children, start, length), "")
    return F.struct(part(F.lit(1), place.cast("int")).alias("before"), part(place.cast("int") + 2, F.lit(FANOUT)).alias("after"))


def node(tree: Column, level: int | Column, index: Column) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), index.cast("long").alias("index"))


def parents(runs: DataFrame, level: int) -> DataFrame:
    """(node, up, path) of the nodes in the runs of one level: their parents and the way there."""
    each = runs.select("tree", "index", "children", "lone", F.posexplode("children").alias("place", "_"))
    path = F.when(~F.col("lone"), F.array(step(F.col("children"), F.col("place")))).otherwise(F.array())
    return each.select(node(F.col("tree"), level, F.col("index") * FANOUT + F.col("place")).alias("node"), node(F.col("tree"), level + 1, F.col("index")).alias("up"), path.alias("path"))


def jumped(pointers: DataFrame, root: Column, longest: int) -> DataFrame:
    """The same nodes with the whole way to the root.

    Each round joins the nodes with themselves, so that every one takes over its
    ancestor's ancestor and the way there. This doubles the distance, and
    ``longest`` steps need only the logarithm of that many rounds.
    """
    for _ in range((longest - 1).bit_length()):
        onward = pointers.select(F.col("node").alias("up"), F.col("up").alias("farther"), F.col("path").alias("onward"))
        there = F.col("up") == root
        pointers = written(pointers.where(there).unionByName(
            pointers.where(~there).join(onward, "up").select("node", F.col("farther").alias("up"), F.concat("path", "onward").alias("path"))), "pointers")
    return pointers


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All rows with ``subroot`` (their group's root), ``root`` and ``proof``, an array of (before, after).

    In a group, leaves ascend by ``order``; groups ascend bytewise, null first.
    Rows that are equal in both are in the order of the other columns, all of
    which must be sortable. Columns named like an added one are replaced. An
    empty table gives an empty result.

    Nodes above the leaves carry the proofs while these grow, one for sixteen
    rows. Rows meet theirs at the end, so use ``proof`` in the same query: a table
    of proofs is far larger than the rows.
    """
    added = ["subroot", "root", "proof"]
    held = rows.select(F.struct(*[c for c in rows.columns if c not in added]).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("hash"))
    one = F.lit(1).cast("long").alias("one")
    ranked = running_totals(held.select("group", "order", "row", "hash", one), ["group", "order"], "one").select("group", "row", "hash", "rank")
    groups = ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = running_totals(groups.select("first", "group", "size", one), ["first"], "one").select(F.col("group").alias("of"), "first", "size", F.col("rank").alias("tree"))
    leaves = written(ranked.join(trees, F.col("group").eqNullSafe(F.col("of"))).select("row", "hash", "tree", "size", (F.col("rank") - F.col("first")).alias("index")), "leaves")

    lower = levels(leaves)
    tops = None
    for level, runs in enumerate(lower):
        top = runs.where("size = 1").select("tree", F.lit(level + 1).alias("level"), "hash")
        tops = top if tops is None else tops.unionByName(top)
    upper = levels(tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(trees.count()).alias("size"), "hash"))

    root = node(F.lit(TOP), len(upper), F.lit(0))
    pointers = tops.select(node(F.col("tree"), F.col("level"), F.lit(0)).alias("node"), node(F.lit(TOP), 0, F.col("tree")).alias("up"), F.array().cast(
        "array<struct<before: string, after: string>>").alias("path"))
    for level, runs in [*list(enumerate(lower))[1:], *enumerate(upper)]:
        pointers = pointers.unionByName(parents(runs, level))
    ways = jumped(pointers, root, len(lower) + len(upper)).select("node", "path")

    run = lower[0].select("tree", F.col("index").alias("run"), "children", "lone", node(F.col("tree"), 1, F.col("index")).alias("node"))
    run = run.join(ways, "node").join(tops.select("tree", F.col("hash").alias("subroot")), "tree").drop("node")
    found = leaves.withColumn("run", F.floor(F.col("index") / FANOUT)).join(run, ["tree", "run"])
    proof = F.when(F.col("lone"), F.col("path")).otherwise(F.concat(F.array(step(F.col("children"), F.col("index") % FANOUT)), F.col("path")))
    whole = upper[-1].where("size = 1").select(F.col("hash").alias("root"))
    return found.join(F.broadcast(whole)).select("row.*", "subroot", "root", proof.alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash leads to by its proof; the dataset's own if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda hash, step: F.sha2(F.concat(step["before"], hash, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
