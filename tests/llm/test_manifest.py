"""The Merkle manifest against plain Python on small made-up rows."""

import hashlib

import pytest

from cellframe.llm.manifest import folded, proof_hash, row_hash, with_proofs
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(hashes):
    """The root, and for each hash what stands before and after it on each level."""
    proofs, under = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(k, min(k + 16, len(hashes))) for k in range(0, len(hashes), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf].append(("".join(hashes[run.start : k]), "".join(hashes[k + 1 : run.stop])))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        hashes = [digest("".join(hashes[k] for k in run)) for run in runs]
    return hashes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "é": 33}, {f"g{k:02}": 1 + k % 3 for k in range(20)}, {"big": 600, "": 16}])
def test_proofs_match_plain_python(spark, sizes):
    rows = [(10 * k + len(source or ""), source, f"text {k}") for source, n in sizes.items() for k in range(n)]
    leaf = row_hash(F.col("id"), F.col("source"), F.col("text"))
    table = spark.createDataFrame(rows[::-1], "id long, source string, text string").withColumn("leaf", leaf)
    got = with_proofs(table, "source", "id", "leaf").withColumns({"folded": folded(F.col("leaf"), F.col("proof")), "digest": proof_hash(F.col("proof"))}).collect()

    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [digest("".join(map(part, r))) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in order}
    subtrees = {s: tree(leaves[s]) for s in order}
    root, tops = tree([subtrees[s][0] for s in order])
    want = {hash: (subtrees[s][0], proof + top) for s, top in zip(order, tops) for hash, proof in zip(leaves[s], subtrees[s][1])}
    assert len(got) == len(rows)
    for r in got:
        subroot, proof = want[r.leaf]
        assert (r.subroot, r.root, r.folded, [tuple(step) for step in r.proof]) == (subroot, root, root, proof)
        assert r.digest == digest("".join(a + b for a, b in proof))


def test_changed_rows_lead_elsewhere(spark):
    rows = spark.range(50).select("id", (F.col("id") % 3).alias("part"), row_hash(F.col("id")).alias("leaf"), F.lit("x").alias("root"))
    proven = with_proofs(rows, "part", "id", "leaf")
    assert proven.columns == ["id", "part", "leaf", "subroot", "root", "proof"]
    changed = folded(F.when(F.col("id") == 7, row_hash(F.lit(8))).otherwise(F.col("leaf")), F.col("proof"))
    assert [r.id for r in proven.where(changed != F.col("root")).collect()] == [7]


def test_empty_table_repeated_rows_and_null_values(spark):
    table = spark.createDataFrame([], "id long, source string, leaf string")
    assert with_proofs(table, "source", "id", "leaf").count() == 0
    values = spark.createDataFrame([(None, None), (None, None), (1, ""), (1, "-")], "id long, source string")
    got = with_proofs(values.withColumn("leaf", row_hash(F.col("id"), F.col("source"))), "source", "id", "leaf").collect()
    assert sorted(r.leaf for r in got) == sorted(map(digest, ["--", "--", "1:10:", "1:11:-"]))
    assert len({r.root for r in got}) == 1
