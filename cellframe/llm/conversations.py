"""Repairing the structure of conversations at the least cost.

A conversation should read ``(s?(ua)+)?``: an optional system turn, then user
and assistant in turn, or nothing at all. Rows can be kept (K), given another role
(R) or deleted (D), and empty turns can be inserted (I). The cheapest edits come
from interval parsing: a cell holds, for a span of rows and for each pair of
states p and q of that pattern, the cheapest way to lead from p to q. In grammar
terms the pairs are the nonterminals, with rules pq -> pr rq in Chomsky normal
form. Whatever the split, these rules give a span the same best cell, so spans
are joined two by two and double in length each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cellframe.llm.lines import LINE_SPACE
from cellframe.llm.storage import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: The pattern's states: at the start, after the system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
STATES, START, ENDS = range(4), 0, (0, 3)
LEGAL = ("su", "ua", "au")
TEXT_KEY = ["key1", "key2"]

Cell = dict[tuple[int, int], tuple[int, str]]
WAYS = pa.list_(pa.struct([("p", pa.int64()), ("q", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())]))


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together. Of equally cheap edits the first in ASCII order win.

    No two ways from p to q cost the same while one's edits begin the other's: the
    longer one would have more inserted turns. So the best parts make up the best whole.
    """
    cell: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            if (r, q) in right:
                way = cost + right[r, q][0], edits + right[r, q][1]
                if (p, q) not in cell or way < cell[p, q]:
                    cell[p, q] = way
    return cell


def insertions() -> Cell:
    """Ways that take no row: nothing, or one inserted turn after the other."""
    stay: Cell = {(p, p): (0, "") for p in STATES}
    once = stay | {(p, q): (COST[INSERT], INSERT) for (p, role), q in NEXT.items() if role in ROLES}
    return reduce(joined, [once] * len(STATES), stay)


def row_cell(initial: str, unusable: bool, truncated: bool) -> Cell:
    """The ways over one row, with turns inserted before and after it."""
    cell: Cell = {(p, p): (COST[DELETE], DELETE) for p in STATES}
    if not unusable:
        extra = TRUNCATED_COST if truncated else 0
        for (p, role), q in NEXT.items():
            options = [(COST[KEEP] + extra, KEEP)] * (role == initial) + [(COST[REROLE] + extra, REROLE)] * (role in ROLES)
            if options:
                cell[p, q] = min(options)
    return joined(joined(insertions(), cell), insertions())


ROW_CELLS = {(i, f): row_cell(i, f in ("blank", "duplicate"), f == "truncated") for i in ("s", "u", "a", "") for f in ("blank", "duplicate", "truncated", "")}


def span_cell(cells: list[Cell]) -> Cell:
    """One cell for neighbouring spans, joined two by two."""
    while len(cells) > 1:
        cells = [joined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


def spans(rows: DataFrame) -> DataFrame:
    """(conv_id, first, n, start, end, illegal, ways) for each run of a conversation's rows (conv_id, at, initial, fault) within a batch.

    ``start`` and ``end`` are the role initials at its ends, and ``illegal`` counts
    the neighbours in it that may not follow each other. Rows without a gap in
    ``at`` are neighbours, wherever the table's files are split.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    way = "struct<p: long, q: long, cost: long, edits: string>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, at, initials, faults = (batch.column(k).to_pylist() for k in range(4))
            cuts = [0, *(k for k in range(1, len(at)) if ids[k] != ids[k - 1] or at[k] != at[k - 1] + 1), len(at)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                cell = span_cell([ROW_CELLS[key] for key in zip(initials[a:b], faults[a:b])])
                illegal = sum(x + y not in LEGAL for x, y in zip(initials[a:b], initials[a + 1 : b]))
                found.append((at[a], b - a, initials[a], initials[b - 1], illegal, [{"p": p, "q": q, "cost": c, "edits": e} for (p, q), (c, e) in cell.items()]))
            *columns, ways = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(cuts[:-1])), *map(pa.array, columns), pa.array(ways, WAYS)], ["conv_id", "first", "n", "start", "end", "illegal", "ways"])

    return rows.select("conv_id", "at", "initial", "fault").mapInArrow(
        parse, f"conv_id {kind}, first long, n long, start string, end string, illegal long, ways array<{way}>")


def cheapest(parsed: DataFrame) -> DataFrame:
    """(conv_id, illegal, cost, audit, spans) of each conversation, from its spans; ``audit`` has a letter for each edit."""
    @F.arrow_udf("illegal long, cost long, audit string")
    def solve(conversations: pa.Array) -> pa.Array:
        out = []
        for parts in conversations.to_pylist():
            cell = span_cell([{(w["p"], w["q"]): (w["cost"], w["edits"]) for w in part["ways"]} for part in parts])
            cost, audit = min(cell[START, end] for end in ENDS if (START, end) in cell)
            borders = sum(a["end"] + b["start"] not in LEGAL for a, b in zip(parts, parts[1:]))
            out.append({"illegal": borders + sum(part["illegal"] for part in parts), "cost": cost, "audit": audit})
        return pa.array(out, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))

    grouped = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "n", "start", "end", "illegal", "ways"))).alias("spans"))
    places = F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["n"].alias("n")))
    return grouped.select("conv_id", solve("spans").alias("best"), places.alias("spans")).select("conv_id", "best.*", "spans")


def edit_rows(solved: DataFrame) -> DataFrame:
    """(conv_id, place, edit, at, role): every edit in order, with the row it takes and the role it gives."""
    kind = solved.schema["conv_id"].dataType.simpleString()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                audit = np.frombuffer(batch.column("audit")[k].as_py().encode(), "S1")
                if not len(audit):
                    continue
                rows = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in batch.column("spans")[k].as_py()])
                own, stays = audit != INSERT.encode(), audit != DELETE.encode()
                at = np.zeros(len(audit), np.int64)
                at[own] = rows
                turn = np.cumsum(stays) - 1
                # an odd number of turns is one of the system and pairs of user and assistant
                role = np.where((turn - stays.sum() % 2) % 2, ROLES["a"], ROLES["u"])
                given = (audit == REROLE.encode()) | ~own
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").take(pa.array(np.full(len(audit), k))), pa.array(np.arange(len(audit))), pa.array(audit.astype(str)),
                     pa.array(at, mask=~own), pa.array(role, pa.string(), mask=~given)], ["conv_id", "place", "edit", "at", "role"])

    return solved.select("conv_id", "audit", "spans").mapInArrow(spell, f"conv_id {kind}, place long, edit string, at long, role string")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of (conv_id, turn, role, text), and the turns of the repaired ones.

    The report has gaps (turn numbers that are missing between the first and the
    last), how many rows are blank, duplicate (role and text came earlier) or
    truncated (without a closing mark), each row by its first fault, how many
    neighbours are illegal, and the cost and audit of the cheapest edits. Blank and
    duplicate rows must go, and a truncated row that stays costs extra. Only the
    first letter of a role counts; a row with an unknown one needs another.

    Turns are conv_id, place (order), edit, role and text. Rows are taken in the
    order of ``turn``, null first; those with the same turn by role and a hash of
    the text. A null role or text counts as one space, rows without conv_id are one
    conversation, and other columns are ignored. An empty table gives no rows.

    Equal rows are counted before they are shuffled. Rows are then range-partitioned
    by conversation and turn, so that a very long conversation spans many tasks,
    and only short codes of them are parsed. The texts join in at the end.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = said.withColumns({"key1": F.xxhash64("role", "text"), "key2": F.xxhash64("text", "role")})
    core, initial = F.btrim("text", F.lit(LINE_SPACE)), F.left("role", F.lit(1))
    fault = F.when(core == "", "blank").when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    coded = said.select("conv_id", "turn", *TEXT_KEY, F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"), fault.alias("fault"), "role")
    counted = coded.groupBy(*coded.columns).agg(F.count(F.lit(1)).alias("copies"))

    same = [F.col("conv_id").eqNullSafe(F.col("_conv")), *(F.col(k) == F.col(f"_{k}") for k in TEXT_KEY)]
    first = counted.groupBy(F.col("conv_id").alias("_conv"), *(F.col(k).alias(f"_{k}") for k in TEXT_KEY)).agg(F.min(F.struct("turn"))["turn"].alias("since"))
    order = ["conv_id", "turn", "role", *TEXT_KEY]
    placed = counted.join(first, same).repartitionByRange(*order).sortWithinPartitions(*order)
    again = ~F.col("turn").eqNullSafe(F.col("since")) | (F.col("copy") > 1)
    each = placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    rows = written(each.select("conv_id", "turn", *TEXT_KEY, "initial", F.when((F.col("fault") != "blank") & again, "duplicate").otherwise(F.col("fault")).alias("fault"),
                               F.monotonically_increasing_id().alias("at")), "turns")

    solved = written(cheapest(spans(rows)), "repairs")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = rows.groupBy(F.col("conv_id").alias("_conv")).agg(gaps.cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    report = solved.join(faults, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    stay = edit_rows(solved).where(F.col("edit") != DELETE).withColumnRenamed("role", "given").join(rows.select("at", *TEXT_KEY), "at", "left")
    texts = said.groupBy(F.col("conv_id").alias("_conv"), *(F.col(k).alias(f"_{k}") for k in TEXT_KEY)).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    whole = stay.join(texts, same, "left").select("conv_id", "place", "edit", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, whole


def transcript(turns: DataFrame, line: Column) -> DataFrame:
    """(conv_id, transcript): the lines of each conversation in order, joined by line breaks."""
    lines = F.array_sort(F.collect_list(F.struct("place", line.alias("line"))))["line"]
    return turns.groupBy("conv_id").agg(F.array_join(lines, "\n").alias("transcript"))
