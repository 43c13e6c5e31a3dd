"""Conversation repair against an exhaustive search. All turns are made up for the test."""

import itertools
import random
import re
from collections import defaultdict

from cellframe.llm.conversations import repaired, transcript
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string"


def search(rows, most=17):
    """The cheapest edits of (initial, fault) rows among all with up to two inserted turns at a place: (cost, audit)."""
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for e, (_, f) in zip(edits, rows)):
            continue
        cost = sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (e != "D" and f == "truncated") for e, (_, f) in zip(edits, rows))
        for gaps in itertools.product(range(3), repeat=len(rows) + 1):
            total = cost + 3 * sum(gaps)
            if total > (best or (most,))[0]:
                continue
            roles = "".join("." * n + {"K": i or "x", "R": "r", "D": ""}[e] for n, e, (i, _) in zip(gaps, edits, rows)) + "." * gaps[-1]
            # a dot is an inserted turn and r one with a new role: a user's or an assistant's
            if re.fullmatch(r"(s?([u.r][a.r])+)?", roles):
                best = min(best or (most, "~"), (total, "".join("I" * n + e for n, e in zip(gaps, edits)) + "I" * gaps[-1]))
    return best


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        found.append((role[:1] if role[:1] in ("s", "u", "a") else "",
                      "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""))
        seen.add((role, text))
    return found


def test_cheapest_edits(spark):
    pick = random.Random(5)
    talks = {}
    for conv in range(150):
        roles = [pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]) for _ in range(pick.randint(1, 4))]
        talks[conv] = [(role, pick.choice(["Yes.", "No!", "So?", "and then", " \n", f"{k}."])) for k, role in enumerate(roles)]
    rows = [(conv, k, *turn) for conv, turns in talks.items() for k, turn in enumerate(turns)]
    pick.shuffle(rows)
    report, turns = repaired(spark.createDataFrame(rows, SCHEMA))
    made = defaultdict(list)
    for r in turns.orderBy("conv_id", "place").collect():
        made[r.conv_id].append((r.edit, r.role, r.text))
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == set(talks)
    for conv, said in talks.items():
        kinds, r = faults(said), got[conv]
        assert (r.cost, r.audit) == search(kinds)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == fault for _, f in kinds) for fault in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in made[conv]))
        own = [turn for turn, edit in zip(said, r.audit.replace("I", "")) if edit != "D"]
        assert [text for edit, _, text in made[conv] if edit != "I"] == [text for _, text in own]
        assert all(role == own[k][0] for k, (edit, role, _) in enumerate(t for t in made[conv] if t[0] != "I") if edit == "K")


def test_a_long_conversation_spans_tasks(spark):
    """Rows over many partitions and batches give the edits that they would give together."""
    n = 25_000
    role = F.when(F.col("id") % 1000 == 500, "assistant").when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    report, turns = repaired(rows)
    r = report.first()
    assert r.audit == "".join("R" if k % 1000 == 500 else "K" for k in range(n)) and r.cost == 3 * n // 1000
    assert (r.illegal, r.gaps) == (2 * n // 1000, 0)
    said = transcript(turns, F.concat(F.left("role", F.lit(1)), "text")).first().transcript.split("\n")
    assert said == [f"{'ua'[k % 2]}{k}." for k in range(n)]


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 5, "assistant", "Fifth."), (1, 5, "assistant", "Fifth."), (1, 9, None, None),
        (None, 1, "user", "Hello."), (None, 2, "assistant", "Hello."), (2, None, "user", ""), (3, 4, "", "Who?"),
    ]
    report, turns = repaired(spark.createDataFrame(rows, SCHEMA).withColumns({"at": F.lit(1), "fault": F.lit("x")}))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (3, 1, 1, 0, 2, 8, "KKDD"), None: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 4, "D")}
    assert turns.count() == 4
    report, turns = repaired(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == 0
