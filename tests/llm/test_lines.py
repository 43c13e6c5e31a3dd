"""Line removal against plain Python on small made-up documents."""

import hashlib
from collections import defaultdict

from cellframe.llm.lines import document_lines, recurring_lines, without_recurring_lines
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACE).translate(LOW)


def kept_lines(rows, least_chars, least_docs):
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc_id is None else doc_id)
    stays = lambda doc_id, line: len(key(line)) < least_chars or len(held[key(line)]) < least_docs or max(held[key(line)]) == (-1 if doc_id is None else doc_id)
    return [(doc_id, (text or "").split("\n"), [line for line in (text or "").split("\n") if stays(doc_id, line)]) for doc_id, text in rows]


def made_up():
    notice, short = "All rights reserved by nobody in particular, ÉÉ.", "read more"
    rows = [(k, f"{notice}\nonly here {k}\n  {notice.upper().replace('É', 'É')}\t\n{short}\n") for k in range(7)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, f"{notice}\nno id"), (None, "no id"), (3, rows[3][1]), (4, "another text of four\n" + notice)]
    rows.append((50, "\n".join(notice if k % 3 else f"{notice} {k % 40}" for k in range(500))))
    return rows + [(60 + k, "\n".join(f"{notice} {j}" for j in range(0, 40, k + 1))) for k in range(5)]


def test_lines_match_plain_python(spark, tmp_path):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least_chars, least_docs in ((40, 5), (1, 2), (49, 3)):
        got = without_recurring_lines(docs, least_chars, least_docs).select("row.doc_id", "row.text", "n_lines", "n_dropped", "kept").collect()
        want = [(doc_id, text, len(lines), len(lines) - len(kept), "\n".join(kept)) for (doc_id, text), (_, lines, kept) in zip(rows, kept_lines(rows, least_chars, least_docs))]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_lines(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    digests = sorted(hashlib.sha256("\n".join(kept).encode()).hexdigest() for _, _, kept in kept_lines(rows, 40, 5))
    assert sorted(r.kept_sha256 for r in found.collect()) == digests


def test_bitmaps_hold_no_text_and_leave_out_full_words(spark):
    notice = "the same forty characters in every document"
    rows = [(k, "\n".join([f"line {j}" for j in range(200)] + [notice])) for k in range(6)]
    found = recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_dropped, r.keep) for r in found} == {k: (1, {3: ~(1 << 8)}) for k in range(5)}


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, keep int, row string, key1 string, content map<string,int>"
    assert without_recurring_lines(spark.createDataFrame([], schema)).count() == 0
    one = without_recurring_lines(spark.createDataFrame([(1, "a\nb", 5, "r", "k", {"a": 1})], schema)).select("row.*", F.col("kept").alias("left")).first()
    assert one.keep == 5 and one.content == {"a": 1} and one.left == "a\nb"
