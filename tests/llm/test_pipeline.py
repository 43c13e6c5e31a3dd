"""The corpus pipeline on the smallest tables: each stage takes effect on what it is given."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from cellframe.sources.tables import read_table


def test_stages(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    # made up for the test: a document without letters, a copy, and one with a benchmark item
    item = read_table(spark, folder, "benchmark").first().text
    docs = read_table(spark, folder, "documents")
    text = docs.where("length(text) > 500").first().text
    more = [(10_001, "12 % 34", None, "src0", 7), (10_002, text, "en", "src0", 0), (10_003, text + " " + item, "en", None, 0)]
    docs = docs.union(spark.createDataFrame(more, docs.schema))
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    known, single, clean, mix, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    a = known(spark, docs, folder)
    b = single(spark, a, folder)
    c = clean(spark, b, folder)
    d = mix(spark, c, folder)
    assert a.columns == b.columns == c.columns == d.columns == docs.columns
    assert 10_001 not in ids(a) and len(ids(docs)) - len(ids(a)) < 5
    assert 10_002 in ids(a) and 10_002 not in ids(b)
    assert 10_003 not in ids(c)
    words = lambda rows: sum(len((r.text or "").encode().split()) for r in rows.select("text").collect())
    assert abs(words(d) - words(c)) < 0.1 * words(c)
    assert tokens(spark, d, folder).count() == d.count()


def test_run(spark, tables_root):
    assert corpus_pipeline.run(spark, f"{tables_root}/sf0.001").columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
