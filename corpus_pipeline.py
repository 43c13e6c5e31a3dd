"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before it kept and writes what it
keeps, so that a run can go on from the last table when machines are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellframe import ship_to_executors
from cellframe.llm.decontamination import without_leaks
from cellframe.llm.languages import known_languages, language_samples
from cellframe.llm.mixing import mixed_documents
from cellframe.llm.simhash import one_of_each_group
from cellframe.llm.storage import written
from cellframe.llm.tokens import tokenized
from cellframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have; those without letters go."""
    ship_to_executors(spark)
    return known_languages(docs, language_samples(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_to_executors(spark)
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    ship_to_executors(spark)
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target proportions, with documents repeated as often as the mix takes them."""
    return mixed_documents(docs)


def write_token_table(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as a table of token ids; returns where each document lies in it."""
    ship_to_executors(spark)
    return tokenized(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("tokenisation", write_token_table),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
