"""Quality rules with verdicts on whole hosts, in plain DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellframe.llm.storage import written
from cellframe.sources.tables import read_table

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that the array holds at least twice.

    The windows' hashes are sorted with their positions, so that equal ones are
    neighbours; the cost grows as n log n even in very long texts.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def starts(sorted_windows: Column) -> Column:
        same = lambda x, k, step: F.coalesce(x["h"] == F.get(sorted_windows, k + step)["h"], F.lit(False))
        found = F.filter(sorted_windows, lambda x, k: same(x, k, 1) | (F.when(k > 0, same(x, k, -1)).otherwise(False)))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    # transform over a one-element array names a value, so that it is computed once
    once = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    return once(F.sort_array(windows), lambda w: once(starts(w), covered))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to documents with doc_id, text and source; null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = docs.select("doc_id", "source", text.alias("text"), words.alias("words"), lines.alias("lines"))
    return counted.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def broken_rules() -> dict[str, Column]:
    """Each rule by name: true for a document whose counts break it.

    A document that breaks one of the first two goes by itself. The others
    are too coarse for single documents, and only count against their host.
    """
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines"),
    }


def host_verdicts(docs: DataFrame, rules: dict[str, Column], most: float = 0.5) -> DataFrame:
    """One row for each host: its documents, its shrunken failure rate by rule, the highest of them, and its verdict.

    For each rule, a beta prior is fitted to the hosts' failure rates by their
    mean and variance. A host's rate is drawn to the prior mean by as much as it
    has few documents, so that one bad page doesn't condemn a small host. A host
    is kept if no rule's shrunken rate is over ``most``. A null host is one host.
    """
    hosts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"), *[F.sum(broken.cast("long")).alias(rule) for rule, broken in rules.items()])
    moments = [F.struct((F.sum(rule) / F.sum("n")).alias("mean"), F.var_pop(F.col(rule) / F.col("n")).alias("variance")).alias(rule) for rule in rules]
    overall = hosts.agg(F.avg(1 / F.col("n")).alias("_inverse"), *moments).first()
    rates = []
    for rule in rules:
        mean, variance = overall[rule]["mean"] or 0.0, overall[rule]["variance"] or 0.0
        noise = mean * (1 - mean) * (overall["_inverse"] or 1.0)  # what the rates would vary by if all hosts were alike
        strength = max(mean * (1 - mean) / max(variance - noise, 1e-6) - 1, 1.0)
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(rule))
    rated = hosts.select(F.col("source").alias("host"), "n", F.struct(*rates).alias("rates"))
    return rated.withColumn("host_rate", F.array_max(F.array(*[f"rates.{rule}" for rule in rules]))).withColumn("host_kept", F.col("host_rate") <= most)


def judged(counts: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``host_rate`` and ``rates`` to the counts of `rule_counts`.

    A document is kept if it breaks neither rule for single documents and its host is kept.
    """
    rules = broken_rules()
    hosts = host_verdicts(counts, rules)
    marked = counts.withColumn("base_failed", rules["short"] | rules["repetitive"])
    return marked.join(hosts.drop("n"), F.col("source").eqNullSafe(F.col("host"))).withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it and its host pass.

    A document fails by itself with under 50 words, or with over half of its
    words in repeated three-word windows. It also goes if most documents of its
    host are short, repetitive, full of symbols or full of repeated lines.
    """
    counts = written(rule_counts(read_table(spark, tables_dir, "documents")), "rules")
    return judged(counts).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate",
    )
