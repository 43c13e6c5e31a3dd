"""Administrative divisions: preferred names and a name-completeness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import output_path, read_table


def english_name():
    return F.try_element_at(F.col("names.common"), F.lit("en"))


def division_preferred_names(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Each division's name in `lang`, else its primary name, with the source used."""
    d = read_table(spark, tables_dir, "divisions")
    local = F.try_element_at(F.col("names.common"), F.lit(lang))
    name = F.coalesce(local, F.col("names.primary"))
    src = F.when(local.isNotNull(), F.lit(lang)).when(F.col("names.primary").isNotNull(), F.lit("primary"))
    return d.select("id", "country", name.alias("name"), src.alias("name_source"))


def division_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts of three name fields in one pass.

    The divisions lacking an English name are written beside the report.
    """
    d = read_table(spark, tables_dir, "divisions")
    fields = {"names.primary": F.col("names.primary"), "names.common.en": english_name(), "region": F.col("region")}
    agg = d.agg(*[F.count_if(c.isNull()).alias(f"n{i}") for i, c in enumerate(fields.values())],
                *[F.count(c).alias(f"v{i}") for i, c in enumerate(fields.values())])
    rows = [F.struct(F.lit(k).alias("field"), F.col(f"n{i}").alias("nulls"), F.col(f"v{i}").alias("non_nulls"))
            for i, k in enumerate(fields)]
    d.where(english_name().isNull()).write.mode("overwrite").parquet(
        output_path(spark, "division_name_audit", tables_dir, "without_english_name"))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
