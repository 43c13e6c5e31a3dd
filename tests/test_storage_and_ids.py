"""Row ids over many partitions, the occurrence index as stored, exports and resolutions."""

import pytest
from pyspark.sql import functions as F

from cellframe.operators.rowids import dense_row_ids
from cellframe.plans import occurrences, sites
from cellframe.sources import hexstore
from cellframe.sources.tables import output_path, read_table


def test_row_ids_stay_dense_with_extra_columns(spark):
    rows = spark.range(400_000).select(((F.col("id") * 7919) % 400_000).alias("k"), F.rand(3).alias("extra"), "id").repartition(23)
    ids = dense_row_ids(rows, ["k"])
    assert ids.count() == 400_000
    assert ids.where("row_id <> k").count() == 0


def test_each_row_is_indexed_once_for_a_write(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count(i):
        seen.add(1)
        return i

    hexstore.write_partitioned(spark.range(5000).withColumn("h0", count("id") % 3), str(tmp_path / "t"), ["h0"])
    assert seen.value == 5000


def test_damaged_index_fails_the_check(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    occurrences.occurrence_hex_index(spark, folder)
    assert occurrences.occurrence_integrity_check(spark, folder).first().status == "ok"
    path = output_path(spark, "occurrence_hex_index", folder)
    occ = read_table(spark, folder, "occurrences")
    hexstore.write_partitioned(occurrences.index_points(occ.limit(50)), path, ["h0"])
    with pytest.raises(ValueError, match="loss"):
        occurrences.occurrence_integrity_check(spark, folder).count()
    occurrences.occurrence_hex_index(spark, folder)


def test_sites_csv_reads_back_exactly(spark, tmp_path):
    # made-up names with everything that a CSV file can garble
    names = [" padded ", "two\nlines", 'a "quoted", name', "", "back\\slash", "é%_"]
    rows = spark.createDataFrame([(i, n, "X", None if i else 1.5, 1990) for i, n in enumerate(names)], "ramsarid int, site_name string, country string, area_ha double, designated int")
    rows.write.parquet(f"{tmp_path}/sites.parquet")
    assert sorted(sites.sites_csv_export(spark, str(tmp_path)).collect()) == sorted(rows.collect())
