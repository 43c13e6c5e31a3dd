"""The occurrence stream goes on where it stopped and takes many files in one batch."""

import glob

from cellframe.plans.occurrences import valid_points
from cellframe.sources.tables import read_table
from cellframe.streaming.occurrence_stream import run_stream_index


def test_restart_takes_only_new_files(spark, tables_root, tmp_path):
    occ = read_table(spark, f"{tables_root}/sf0.001", "occurrences")
    early, late = occ.where("gbifid % 2 = 0"), occ.where("gbifid % 2 = 1")
    source, out, checkpoint = (f"{tmp_path}/{x}" for x in ("source", "out", "checkpoint"))
    early.repartition(6).write.parquet(source)
    run_stream_index(spark, source, out, checkpoint)
    assert spark.read.parquet(out).count() == valid_points(early).count()
    assert len(glob.glob(f"{checkpoint}/commits/[0-9]*")) == 1
    late.repartition(2).write.mode("append").parquet(source)
    run_stream_index(spark, source, out, checkpoint)
    assert spark.read.parquet(out).count() == valid_points(occ).count()
