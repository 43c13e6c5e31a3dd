"""Rows of one cell are found through a range of ids that reaches the scan."""

from pyspark.sql import functions as F

from cellframe.plans.ranges import cell_lookup, cell_parents
from cellframe.sources.tables import read_table


def test_lookup_equals_ancestors(spark, tables_root, capsys):
    folder = f"{tables_root}/sf0.01"
    rows = cell_parents(spark, folder)
    some = rows.select("h0", "h3", "h6", "h8").first()
    for column, cell in some.asDict().items():
        assert cell_lookup(spark, folder, cell).count() == read_table(spark, folder, "range_cells").join(rows.where(F.col(column) == cell).select("h8").distinct(), "h8").count()
    cell_lookup(spark, folder, some.h3).explain()
    assert "GreaterThanOrEqual(h8" in capsys.readouterr().out
    assert cell_lookup(spark, folder, "nonsense").count() == 0
