"""Relational queries against their reference SQL on DuckDB, on regular and odd tables."""

import math
import os

import duckdb
import pytest

from cellframe.plans import areas, occurrences, ranges, sites, tracts

CASES = {
    "occurrence_value_counts": (occurrences.occurrence_value_counts, occurrences.OCCURRENCE_VALUE_COUNTS_SQL),
    "tract_measures": (tracts.tract_measures, tracts.TRACT_MEASURES_SQL),
    "tract_geoid_compose": (tracts.tract_geoid_compose, tracts.TRACT_GEOID_COMPOSE_SQL),
    "urban_tract_shares": (tracts.urban_tract_shares, tracts.URBAN_TRACT_SHARES_SQL),
    "top_pm25_tracts": (tracts.top_pm25_tracts, tracts.TOP_PM25_TRACTS_SQL),
    "tract_indicator_means": (tracts.tract_indicator_means, tracts.TRACT_INDICATOR_MEANS_SQL),
    "layer_value_max": (ranges.layer_value_max, ranges.LAYER_VALUE_MAX_SQL),
    "carbon_totals_by_year": (ranges.carbon_totals_by_year, ranges.CARBON_TOTALS_BY_YEAR_SQL),
    "range_overlap_counts": (ranges.range_overlap_counts, ranges.RANGE_OVERLAP_COUNTS_SQL),
    "range_overlap_distribution": (ranges.range_overlap_distribution, ranges.RANGE_OVERLAP_DISTRIBUTION_SQL),
    "conflicting_category_cells": (ranges.conflicting_category_cells, ranges.CONFLICTING_CATEGORY_CELLS_SQL),
    "range_richness": (ranges.range_richness, ranges.RANGE_RICHNESS_SQL),
    "cell_coarsen": (ranges.cell_coarsen, ranges.CELL_COARSEN_SQL),
    "area_group_totals": (areas.area_group_totals, areas.AREA_GROUP_TOTALS_SQL),
    "state_acre_totals_compare": (areas.state_acre_totals_compare, areas.STATE_ACRE_TOTALS_COMPARE_SQL),
    "area_name_filter": (areas.area_name_filter, areas.AREA_NAME_FILTER_SQL),
    "sites_without_polygons": (sites.sites_without_polygons, sites.SITES_WITHOUT_POLYGONS_SQL),
    "fuzzy_site_match": (sites.fuzzy_site_match, sites.FUZZY_SITE_MATCH_SQL),
    "tract_theme_ranks": (tracts.tract_theme_ranks, tracts.TRACT_THEME_RANKS_SQL),
    "area_chunks": (areas.area_chunks, areas.AREA_CHUNKS_SQL),
    "area_row_ids": (areas.area_row_ids, areas.AREA_ROW_IDS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_root, folder, name):
    job, sql = CASES[name]
    path = os.path.join(tables_root, folder)
    got = _rows(job(spark, path).collect())
    want = _rows(_duck(path, sql))
    assert got == want
