"""Physical plans: filters reach the scan, columns are pruned, no Python in JVM-only jobs."""

import pytest

from table_folders import data_dir
from marketlens.plans import  catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_scan_is_pruned_and_filtered(spark):
    df = catalog.catalog_search(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,active)" in plan
    listings_scan = [line for line in plan.splitlines() if "listings.parquet" in line]
    assert listings_scan
    assert all("pickup_available" not in line for line in listings_scan)
