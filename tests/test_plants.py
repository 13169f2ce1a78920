"""Reports by plant: the overview against DuckDB, and the files of each plant."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from oracle import compare, data_dir
from tankflow.plans import plants


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_overview_equals_its_statement(spark, tables):
    root = os.path.join(data_dir(), tables)
    # As text, a missing code is the same key on both sides.
    got = plants.plant_daily_overview(spark, root).withColumn("plant_code", F.expr("coalesce(string(plant_code), 'none')"))
    sql = f"SELECT * REPLACE (coalesce(CAST(plant_code AS VARCHAR), 'none') AS plant_code) FROM ({plants.PLANT_DAILY_OVERVIEW_SQL})"
    count, problems = compare(got, root, sql, ["site", "plant_code", "day"])
    assert count > 0 and not problems, problems
