"""Hand-kept CSV lists: columns by name, order and text kept."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tankflow.sources.tables import scan_tank_config, tank_lists


def test_lists_are_read_by_column_name(spark, tmp_path):
    # Made-up lists: shuffled and extra columns, a quoted line break, a row without tank.
    catalog, config = tmp_path / "catalog.csv", tmp_path / "config.csv"
    catalog.write_text(
        'LIT,note,Tank number,tIT,GCAS,Kilo,Density,Unload Pump\n'
        'A#LIT ,x,007,"A""\n#TIT",,A#KG,A#DEN,A#PMP\n'
    )
    config.write_text('Extra Pumps,Tank\n"P1, P2",B2\nP3,\n,007\n')
    got = {r.tank: tuple(r)[1:] for r in tank_lists(spark, str(catalog), str(config)).collect()}
    assert got == {
        "007": (True, 'A"\n#TIT', "A#LIT ", "A#PMP", "A#DEN", "A#KG", None, None, 3),
        "B2": (False, None, None, None, None, None, None, "P1, P2", 1),
    }


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "config.csv").write_text("Tank,Pumps\nA,P1\n")
    with pytest.raises(AnalysisException):
        scan_tank_config(spark, str(tmp_path / "config.csv"))
