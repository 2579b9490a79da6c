"""Reading, merging and repairing card transactions."""

from __future__ import annotations

import json

import pytest

from quayside.layouts import CARD_LAYOUT, Layout
from quayside.plans import card_jobs
from quayside.plans.outbound_jobs import layout_of
from quayside.session import work_dir

LAYOUT = Layout.of("small", [("SWITCH_DATE", "int", True), ("HPAN", "string", True), ("UTRNNO", "long", True)])


def test_files_of_any_shape_are_read_under_the_layout(spark):
    folder = work_dir(spark, "shapes")
    spark.sql("SELECT 'a' AS hpan, 1 AS switch_date, 'x' AS extra").write.parquet(f"{folder}/run=1")
    spark.sql("SELECT CAST(7 AS BIGINT) AS utrnno, ' ' AS hpan").write.parquet(f"{folder}/run=2")
    found = card_jobs.scan_transactions(spark, f"{folder}/run=*", LAYOUT)
    assert found.columns == LAYOUT.names
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", None), (None, " ", 7)]
    spark.sql("SELECT CAST(3000000000 AS BIGINT) AS switch_date").write.parquet(f"{folder}/late")
    with pytest.raises(Exception, match="does not fit field SWITCH_DATE"):
        card_jobs.scan_transactions(spark, f"{folder}/late", LAYOUT).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        card_jobs.scan_transactions(spark, f"{folder}/none*", LAYOUT)


def test_merged_runs_keep_each_different_row_once(spark, odd):
    layout = layout_of(spark, odd, CARD_LAYOUT)
    landed = card_jobs.scan_transactions(spark, f"{odd}/card_transactions.parquet", layout)
    folder = work_dir(spark, "merged")
    merged = card_jobs.compact_runs(landed.union(landed), layout, folder)
    assert merged.dtypes == landed.dtypes
    assert sorted(map(str, merged.collect())) == sorted(set(map(str, landed.collect())))
    again = card_jobs.compact_runs(merged, layout, work_dir(spark, "merged-again"))
    assert again.exceptAll(merged).isEmpty() and again.count() == merged.count()
