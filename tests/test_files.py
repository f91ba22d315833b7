"""Text and Parquet extract/load: exact round trips and kept malformed records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.session import new_run_dir, table
from ledgerloom.sources.files import CORRUPT_COLUMN, extract, load
from ledgerloom.sources.tables import declared


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
@pytest.mark.parametrize("name", ["shop_orders", "crm_accounts", "web_signups"])
def test_round_trip_is_exact(spark, tiny, fmt, name):
    src = table(spark, tiny, name)
    path = f"{new_run_dir(spark, 'test-files')}/{name}"
    load(src, path, fmt)
    back = extract(spark, path, fmt, declared(name))
    if fmt != "parquet":
        rows = back.collect()
        assert [r for r in rows if r[CORRUPT_COLUMN] is not None] == []
        back = spark.createDataFrame(rows, back.schema).drop(CORRUPT_COLUMN)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_append_adds_and_overwrite_replaces(spark, tiny):
    src = table(spark, tiny, "stores")
    path = f"{new_run_dir(spark, 'test-files')}/stores"
    load(src, path)
    load(src, path, mode="append")
    assert extract(spark, path, "parquet").count() == 2 * src.count()
    load(src, path)
    assert extract(spark, path, "parquet").count() == src.count()


def test_malformed_text_records_are_kept(spark):
    base = new_run_dir(spark, "test-files")
    local = base[len("file:"):] if base.startswith("file:") else base
    os.makedirs(local)
    # Made-up delimited and JSON-lines files with one malformed record each.
    with open(os.path.join(local, "a.csv"), "w") as f:
        f.write('id,name\n1,"Doe, Jane"\n2,"multi\nline"\nthree,x\n')
    with open(os.path.join(local, "a.json"), "w") as f:
        f.write('{"id": 1, "name": "a"}\n{"id": 2, "name": \n')
    s = StructType([StructField("id", LongType()), StructField("name", StringType())])
    csv_rows = {(r.id, r.name, r[CORRUPT_COLUMN] is not None)
                for r in extract(spark, f"{base}/a.csv", "csv", s).collect()}
    assert csv_rows == {(1, "Doe, Jane", False), (2, "multi\nline", False), (None, "x", True)}
    json_rows = [(r.id, r[CORRUPT_COLUMN] is not None)
                 for r in extract(spark, f"{base}/a.json", "json", s).collect()]
    assert sorted(json_rows, key=str) == sorted([(1, False), (None, True)], key=str)
