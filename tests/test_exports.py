"""CSV exports made up for the test: read in many tasks, imported and profiled."""

from __future__ import annotations

import csv
import random

import pytest

from parcelrisk.operators.profile import column_profile
from parcelrisk.sources.exports import read_text_columns
from parcelrisk.sources.tables import import_csv_table


@pytest.fixture
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fields_longer_than_a_block_arrive_unchanged(spark, tmp_path, small_blocks, line_end):
    rng = random.Random(1)
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "NA"]
    rows = [[str(i), *("".join(rng.choices(parts, k=rng.choice([0, 2, 8, 300 * (i % 50 == 0)]))) for _ in range(2))] for i in range(300)]
    with open(tmp_path / "t.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([["id", "b c", "d.e"], *rows])
    found = read_text_columns(spark, str(tmp_path / "t.csv"))
    assert found.columns == ["id", "b c", "d.e"]
    assert found.rdd.getNumPartitions() > 1
    assert sorted(([v or "" for v in r] for r in found.collect()), key=lambda r: int(r[0])) == rows


def test_folder_of_files_each_with_its_header(spark, tmp_path):
    for i, text in enumerate(["a,b\n1,x\n", "a,b\n", 'a,b\n2,"y\nz"\n\n3,']):
        (tmp_path / f"{i}.csv").write_text(text)
    assert sorted(map(tuple, read_text_columns(spark, str(tmp_path)).collect())) == [("1", "x"), ("2", "y\nz"), ("3", None)]


def test_unusable_files_are_named(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"x\n2,y\n')
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="open.csv has a quote that is never closed"):
        read_text_columns(spark, str(tmp_path / "open.csv"))
    with pytest.raises(ValueError, match="no header"):
        read_text_columns(spark, str(tmp_path / "empty.csv"))


def test_import_keeps_all_columns_and_profile_counts_them(spark, tmp_path):
    (tmp_path / "p.csv").write_text("product_weight_g,note,product_category_name,product_id\n7,N/A,toys,p1\nmuch,A,toys,p2\n7,a,,p2\n")
    table = import_csv_table(spark, str(tmp_path / "p.csv"), "products")
    assert dict(table.dtypes) == {"product_weight_g": "int", "note": "string", "product_category_name": "string", "product_id": "string"}
    expected = [("products", "note", 3, 1, 2), ("products", "product_category_name", 3, 1, 1), ("products", "product_id", 3, 0, 2), ("products", "product_weight_g", 3, 1, 1)]
    assert sorted(map(tuple, column_profile(table, "products").collect())) == expected
    assert {tuple(r)[2:] for r in column_profile(table.limit(0), "products").collect()} == {(0, 0, 0)}


def test_lines_are_parsed_where_they_were_read(spark, tmp_path, small_blocks):
    (tmp_path / "t.csv").write_text("id,name\n" + "".join(f"{i},name {i}\n" for i in range(1000, 1300)))
    found = read_text_columns(spark, str(tmp_path / "t.csv"))
    assert [r["id"] for r in found.collect()] == [str(i) for i in range(1000, 1300)]
