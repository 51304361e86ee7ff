"""Sources and sinks over files the tests write themselves."""

import os

from pyspark.sql import functions as F

from sluice.operators.fraud import insert_if_absent
from sluice.sources.catalog import read_catalog_table, register_parquet_tables
from sluice.sources.json import read_json_dynamic, read_json_typed
from sluice.sources.tables import table_path
from sluice.sources.text import read_delimited, read_lines, write_text
from tests.conftest import data_root

# Made-up grade lines, one of them cut short.
GRADE_LINES = [
    '{"name":" ann", "grade": 90, "subject":" math", "year":" 2020"}',
    '{"name":"bo", "grade": 55, "subject":"art", "remarks": ["late"]}',
    '{"name":"cy", "gra',
]


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_json_typed_and_dynamic(spark, scratch_dir):
    path = f"{scratch_dir}/grades/part.json"
    write_lines(path, GRADE_LINES)
    typed = read_json_typed(spark, path, "name string, grade long, subject string, year string")
    rows = {r.name: (r.grade, r.subject, r.year) for r in typed.where("name is not null").collect()}
    assert rows == {" ann": (90, " math", " 2020"), "bo": (55, "art", None)}
    write_lines(f"{scratch_dir}/more/part.json", ['{"a": 1} junk', '{"a": 1} {"b": 2}', ' {"a": 1} ', "[1, 2]", ""])
    more = read_json_dynamic(spark, f"{scratch_dir}/more").selectExpr("to_json(doc) AS doc").collect()
    assert sorted(str(d.doc) for d in more) == ["None", "None", "None", "[1,2]", '{"a":1}']
    docs = read_json_dynamic(spark, path).collect()
    assert len(docs) == 3 and sum(d.doc is None for d in docs) == 1


def test_delimited_rejects_and_keeps_text(spark, scratch_dir):
    path = f"{scratch_dir}/dims/part.txt"
    write_lines(path, ["1\tred lamp \tself", "2\tx\t", "x\tbad id\tself", "3\tonly two", "4\ta\tb\tc"])
    rows, rejected = read_delimited(spark, path, "\t",
                                    [("id", "bigint"), ("name", "string"), ("attr", "string")])
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "red lamp ", "self"), (2, "x", None)]
    assert rejected.count() == 3


def test_text_round_trip_fails_on_existing_folder(spark, scratch_dir):
    import pytest

    lines = spark.createDataFrame([("(a,1)",), ("(b,2)",)], "value string")
    write_text(lines, f"{scratch_dir}/out")
    assert sorted(r.value for r in read_lines(spark, f"{scratch_dir}/out").collect()) == ["(a,1)", "(b,2)"]
    with pytest.raises(Exception):
        write_text(lines, f"{scratch_dir}/out")


def test_catalog_table_scan(spark):
    folder = os.path.join(data_root(), "odd")
    register_parquet_tables(spark, "scan_db", {"city_info": table_path(folder, "city_info")})
    got = read_catalog_table(spark, "scan_db", "city_info")
    assert got.count() == spark.read.parquet(table_path(folder, "city_info")).count()


def test_insert_if_absent(spark):
    existing = spark.createDataFrame([(" 7",), ("8",)], "user_id string")
    candidates = spark.createDataFrame([("7",), ("7",), ("8",), ("9",)], "user_id string")
    fresh, after = insert_if_absent(existing, candidates)
    assert sorted(r.user_id for r in fresh.collect()) == ["7", "9"]
    assert sorted((r.user_id, r.is_new) for r in after.collect()) == [(" 7", False), ("7", True), ("8", False), ("9", True)]
    assert after.where(F.col("is_new")).count() == 2


def test_command_line_help():
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "sluice", "--help"], capture_output=True, text=True, cwd=root,
                          timeout=120)
    assert done.returncode == 0 and "top-products" in done.stdout and "blacklist-stream" in done.stdout
