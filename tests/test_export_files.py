"""Reading folders of export files; all files are made up for the test."""

import pytest

from ledgerlens.sources.export_files import read_export_folder
from ledgerlens.sources.parsers import load_category_summary

BOM = "﻿".encode()
FILES = {
    "feb/category_summary_1.csv": BOM + b"Title\r\nDescription\r\nNorth\r\n" + b"".join(b"FOOD,%d,0,0,1,0,2,0,0\r\n" % i for i in range(40)),
    "feb/a b+c%41#\xe9?.csv": BOM * 2 + " x \r\n\r\ny\rz\n\n last é".encode(),
    "feb/day=1/_draft.csv": b"one\n\n" + b"two, three\n" * 30,
    ".hidden": b"a\rb",
    "only_ends": b"\n\r\n\r",
    "empty.csv": b"",
}


@pytest.fixture(params=[32, 128 << 20])
def block_bytes(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_every_line_has_its_number_however_files_are_divided(spark, tmp_path, block_bytes):
    top = tmp_path / "new up+loads"
    expected = {}
    for name, data in FILES.items():
        (top / name).parent.mkdir(parents=True, exist_ok=True)
        (top / name).write_bytes(data)
        lines = data.removeprefix(BOM).decode().replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n") if data else []
        expected |= {(name, i + 1): line for i, line in enumerate(lines)}
    got = read_export_folder(spark, str(top)).collect()
    assert {(r.file, r.line_no): r.line for r in got} == expected and len(got) == len(expected)
    changed = {r.file: r.file_time.timestamp() for r in got}
    assert all(abs(changed[n] - (top / n).stat().st_mtime) < 1 for n in changed)


def test_files_on_disk_are_parsed(spark, tmp_path, block_bytes):
    (tmp_path / "category_summary_1.csv").write_bytes(FILES["feb/category_summary_1.csv"])
    aliases = spark.createDataFrame([("North", "North Shop", None)], "raw_name string, branch string, region string")
    rows = load_category_summary(read_export_folder(spark, str(tmp_path)), aliases).collect()
    assert sorted(int(r.qty) for r in rows) == list(range(40)) and {(r.branch, r.revenue) for r in rows} == {("North Shop", 3)}
