"""CSV files written and read back, with records that run over the borders of byte ranges."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.sources.csv_files import read_csv, write_csv


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="csv-"), "files")


def made_up_values(count):
    """Made-up cells with everything that CSV has to quote."""
    rng = random.Random(5)
    parts = ["a", "é", ",", '"', "\n", "\r\n", "\\", " ", "\t", "#", "'", "NA", "0012", "\ufeff", '""', "\n\n"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(count)]


@pytest.fixture
def small_splits(spark):
    """Byte ranges of 700 bytes, so that many records cross a border."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_read_by_many_tasks(spark, small_splits):
    cells = made_up_values(3000)
    rows = [tuple(cells[i : i + 3]) for i in range(0, 3000, 3)]
    rows[500] = ("long", "line\n" * 2000, "end")  # made-up value over a dozen byte ranges
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "one.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        out = csv.writer(f, lineterminator="\r\n")
        out.writerow(["x", "y, z", 'quoted "name"'])
        out.writerows(rows)
    got = read_csv(spark, path)
    assert got.columns == ["x", "y, z", 'quoted "name"']
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_written_files_come_back_exactly(spark, small_splits):
    cells = made_up_values(600) + ["", None, " ", "\r"]
    table = spark.createDataFrame([(i, c, i / 7) for i, c in enumerate(cells)], "id long, text string, part double")
    path = write_csv(table.repartition(3), folder())
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), "rb") as f:
                assert f.read().startswith(b"\xef\xbb\xbfid,text,part\n")
    got = {int(r.id): (r.text or "", float(r.part)) for r in read_csv(spark, path).collect()}
    assert got == {i: (c or "", i / 7) for i, c in enumerate(cells)}
    assert read_csv(spark, write_csv(table.limit(0), folder())).count() == 0


def test_unusable_files_are_refused(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    for name, text in {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n1,2\n", "empty.csv": ""}.items():
        with open(os.path.join(base, name), "w", encoding="utf-8") as f:
            f.write(text)
    with pytest.raises(ValueError, match="differ"):
        read_csv(spark, base)
    with pytest.raises(ValueError, match="no header"):
        read_csv(spark, os.path.join(base, "empty.csv"))
    assert read_csv(spark, os.path.join(base, "a.csv")).select(F.col("y")).first()[0] == "2"
