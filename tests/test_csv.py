"""CSV exports of other tools, split over tasks, and files written for them."""

import csv
import io
import random

import pytest

from civicledger.sources import csv_text
from pyspark.sql import types as T


@pytest.fixture()
def small_blocks(spark):
    """Blocks so small that one file is read in many."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_with_line_breaks_is_read_by_several_tasks(spark, scratch, small_blocks, ending):
    draws = random.Random(1)
    # Made-up cells with everything that a reader can trip over.
    rows = [(str(i), "".join(draws.choices(["a", " ", ",", '"', "\n", "\\", "é", '""', "\n\n"], k=draws.randint(0, 30))),
             "long\n" * draws.choice([0, 0, 0, 400])) for i in range(500)]
    text = io.StringIO()
    csv.writer(text, lineterminator=ending).writerows([("Row ID", "First  Text", "Second"), *rows])
    with open(f"{scratch}/export.csv", "w", newline="", encoding="utf-8") as file:
        file.write(text.getvalue())
    records = csv_text.csv_records(spark, scratch)
    lines = spark.read.text(scratch)
    assert lines.rdd.getNumPartitions() > 20
    schema = T._parse_datatype_string("row_id int, first_text string, second string, absent double")
    got = csv_text.read_export_csv(spark, scratch, schema).collect()
    assert sorted((r.row_id, r.first_text or "", r.second or "") for r in got) == [(int(a), b, c) for a, b, c in rows]
    assert [r.place for r in records.orderBy("place").collect()] == list(range(1, 502))


def test_written_file_is_read_by_any_csv_reader(spark, scratch):
    # Made-up texts; one with each sign that has to be quoted, others that must stay as they are.
    rows = [(1, "plain", " a b "), (2, 'say "x"', "a,b"), (3, "two\nlines\r\nmore", "\\N \\s"), (4, None, "ü"), (5, "", "'q'")]
    df = spark.createDataFrame(rows, "id long, `the text` string, other string").repartition(3)
    csv_text.write_csv_file(df, f"{scratch}/out", ["id", "Text", 'A "B"'], order=["id"])
    records = csv_text.csv_records(spark, f"{scratch}/out").orderBy("place")
    assert records.select("file").distinct().count() == 1
    text = [r.record for r in records.collect()]
    assert text[:3] == ['id,Text,"A ""B"""', "1,plain, a b ", '2,"say ""x""","a,b"']
    back = list(csv.reader(io.StringIO("\n".join(text), newline="")))
    assert back[1:] == [[str(i), a or "", b] for i, a, b in rows]
