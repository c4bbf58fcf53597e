"""Raw CSV reading, snapshot runs and the CSV round trip."""

import tempfile
from decimal import Decimal

import pytest

from tests.fixtures import edge_lines
from tillroll.operators import cleaning
from tillroll.sources import snapshots
from tillroll.sources.raw_csv import read_raw_csv

# A made-up raw export: Latin-1 text, a quoted comma, a doubled quote,
# padding, a float-style customer id, both date layouts and an empty field.
RAW_CSV = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "536365,85123A,CAFÉ HOLDER,6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n"
    '536365,71053,"LANTERN, WHITE",6,2010-12-01 08:26:00,3.39,17850.0,United Kingdom\n'
    '536366,22633,"HAND ""WARMER""",6,12/1/2010 8:28,1.85,,France\n'
    "536367,84879,\t padded ,32,2010-12-01 08:34:00,1.69,13047.0,EIRE\n"
)


def test_read_raw_csv(spark):
    folder = tempfile.mkdtemp(prefix="rawcsv-")
    with open(f"{folder}/export.csv", "wb") as fh:
        fh.write(RAW_CSV.encode("latin-1"))
    rows = read_raw_csv(spark, folder).orderBy("source_order").collect()
    assert [r["source_order"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["description"] == "CAFÉ HOLDER" and rows[0]["customer_id"] == 17850
    assert rows[1]["description"] == "LANTERN, WHITE" and rows[1]["unit_price"] == Decimal("3.390")
    assert rows[2]["description"] == 'HAND "WARMER"' and rows[2]["customer_id"] is None
    assert rows[3]["description"] == "\t padded "
    assert rows[0]["invoice_date"] == rows[1]["invoice_date"]


def test_read_raw_csv_fails_when_missing(spark):
    with pytest.raises(Exception):
        read_raw_csv(spark, tempfile.mkdtemp() + "/absent.csv").collect()


def test_latest_complete_snapshot_wins(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    lines = cleaning.clean_lines(edge_lines(spark))
    older = snapshots.new_run_id()
    snapshots.write_snapshot(lines.limit(2), root, older)
    snapshots.mark_complete(spark, root, older)
    newer = snapshots.new_run_id()
    snapshots.write_snapshot(lines, root, newer)
    snapshots.mark_complete(spark, root, newer)
    unfinished = snapshots.new_run_id()
    snapshots.write_snapshot(lines.limit(1), root, unfinished)
    assert snapshots.read_latest_snapshot(spark, root).count() == 9


def test_no_complete_snapshot_fails(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    run = snapshots.new_run_id()
    snapshots.write_snapshot(cleaning.clean_lines(edge_lines(spark)), root, run)
    with pytest.raises(FileNotFoundError):
        snapshots.read_latest_snapshot(spark, root)


def test_read_raw_csv_with_a_line_break_inside_a_field(spark, tmp_path):
    (tmp_path / "export.csv").write_text(RAW_CSV.replace("HAND ", "HAND\n"), encoding="latin-1")
    rows = read_raw_csv(spark, str(tmp_path), line_breaks=True).orderBy("source_order").collect()
    assert [r["description"] for r in rows][1:3] == ["LANTERN, WHITE", 'HAND\n"WARMER"']


def test_changed_rows_change_the_fingerprint_at_equal_size_and_time(spark, tmp_path):
    import os

    from tillroll.plans.star_build import input_fingerprint

    marks = []
    for value in (1, 2):
        folder = str(tmp_path / "t")
        spark.createDataFrame([(value,)], "a int").coalesce(1).write.mode("overwrite").parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (0, 0))
        marks.append(input_fingerprint(spark, [folder]))
    assert marks[0] != marks[1]


def test_many_small_csv_files_and_many_keywords(spark, tmp_path):
    from pyspark.sql import functions as F

    from tillroll.operators.dimensions import category_of
    from tillroll.schemas import CSV_HEADER
    from tillroll.sources.raw_csv import read_raw_csv

    for i in range(3000):
        line = f"{i},A,box,1,2024-01-01 10:00:00,1.5,7.0,France"
        (tmp_path / f"{i:05d}.csv").write_text(",".join(CSV_HEADER) + f"\n{line}\n")
    found = read_raw_csv(spark, str(tmp_path)).select("source_order", "invoice_no").collect()
    assert sorted((r[0], int(r[1])) for r in found) == [(i + 1, i) for i in range(3000)]
    keywords = spark.createDataFrame([(f"K{i:04d}", f"c{i}", i) for i in range(3000)], "keyword string, category string, priority int")
    texts = spark.createDataFrame([("A K2999 K0100",), ("none",), (None,)], "d string")
    assert [r[0] for r in texts.select(category_of(F.col("d"), keywords)).collect()] == ["c100", "General Giftware", "Uncategorized"]


def test_lines_of_one_csv_file_stay_in_many_tasks(spark, tmp_path, capsys):
    (tmp_path / "raw.csv").write_text("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,A,box,1,2024-01-01 10:00:00,1.5,7.0,France\n")
    read_raw_csv(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(_path" not in plan
