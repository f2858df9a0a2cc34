"""Records of CSV files that span lines, also across splits of a file, on made-up files."""

import csv
import io
import os

from orderlens.sources.csv_files import csv_records, load_order_csv


def written(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_records_equal_a_sequential_reader(spark, scratch):
    note = lambda i: "\n".join(["note, with", f'"{i}"', "", "lines"][: i % 5]) if i % 3 else "plain"
    files = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(["x", "y"])
        writer.writerows([i, note(i) + "é" * (i % 7)] for i in range(400))
        files[name] = "\n  \n" + out.getvalue()
    files["open.csv"] = 'x,y\n1,"never closed\n2,b\n'
    files["empty.csv"] = ""
    for name, text in files.items():
        written(scratch, name, text)
    expected = set()
    for name, text in files.items():
        reader, start = csv.reader(io.StringIO(text, newline="")), 1
        for row in reader:
            if row and "".join(row).strip():
                expected.add((name, start, tuple(row)))
            start = reader.line_num + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = csv_records(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    parsed = {(r.source_file, r.line_no, tuple(next(csv.reader(io.StringIO(r.value, newline=""))))) for r in rows}
    assert len(rows) == len(expected)
    assert {p for p in parsed if p[0] != "open.csv"} == {e for e in expected if e[0] != "open.csv"}
    assert {p[:2] for p in parsed} == {e[:2] for e in expected}


def test_load_keeps_records_with_unreadable_or_absent_values(spark, scratch):
    written(scratch, "1.csv", '﻿Profit,Order ID,Note,Order Date,City\r\n($5.00),A1,x,3/4/2020,"Two\r\nlines, ""q"""\r\ntbd,A2\r\n1,A3,,31/12/2020,B,more\r\n')
    rows = load_order_csv(spark, scratch, f"{scratch}/typed", strict=False).orderBy("line_no").collect()
    got = [(r.line_no, r.order_id, r.city, r.profit and float(r.profit), r.year, r.state) for r in rows]
    assert got == [(2, "A1", 'Two\r\nlines, "q"', -5.0, 2020, None), (4, "A2", None, None, None, None), (5, "A3", "B", 1.0, None, None)]
