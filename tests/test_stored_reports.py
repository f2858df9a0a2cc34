"""Reports kept current load by load equal one full load; exports keep exact values."""

import shutil

from pyspark.sql import functions as F

from orderlens.operators.members import repair_member_spellings
from orderlens.plans.stored_reports import refresh_reports, stored_reports
from orderlens.operators.cleaning import clean_raw_order_rows
from orderlens.sources.sinks import export_all_reports
from orderlens.sources.tables import read_order_rows, read_raw_order_rows


def report_rows(spark, target):
    rows = [tuple(r) for r in stored_reports(spark, target).collect()]
    assert len({r[:4] for r in rows}) == len(rows)
    return set(rows)


def test_loads_in_any_cut_equal_a_full_load(spark, data_root, scratch):
    raw = read_raw_order_rows(spark, f"{data_root}/odd")
    refresh_reports(raw, f"{scratch}/once")
    full = report_rows(spark, f"{scratch}/once")

    lines = clean_raw_order_rows(raw).drop("loaded_at").distinct().where("year is not null")
    by_state = lines.where("state is not null").groupBy("year", "month", "state").agg(
        F.sum("revenue"), F.sum("quantity"), F.sum("profit"), F.count_distinct("customer_id")
    )
    expected = {(r[0], r[1], "state", r[2], r[3] or 0, r[4] or 0, r[5] or 0, r[6]) for r in by_state.collect()}
    assert {r for r in full if r[2] == "state" and r[1] > 0} == expected
    yearly = lines.groupBy("year").agg(F.count_distinct("customer_id")).collect()
    assert {(r[0], r[7]) for r in full if r[1:3] == (0, "all")} == {tuple(r) for r in yearly}

    target = f"{scratch}/cut"
    assert report_rows(spark, target) == set()
    part = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3))
    refresh_reports(raw.where(part == 0), target)
    # A load that stopped before its last step leaves files that do not count.
    refresh_reports(raw.where(part == 1), target)
    before = report_rows(spark, target)
    refresh_reports(raw.where(part == 2), target)
    shutil.rmtree(f"{target}/loads/load=3")
    assert report_rows(spark, target) == before
    refresh_reports(raw.where(part > 0), target)
    assert report_rows(spark, target) == full
    assert refresh_reports(raw, target) == []


def test_load_renews_only_its_months_and_years(spark, data_root, scratch):
    raw = read_raw_order_rows(spark, f"{data_root}/odd")
    cleaned = clean_raw_order_rows(raw).select("source_file", "line_no", "year", "month")
    one = cleaned.where("year = 2019 and month = 3").select("source_file", "line_no").distinct().limit(1)
    refresh_reports(raw.join(one, ["source_file", "line_no"], "left_anti"), scratch)
    assert refresh_reports(raw, scratch) == [(2019, 3)]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/reports/load=2").select("year", "month").collect()} == {(2019, 0), (2019, 3)}


def test_exports_keep_odd_members_and_all_decimals(spark, data_root, scratch):
    sales = read_order_rows(spark, f"{data_root}/odd").limit(200)
    names = ['a, "b"', "back\\slash", "line\nbreak", " blank ", "", "NA", "null", "É", "\\"]
    number = F.pmod(F.monotonically_increasing_id(), F.lit(len(names)))
    sales = sales.withColumn("state", F.array(*map(F.lit, names))[number.cast("int")]).withColumn("order_date", F.lit("2021-05-01").cast("date"))
    sales = sales.withColumn("revenue", F.lit("0.0001").cast("decimal(18,4)"))
    read = {fmt: {tuple(r) for r in export_all_reports(sales, 2021, f"{scratch}/{fmt}", fmt).collect()} for fmt in ("csv", "parquet")}
    assert read["csv"] == read["parquet"]
    assert {r[1] for r in read["csv"] if r[0] == "state"} == set(names)
    assert {str(r[3]) for r in read["csv"] if r[:3] == ("total", "all", "revenue")} == {"0.0200"}


def test_repaired_table_differs_in_spellings_only(spark, data_root, scratch):
    sales = read_order_rows(spark, f"{data_root}/odd")
    spellings = {(r[0], r[1]): r[2] for r in repair_member_spellings(sales, f"{scratch}/once").collect()}
    repaired = spark.read.parquet(f"{scratch}/once")
    columns = sales.columns
    mend = lambda r: tuple(spellings.get((c, v), v) if v is not None else None for c, v in zip(columns, r))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(mend, sales.collect()), key=key) == sorted(map(tuple, repaired.collect()), key=key)
    again = repair_member_spellings(repaired, f"{scratch}/twice").collect()
    assert all(r.stored_value == r.repaired_value for r in again)
