"""Plan shape: filters reach the scan, only needed columns are read, no Python
runs per row, and the multi-section reports scan the fact table once."""

import re

import pytest

from orderlens import jobs
from orderlens.operators import summary


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


PLAIN_JOBS = [
    "metric_by_state", "state_yoy", "region_yoy", "ranked_yoy", "insights_report", "breakdown_cube",
    "kpi_yoy", "monthly_series", "sparkline_yoy", "records_report", "serve_report_requests",
    "clean_raw_order_rows", "dedupe_raw_rows", "raw_load_quality", "state_map_yoy",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plan(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_year_filter_is_pushed_into_the_scan(spark, tables):
    df = jobs.metric_by_state(spark, tables, year=2020)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2020-01-01), LessThan(order_date,2021-01-01)" in plan


def test_only_needed_columns_are_read(spark, tables):
    plan = plan_of(jobs.metric_by_state(spark, tables, year=2020))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<order_date:date,state:string,revenue:decimal(18,4)>"


@pytest.mark.parametrize(
    "name",
    [
        "insights_report", "breakdown_cube", "kpi_yoy", "state_yoy", "monthly_yoy", "monthly_series",
        "sparkline_yoy", "sparkline_yoy_by_position", "share_of_max", "best_worst_state", "ranked_yoy",
        "ranking_labels", "kpi_labels", "export_summary", "category_yoy", "region_yoy", "customer_retention",
        "shipping_time_by_mode",
    ],
)
def test_fact_table_scanned_once(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables, year=2020))
    assert plan.count("FileScan parquet") == 1


def test_overview_sections_read_one_checkpointed_aggregate(spark, tables):
    # The fact table is aggregated once, before the sections are built; the
    # sections then read only the checkpointed aggregate and the lookup.
    plan = plan_of(jobs.overview_report(spark, tables, year=2020))
    assert "order_rows.parquet" not in plan
    assert plan.count("state_lookup.parquet") == 1


@pytest.mark.parametrize("name", ["breakdown_cube", "insights_report"])
def test_lines_are_dealt_out_by_customer_before_they_are_grouped(spark, tables, name):
    # What a task holds while it groups is then bounded, however large the stored files are.
    # The number of lines sets the number of tasks: partitions of even bytes hold too many groups.
    plan = plan_of(getattr(jobs, name)(spark, tables, year=2020))
    assert "Generate" in plan.split("REPARTITION_BY_NUM")[0]
    assert plan.index("Generate") < plan.index("REPARTITION_BY_NUM") < plan.index("FileScan parquet")


def test_groups_of_a_customer_are_counted_where_its_lines_are(spark, tables, monkeypatch):
    # A second shuffle would gather these groups in the session's number of partitions,
    # each growing with the table.
    monkeypatch.setattr(summary, "LINES_OF_A_TASK", 100)
    plan = plan_of(jobs.breakdown_cube(spark, tables, year=2020))
    by_customer = re.findall(r"Exchange hashpartitioning\(([^\n]*)\), (\w+)", plan)
    assert [origin for keys, origin in by_customer if re.search(r"(^|, )customer_id#", keys)] == ["REPARTITION_BY_NUM"]
    tasks = int(re.search(r", (\d+)\), REPARTITION_BY_NUM", plan).group(1))
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cleaning_a_line_is_short_enough_to_be_compiled(spark, tables, capsys):
    # Java interprets methods of over 8,000 bytes for good, many times slower.
    jobs.clean_raw_order_rows(spark, tables).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
