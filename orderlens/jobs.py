"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

A job reads the tables it needs (``order_rows``, ``raw_order_rows``,
``state_lookup``, ``report_requests``), applies one operator with the
reports' defaults and returns the result as a DataFrame. Most jobs run when
it is used; the overview, loaders and writing jobs run at once. Defaults: the latest order year, the revenue metric, states for
rankings, the three standard categories.

Jobs that write (exports, year-partitioned storage, loads and streams) put
their output under the folder named by the session's ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach; see
:mod:`orderlens.sources.workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.calendar import resolve_year
from orderlens.operators import aggregates, cleaning, compare, customers, drilldown, filters, forecast, geo, members, prices, rankings, records, series
from orderlens.plans import insights, overview, requests, stored_reports
from orderlens.sources import delivered_files, incremental, sinks
from orderlens.sources.workspace import run_dir
from orderlens.sources.tables import (
    read_delivered_files,
    read_order_rows,
    read_raw_order_rows,
    read_report_requests,
    read_state_lookup,
)


def _sales_and_year(spark: SparkSession, tables_dir: str, year: int | None):
    sales = read_order_rows(spark, tables_dir)
    return sales, resolve_year(sales, year)


# Cleaning of delivered text ---------------------------------------------------------


def clean_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue text beside its value; parentheses and junk give NULL."""
    return cleaning.clean_revenue(read_raw_order_rows(spark, tables_dir))


def clean_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit text beside its signed value; parentheses mean a loss."""
    return cleaning.clean_profit(read_raw_order_rows(spark, tables_dir))


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and ship date text beside the dates read as M/d/yyyy, then yyyy-MM-dd."""
    return cleaning.parse_order_dates(read_raw_order_rows(spark, tables_dir))


def clean_raw_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed, with order year and month."""
    return cleaning.clean_raw_order_rows(read_raw_order_rows(spark, tables_dir))


def raw_load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats, unreadable values, missing customers, load span."""
    return cleaning.raw_load_quality(read_raw_order_rows(spark, tables_dir))


def dedupe_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw line per group of copies, the first loaded."""
    return cleaning.dedupe_raw_rows(read_raw_order_rows(spark, tables_dir))


# Row filters and calendar ----------------------------------------------------------------


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with order year and month."""
    return filters.calendar_columns(read_order_rows(spark, tables_dir))


def filter_year(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Order lines of one year (default: the latest)."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return filters.filter_year(sales, y)


def filter_year_pair(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Order lines of a year and the whole year before, tagged by period."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return filters.filter_year_pair(sales, y)


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of the three standard categories, exact match."""
    return filters.filter_categories(read_order_rows(spark, tables_dir))


def shipping_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment for every line."""
    return filters.shipping_days(read_order_rows(spark, tables_dir))


def order_records(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Every line of a year with the records view's fields."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return filters.order_records(sales, y)


def shipping_time_by_mode(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Shipping time per ship mode of a year: mean, shortest, longest, shipped early."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return filters.shipping_time_by_mode(sales, y)


def record_count(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Number of order lines of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return filters.record_count(sales, y)


def latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest order year."""
    return filters.latest_year(read_order_rows(spark, tables_dir))


def recent_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three latest order years, newest first."""
    return filters.recent_years(read_order_rows(spark, tables_dir))


# Aggregates of one year --------------------------------------------------------------------


def metric_by_state(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per state of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_state(sales, y, metric)


def metric_by_segment(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per segment of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_segment(sales, y, metric)


def metric_by_ship_mode(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per ship mode of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_ship_mode(sales, y, metric)


def metric_by_region(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per region of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_region(sales, y, metric)


def metric_by_month(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per month of a year that has orders."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_month(sales, y, metric)


def metric_by_category(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One metric per standard category of a year, 0 when absent."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.metric_by_category(sales, y, metric)


def kpi_totals(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Headline totals of a year: revenue, quantity, profit, customers, states."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.kpi_totals(sales, y)


def month_of_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months over all years: revenue and distinct orders, customers, categories."""
    return aggregates.month_of_year_profile(read_order_rows(spark, tables_dir))


def national_average(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Each metric's yearly total over the number of states."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.national_average(sales, y)


def approx_customers_by_state(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Distinct customers per state of a year, estimated within a small error."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return aggregates.approx_customers_by_state(sales, y)


def approx_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per year and month, estimated within a small error."""
    return aggregates.approx_customers_by_month(read_order_rows(spark, tables_dir))


# Year-over-year comparisons -----------------------------------------------------------------


def kpi_yoy(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """The four headline metrics of a year against the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.kpi_yoy(sales, y)


def export_summary(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """One record of a year's totals and changes over a positive base."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.export_summary(sales, y, metric)


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline metrics against the year before, for every year."""
    return compare.kpi_history(read_order_rows(spark, tables_dir))


def state_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Each state's metric in a year and the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.state_yoy(sales, y, metric)


def region_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Each region against the year before; a zero change counts as up."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.region_yoy(sales, y, metric)


def category_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The three standard categories against the year before, in fixed order."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.category_yoy(sales, y, metric)


def pct_change_policies(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Each state's change under the four zero-base policies."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.pct_change_policies(sales, y, metric)


def trend_rules(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Each region's trend under the strict and the zero-is-up rule."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.trend_rules(sales, y, metric)


def monthly_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Months of a year beside the same month of the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.monthly_yoy(sales, y, metric)


def sub_category_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Each sub-category against the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.sub_category_yoy(sales, y, metric)


def customer_retention(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Customers of a year: retained, new and lapsed against the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.customer_retention(sales, y)


def breakdown_cube(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Four metrics by every report dimension for a year and the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return compare.breakdown_cube(sales, y)


# Monthly series ------------------------------------------------------------------------------


def monthly_series(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Gap-filled monthly series of four metrics for a year and the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return series.monthly_series(sales, y)


def sparkline_yoy(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """The two monthly series paired by calendar month."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return series.sparkline_yoy(sales, y)


def sparkline_yoy_by_position(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """The two monthly series paired point by point."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return series.sparkline_yoy_by_position(sales, y)


def monthly_average(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Months of a year beside their mean."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return series.monthly_average(sales, y, metric)


def peak_trough_months(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The best and the worst month of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return series.peak_trough_months(sales, y, metric)


# Rankings --------------------------------------------------------------------------------------


def top_states(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The five states with the highest value."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.top_states(sales, y, metric)


def ranked_segments(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """All segments of a year ranked."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.ranked_segments(sales, y, metric)


def ranked_ship_modes(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """All ship modes of a year ranked."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.ranked_ship_modes(sales, y, metric)


def ranked_yoy(spark: SparkSession, tables_dir: str, year=None, metric="revenue", dimension="state") -> DataFrame:
    """A year's ranking beside the year before (states cut to five)."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.ranked_yoy(sales, y, metric, dimension)


def leader_flag(spark: SparkSession, tables_dir: str, year=None, metric="revenue", dimension="state") -> DataFrame:
    """Every member of a ranking with its leader flagged."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.leader_flag(sales, y, metric, dimension)


def leader_threshold(spark: SparkSession, tables_dir: str, year=None, metric="revenue", dimension="state") -> DataFrame:
    """Every member beside a benchmark of 70% of the leader."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.leader_threshold(sales, y, metric, dimension)


def best_worst_state(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The best and the worst state of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.best_worst_state(sales, y, metric)


def share_of_max(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Category and region values against 1.2 times the largest."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return rankings.share_of_max(sales, y, metric)


def insights_report(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Twelve rankings of a year against the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return insights.insights_report(sales, y)


# State map ---------------------------------------------------------------------------------------


def state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state name with its postal code."""
    return geo.state_codes(read_order_rows(spark, tables_dir), read_state_lookup(spark, tables_dir))


def mapped_states_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose state has a postal code."""
    return geo.mapped_states_only(read_order_rows(spark, tables_dir), read_state_lookup(spark, tables_dir))


def state_map_yoy(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The state map's table: codes, both years and the change."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return geo.state_map_yoy(sales, read_state_lookup(spark, tables_dir), y, metric)


def mapped_state_average(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Mean current value over the mapped states."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return geo.mapped_state_average(sales, read_state_lookup(spark, tables_dir), y, metric)


# Records and labels --------------------------------------------------------------------------------


def record_labels(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Display text for every order line of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return records.record_labels(sales, y)


def records_report(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Labelled order lines of a year with the year's line count."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return records.records_report(sales, y)


def kpi_labels(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Headline card text of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return records.kpi_labels(sales, y)


def report_labels(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Month-by-month comparison text of a year."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return records.report_labels(sales, y, metric)


def ranking_labels(spark: SparkSession, tables_dir: str, year=None, metric="revenue", dimension="state") -> DataFrame:
    """Ranking text beside the year before."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return records.ranking_labels(sales, y, metric, dimension)


# Composite reports -----------------------------------------------------------------------------------


def overview_report(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """The overview of a year for one metric, as one long table."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return overview.overview_report(sales, read_state_lookup(spark, tables_dir), y, metric)


def overview_recent_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview for the three latest years and every metric."""
    sales = read_order_rows(spark, tables_dir)
    years = overview.recent_year_list(sales)
    return overview.overview_recent_years(sales, read_state_lookup(spark, tables_dir), years)


def serve_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysts' report requests validated and answered."""
    return requests.serve_report_requests(read_report_requests(spark, tables_dir), read_order_rows(spark, tables_dir))


# Jobs that write -----------------------------------------------------------------------------------


def export_report(spark: SparkSession, tables_dir: str, year=None, fmt: str = "csv") -> DataFrame:
    """Write the KPI comparison of the year as CSV (default) or Parquet; return it read back."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return sinks.export_report(sales, y, run_dir(spark, "export_report"), fmt)


def write_orders_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order lines partitioned by order year; return the folder read back."""
    return sinks.write_orders_by_year(read_order_rows(spark, tables_dir), run_dir(spark, "orders_by_year"))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw lines into a quarantine table and typed rows; return the quarantine table."""
    return sinks.write_quarantine_split(read_raw_order_rows(spark, tables_dir), run_dir(spark, "quarantine"))


def incremental_order_load(spark: SparkSession, tables_dir: str, files_per_run: int = 64) -> DataFrame:
    """Load every delivered file batch by batch into a new target; return the loaded table."""
    raw = read_raw_order_rows(spark, tables_dir)
    return incremental.load_all(spark, raw, run_dir(spark, "incremental_load"), files_per_run)


def export_records(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Write every order line of the year as CSV; return it read back."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return sinks.export_records(sales, y, run_dir(spark, "export_records"))


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sound CSV deliveries whole and refuse the others; return the loaded table."""
    return delivered_files.load_delivered_files(read_delivered_files(spark, tables_dir), run_dir(spark, "delivered_files"))


def export_all_reports(spark: SparkSession, tables_dir: str, year=None, fmt: str = "csv") -> DataFrame:
    """Write every report table of the year to its own folder; return them read back."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return sinks.export_all_reports(sales, y, run_dir(spark, "export_all_reports"), fmt)


def refresh_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reports of all months and years, kept current load by load; return the report table."""
    return stored_reports.refresh_by_month(read_raw_order_rows(spark, tables_dir), run_dir(spark, "stored_reports"))


def repair_member_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order lines with one spelling per member; return every stored value with its repair."""
    return members.repair_member_spellings(read_order_rows(spark, tables_dir), run_dir(spark, "repaired_orders"))


# Customers, states and the months ahead -----------------------------------------------------------


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sub-categories bought in one order, with their lift over chance."""
    return customers.bought_together(read_order_rows(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """All customers of the year by revenue, with the running share of the total."""
    return customers.customer_concentration(*_sales_and_year(spark, tables_dir, year))


def state_drilldown(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """The overview of every mapped state: headline totals, months and categories."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return drilldown.state_drilldown(sales, read_state_lookup(spark, tables_dir), y)


def overview_labels(spark: SparkSession, tables_dir: str, year=None, metric: str = "revenue") -> DataFrame:
    """Text of the overview's category and region bars and of its best and worst state."""
    sales, y = _sales_and_year(spark, tables_dir, year)
    return drilldown.overview_labels(sales, y, metric)


def forecast_rest_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months missing from the latest year, forecast, after a backtest of six months."""
    return forecast.forecast_rest_of_year(read_order_rows(spark, tables_dir))


# Prices -------------------------------------------------------------------------------------------


def explain_revenue_change(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Each sub-category's revenue change split into a volume and a price effect."""
    return prices.explain_revenue_change(*_sales_and_year(spark, tables_dir, year))


def suspect_order_lines(spark: SparkSession, tables_dir: str, factor: float = 20) -> DataFrame:
    """Order lines priced far above their sub-category's median."""
    return prices.suspect_order_lines(read_order_rows(spark, tables_dir), factor)
