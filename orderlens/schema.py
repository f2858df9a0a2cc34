"""Column names and Spark schemas of the order tables.

Two shapes of order line exist:

* the typed table (``order_rows``): dates, decimal money and a whole-number
  quantity, one row per order line;
* the raw table (``raw_order_rows``): every business column as the text found
  in a delivered CSV file, plus the file name, the line number in that file
  and the time the line was read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Business columns of an order line, in file order.
BUSINESS_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
    "revenue",
    "quantity",
    "profit",
)

# Header names used in delivered CSV files, mapped to our column names.
CSV_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "City": "city",
    "State": "state",
    "Region": "region",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Revenue": "revenue",
    "Quantity": "quantity",
    "Profit": "profit",
}

# Display-only columns a delivered file may leave out; they load as NULL.
OPTIONAL_CSV_HEADERS = ("Customer Name", "City", "Sub-Category")

TEXT_COLUMNS = (
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
)

ORDER_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("revenue", MONEY),
        T.StructField("quantity", T.LongType()),
        T.StructField("profit", MONEY),
    ]
)

LOAD_COLUMNS = ("source_file", "line_no", "loaded_at")

RAW_ORDER_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
)

# Typed order line that still knows where it came from.
CLEAN_ORDER_ROWS_SCHEMA = T.StructType(
    RAW_ORDER_ROWS_SCHEMA.fields[:3]
    + ORDER_ROWS_SCHEMA.fields
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

STATE_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("state_name", T.StringType()), T.StructField("state_code", T.StringType())]
)

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)

ORDER_COLUMNS = tuple(f.name for f in ORDER_ROWS_SCHEMA.fields)

# Delivered CSV files, one version of a file per row.
DELIVERED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_text", T.StringType()),
    ]
)
