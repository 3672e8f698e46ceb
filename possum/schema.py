"""Fixed schemas of the point-of-sale tables.

Every table is read with its declared schema, never an inferred one: an
inferred schema would turn category codes such as ``061001`` into numbers and
lose their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 sale fields of a store export line, in export order.
SALE_FIELDS = [
    T.StructField("location", T.StringType()),
    T.StructField("receipt_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("holiday_flag", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("buyer_sex", T.StringType()),
    T.StructField("buyer_age", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("jan_code", T.StringType()),
    T.StructField("unit_price", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("line_total", T.LongType()),
    T.StructField("maker", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_name", T.StringType()),
]
SALE_COLUMNS = [f.name for f in SALE_FIELDS]

# Export lines as text: the 20 sale fields, nothing else.
SALE_SCHEMA = T.StructType(SALE_FIELDS)

# The loaded table: four load columns, then the 20 sale fields.
RECEIPT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        *SALE_FIELDS,
    ]
)
RECEIPT_LINES_COLUMNS = [f.name for f in RECEIPT_LINES_SCHEMA.fields]

POS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SEGMENT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

FLAVOR_RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("flavor", T.StringType()),
    ]
)

RECEIPT_SITES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("receipt_id", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("due_at", T.TimestampType()),
    ]
)

# Loaded feed lines: their origin, then the 20 sale fields.
LOADED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *SALE_FIELDS,
    ]
)

TABLE_SCHEMAS = {
    "receipt_lines": RECEIPT_LINES_SCHEMA,
    "pos_feed": POS_FEED_SCHEMA,
    "segment_rules": SEGMENT_RULES_SCHEMA,
    "flavor_rules": FLAVOR_RULES_SCHEMA,
    "receipt_sites": RECEIPT_SITES_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
}

# Sale columns that hold numbers; an export field for these must be empty or
# ASCII digits with an optional leading minus sign.
NUMBER_COLUMNS = [
    f.name
    for f in SALE_FIELDS
    if isinstance(f.dataType, (T.IntegerType, T.LongType))
]
