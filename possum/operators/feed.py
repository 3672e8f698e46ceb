"""Loading raw point-of-sale export lines into typed receipt lines.

A feed row is one physical line of one delivery of an export file. Only the
latest delivery of each file counts. After removing one leading byte-order
mark and one trailing carriage return, a line is

* ``blank`` when empty, ``header`` when it starts with the column names,
* ``loaded`` when it splits on every comma into exactly 20 fields and every
  number field is empty or ASCII digits with an optional leading minus,
* ``quarantined`` otherwise, with reason ``field_count`` or ``bad_number``.

Everything is Spark built-ins (``split``, ``rlike``, ``try_cast``) applied per
row, so parsing runs in whole-stage generated code and scales with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.operators.repeats import settle_repeats
from possum.schema import NUMBER_COLUMNS, SALE_COLUMNS, SALE_FIELDS

HEADER_PREFIX = "location,receipt_id,"
FIELD_COUNT = len(SALE_FIELDS)
FEED_KEY = ["file_name", "line_no"]
LINE_KEY = ["source_file", "source_line"]

# One pattern for a whole 20-field line: number fields are empty or ASCII
# digits with an optional leading minus, text fields anything but a comma.
GOOD_LINE_PATTERN = (
    "^"
    + ",".join("(-?[0-9]+)?" if f.name in NUMBER_COLUMNS else "[^,]*" for f in SALE_FIELDS)
    + r"\z"
)


def cleaned_line() -> Column:
    """The raw line without one leading U+FEFF and one trailing CR (plain
    string functions, cheap enough to be repeated where Spark inlines it)."""
    line = F.col("line")
    unmarked = F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(
        unmarked.endswith("\r"), unmarked.substr(F.lit(1), F.length(unmarked) - 1)
    ).otherwise(unmarked)


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each file; copies of a row collapse.

    The latest received_at per file is an aggregate with one row per file,
    joined back with a left semi-join that adaptive execution may broadcast or
    split when one file is very large."""
    latest = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return feed.join(latest, ["file_name", "received_at"], "left_semi").dropDuplicates(
        ["file_name", "line_no", "received_at"]
    )


def classify_lines(feed: DataFrame) -> DataFrame:
    """Latest-delivery lines with the cleaned text, their fields and a status
    ('blank', 'header', 'loaded' or 'quarantined') and reason."""
    return classify_text(latest_deliveries(feed).select(*FEED_KEY, "received_at", "line"))


def classify_text(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line`` cleaned, and the columns fields, status and reason."""
    lines = lines.withColumn("line", cleaned_line())
    # Spark pushes a later filter on ``status`` below this projection and
    # repeats these expressions there, so each is a plain string function:
    # the comma count (a translate), then one whole-line pattern.
    line = F.col("line")
    commas = F.length(line) - F.length(F.translate(line, ",", ""))
    field_count_ok = commas == FIELD_COUNT - 1
    status = (
        F.when(line == "", F.lit("blank"))
        .when(line.startswith(HEADER_PREFIX), F.lit("header"))
        .when(~field_count_ok, F.lit("quarantined"))
        .when(~line.rlike(GOOD_LINE_PATTERN), F.lit("quarantined"))
        .otherwise(F.lit("loaded"))
    )
    reason = (
        F.when(status != "quarantined", F.lit(None).cast("string"))
        .when(~field_count_ok, F.lit("field_count"))
        .otherwise(F.lit("bad_number"))
    )
    return lines.select(
        "*",
        F.split(line, ",", -1).alias("fields"),
        status.alias("status"),
        reason.alias("reason"),
    )


def typed_fields() -> list[Column]:
    """The 20 sale columns from the split fields: text kept exactly, numbers
    parsed as decimal ('06' is 6), an empty number null."""
    out = []
    for position, field in enumerate(SALE_FIELDS, start=1):
        raw = F.element_at(F.col("fields"), position)
        if field.name in NUMBER_COLUMNS:
            value = F.when(raw != "", raw.try_cast(field.dataType))
        else:
            value = raw
        out.append(value.alias(field.name))
    return out


def load_pos_feed(feed: DataFrame) -> DataFrame:
    """Good lines of the latest deliveries as typed rows keyed by
    (file_name, line_no)."""
    return (
        classify_lines(feed)
        .where(F.col("status") == "loaded")
        .select(*FEED_KEY, *typed_fields())
    )


def quarantine_pos_feed(feed: DataFrame) -> DataFrame:
    """Lines of the latest deliveries that cannot be loaded, with the reason."""
    return (
        classify_lines(feed)
        .where(F.col("status") == "quarantined")
        .select(*FEED_KEY, "line", "reason")
    )


def feed_load_audit(feed: DataFrame) -> DataFrame:
    """Per file: deliveries, and the latest delivery's lines split into blank,
    header, loaded and quarantined."""
    deliveries = feed.groupBy("file_name").agg(F.countDistinct("received_at").alias("deliveries"))

    def status_count(name: str) -> Column:
        return F.count(F.when(F.col("status") == name, F.lit(1)))

    statuses = classify_lines(feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        status_count("blank").alias("blank_lines"),
        status_count("header").alias("header_lines"),
        status_count("loaded").alias("loaded"),
        status_count("quarantined").alias("quarantined"),
    )
    return deliveries.join(statuses, "file_name").select(
        "file_name", "deliveries", "lines", "blank_lines", "header_lines", "loaded", "quarantined"
    )


def one_row_per_key(lines: DataFrame) -> DataFrame:
    """The sale columns per (source_file, source_line): those of the row that arrived last
    (ties: smallest line_id). A table without arrival times has each key once."""
    if "ingested_at" not in lines.columns:
        return lines.select(*LINE_KEY, *SALE_COLUMNS)
    order = F.struct(F.col("ingested_at"), -F.col("line_id"))
    latest = lines.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*SALE_COLUMNS), order).alias("_row"))
    return latest.select(*LINE_KEY, "_row.*")


def keyed_by_source(loaded: DataFrame) -> DataFrame:
    """Loaded feed lines with the key of receipt lines."""
    return loaded.select(
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), *SALE_COLUMNS
    )


# Which version of a line counts: one of the receipt lines before one of the feed, then the
# latest, then the smallest line_id.
ORIGIN = ["from_feed", "arrived_at", "line_id"]


def version_order(prefix: str = "") -> Column:
    """Larger for the version of a line that counts, from the ORIGIN columns."""
    from_feed, arrived_at, line_id = (F.col(prefix + c) for c in ORIGIN)
    return F.struct(~from_feed, arrived_at, -F.coalesce(line_id, F.lit(0)))


def lines_with_origin(lines: DataFrame) -> DataFrame:
    """``one_row_per_key`` of the receipt lines with its ORIGIN columns."""
    sent = lines.select(*LINE_KEY, *SALE_COLUMNS, F.lit(False).alias("from_feed"), F.col("ingested_at").alias("arrived_at"), "line_id")
    row = F.max_by(F.struct(*SALE_COLUMNS, *ORIGIN), version_order()).alias("_row")
    return settle_repeats(sent, LINE_KEY, lambda again: again.groupBy(*LINE_KEY).agg(row).select(*LINE_KEY, "_row.*"))


def feed_with_origin(feed: DataFrame) -> DataFrame:
    """The loadable feed lines with the key of receipt lines and their ORIGIN columns."""
    key = [F.col(c).alias(k) for c, k in zip(FEED_KEY, LINE_KEY)]
    return classify_lines(feed).where(F.col("status") == "loaded").select(
        *key, *typed_fields(), F.lit(True).alias("from_feed"), F.col("received_at").alias("arrived_at"),
        F.lit(None).cast("long").alias("line_id"),
    )


def newer_versions(incoming: DataFrame, saved: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose line ``saved`` lacks or has in a version that no longer counts;
    ``replaces`` tells the latter."""
    known = saved.select(*LINE_KEY, *[F.col(c).alias(f"saved_{c}") for c in ORIGIN])
    replaces = F.col("saved_from_feed").isNotNull()
    newer = ~replaces | (version_order() > version_order("saved_"))
    return incoming.join(known, LINE_KEY, "left").where(newer).select(*incoming.columns, replaces.alias("replaces"))


def replaced_deliveries(saved: DataFrame, feed: DataFrame) -> DataFrame:
    """Saved feed lines of files that ``feed`` delivers again, later."""
    latest = feed.groupBy(F.col("file_name").alias("source_file")).agg(F.max("received_at").alias("latest"))
    return saved.where("from_feed").join(latest, "source_file").where("latest > arrived_at").drop("latest")


def merge_feed_into_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert loaded feed lines into receipt lines keyed by (source_file,
    source_line): an existing key keeps its sale columns, a new key takes the
    feed line. ``lines`` may be the result of an earlier merge."""
    existing = one_row_per_key(lines)
    new = keyed_by_source(loaded).join(existing.select(*LINE_KEY), LINE_KEY, "left_anti")
    return existing.unionByName(new)


# Reference SQL (DuckDB).

_CLASSIFIED_FEED_SQL = f"""
WITH latest AS (
  SELECT DISTINCT file_name, line_no, received_at,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS line
  FROM pos_feed f
  WHERE received_at = (SELECT max(received_at) FROM pos_feed g WHERE g.file_name = f.file_name)
),
parts AS (SELECT *, string_split(line, ',') AS fields FROM latest)
SELECT *,
  CASE WHEN line = '' THEN 'blank'
       WHEN starts_with(line, '{HEADER_PREFIX}') THEN 'header'
       WHEN len(fields) <> 20 THEN 'quarantined'
       WHEN NOT (regexp_full_match(fields[3], '(-?[0-9]+)?') AND regexp_full_match(fields[4], '(-?[0-9]+)?')
             AND regexp_full_match(fields[5], '(-?[0-9]+)?') AND regexp_full_match(fields[6], '(-?[0-9]+)?')
             AND regexp_full_match(fields[8], '(-?[0-9]+)?') AND regexp_full_match(fields[9], '(-?[0-9]+)?')
             AND regexp_full_match(fields[10], '(-?[0-9]+)?') AND regexp_full_match(fields[15], '(-?[0-9]+)?')
             AND regexp_full_match(fields[16], '(-?[0-9]+)?') AND regexp_full_match(fields[17], '(-?[0-9]+)?'))
            THEN 'quarantined'
       ELSE 'loaded' END AS status,
  CASE WHEN len(fields) <> 20 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM parts
"""
LOAD_POS_FEED_SQL = f"""
SELECT file_name, line_no, fields[1] AS location, fields[2] AS receipt_id,
  TRY_CAST(nullif(fields[3], '') AS INTEGER) AS year, TRY_CAST(nullif(fields[4], '') AS INTEGER) AS month,
  TRY_CAST(nullif(fields[5], '') AS INTEGER) AS day, TRY_CAST(nullif(fields[6], '') AS INTEGER) AS day_of_week,
  fields[7] AS holiday_flag, TRY_CAST(nullif(fields[8], '') AS INTEGER) AS hour,
  TRY_CAST(nullif(fields[9], '') AS INTEGER) AS minute, TRY_CAST(nullif(fields[10], '') AS INTEGER) AS second,
  fields[11] AS buyer_sex, fields[12] AS buyer_age, fields[13] AS item_name, fields[14] AS jan_code,
  TRY_CAST(nullif(fields[15], '') AS BIGINT) AS unit_price, TRY_CAST(nullif(fields[16], '') AS BIGINT) AS quantity,
  TRY_CAST(nullif(fields[17], '') AS BIGINT) AS line_total, fields[18] AS maker,
  fields[19] AS category_code, fields[20] AS category_name
FROM ({_CLASSIFIED_FEED_SQL}) WHERE status = 'loaded'
"""
QUARANTINE_POS_FEED_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_CLASSIFIED_FEED_SQL}) WHERE status = 'quarantined'
"""
FEED_LOAD_AUDIT_SQL = f"""
WITH c AS ({_CLASSIFIED_FEED_SQL}),
d AS (SELECT file_name, count(DISTINCT received_at) AS deliveries FROM pos_feed GROUP BY 1)
SELECT file_name, d.deliveries, count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE status = 'header') AS header_lines,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'quarantined') AS quarantined
FROM c JOIN d USING (file_name) GROUP BY file_name, d.deliveries
"""
MERGE_FEED_INTO_LINES_SQL = f"""
WITH e AS (
  SELECT * EXCLUDE (line_id, ingested_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_line
                                 ORDER BY ingested_at DESC, line_id) AS rn
    FROM receipt_lines
  ) WHERE rn = 1
),
n AS ({LOAD_POS_FEED_SQL})
SELECT * FROM e
UNION ALL
SELECT n.file_name AS source_file, n.line_no AS source_line, n.* EXCLUDE (file_name, line_no) FROM n
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.source_file = n.file_name AND e.source_line = n.line_no)
"""

REFRESH_DAILY_SALES_SQL = f"""
SELECT try_cast(format('{{:04d}}-{{:02d}}-{{:02d}}', year, month, day) AS DATE) AS sale_date, location,
       CAST(sum(quantity * unit_price) AS BIGINT) AS revenue, count(DISTINCT receipt_id) AS receipts,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ({MERGE_FEED_INTO_LINES_SQL}) GROUP BY ALL
"""
