"""Purchase timing: when are sweets, new goods and child-segment goods bought.

Each report counts distinct receipt numbers (not lines or units) among the
lines of one segment, per calendar key. ``day`` is the day of the month alone,
so 1 June and 1 July share a bucket. Holiday reports keep weekend days and
flagged holidays; weekday reports keep the other days with a known day of week.

Counts are exact. Spark plans ``count(DISTINCT receipt_id)`` as two
aggregations, the first shuffled on the keys plus the receipt number, so a
calendar key holding a third of all lines is still spread over many tasks.
Distinct counts do not roll up (a receipt can span two hours), so every report
is computed from lines, never from another report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.segments import (
    CHILD_GOODS,
    NEW_GOODS,
    SWEETS,
    SegmentRules,
    filter_holidays,
    filter_weekdays,
)


def receipt_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Distinct receipt numbers per group of ``keys``; null keys form groups
    of their own and an empty input gives no rows."""
    return lines.groupBy(*keys).agg(F.countDistinct("receipt_id").alias("receipts"))


def _segment(lines: DataFrame, rules: SegmentRules, segment: str, days: str | None) -> DataFrame:
    picked = rules.filter(lines, segment)
    if days == "weekday":
        picked = filter_weekdays(picked)
    elif days == "holiday":
        picked = filter_holidays(picked)
    return picked


def sweets_by_day_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, SWEETS, None), "day", "hour")


def sweets_by_weekday(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, SWEETS, "weekday"), "day_of_week")


def sweets_by_weekday_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, SWEETS, "weekday"), "day_of_week", "hour")


def sweets_by_holiday(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, SWEETS, "holiday"), "day_of_week")


def sweets_by_holiday_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, SWEETS, "holiday"), "day_of_week", "hour")


def new_goods_by_day_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, NEW_GOODS, None), "day", "hour")


def new_goods_by_weekday(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, NEW_GOODS, "weekday"), "day_of_week")


def new_goods_by_weekday_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, NEW_GOODS, "weekday"), "day_of_week", "hour")


def new_goods_by_holiday(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, NEW_GOODS, "holiday"), "day_of_week")


def new_goods_by_holiday_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, NEW_GOODS, "holiday"), "day_of_week", "hour")


def child_goods_by_day_hour(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return receipt_counts(_segment(lines, rules, CHILD_GOODS, None), "day", "hour")


# ------------------------------------------------------------ shared base
#
# When all timing reports run together, the lines are first reduced to one
# row per (day, hour, day_of_week, holiday_flag, receipt_id) with a flag per
# segment. Every filter and key of the reports depends only on those columns,
# so each report's distinct count over this table equals its count over the
# lines, while the line table is scanned once instead of eleven times.

SLOT_COLUMNS = ["day", "hour", "day_of_week", "holiday_flag", "receipt_id"]
TIMED_SEGMENTS = (SWEETS, NEW_GOODS, CHILD_GOODS)


def timing_base(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Receipt slots holding any timed segment, with a flag column named after
    each segment."""
    any_segment = rules.condition(SWEETS) | rules.condition(NEW_GOODS) | rules.condition(CHILD_GOODS)
    return (
        lines.where(any_segment)
        .groupBy(*SLOT_COLUMNS)
        .agg(*[F.max(rules.predicate(s)).alias(s) for s in TIMED_SEGMENTS])
    )


# Report name -> (segment, day set, keys): the eleven timing reports in terms
# of the shared base.
TIMING_REPORTS = {
    "sweets_by_day_hour": (SWEETS, None, ("day", "hour")),
    "sweets_by_weekday": (SWEETS, "weekday", ("day_of_week",)),
    "sweets_by_weekday_hour": (SWEETS, "weekday", ("day_of_week", "hour")),
    "sweets_by_holiday": (SWEETS, "holiday", ("day_of_week",)),
    "sweets_by_holiday_hour": (SWEETS, "holiday", ("day_of_week", "hour")),
    "new_goods_by_day_hour": (NEW_GOODS, None, ("day", "hour")),
    "new_goods_by_weekday": (NEW_GOODS, "weekday", ("day_of_week",)),
    "new_goods_by_weekday_hour": (NEW_GOODS, "weekday", ("day_of_week", "hour")),
    "new_goods_by_holiday": (NEW_GOODS, "holiday", ("day_of_week",)),
    "new_goods_by_holiday_hour": (NEW_GOODS, "holiday", ("day_of_week", "hour")),
    "child_goods_by_day_hour": (CHILD_GOODS, None, ("day", "hour")),
}


def timing_report_from_base(base: DataFrame, name: str) -> DataFrame:
    """One of the eleven timing reports computed from ``timing_base``."""
    segment, days, keys = TIMING_REPORTS[name]
    picked = base.where(F.col(segment))
    if days == "weekday":
        picked = filter_weekdays(picked)
    elif days == "holiday":
        picked = filter_holidays(picked)
    return receipt_counts(picked, *keys)


# Reference SQL (DuckDB) for the timing reports, over tables registered as
# views under their own names. Segment membership is looked up in
# segment_rules with EXISTS, independently of the Spark expressions above.

SWEETS_LINE_SQL = (
    "EXISTS (SELECT 1 FROM segment_rules r WHERE r.segment = 'sweets' "
    "AND r.match_kind = 'prefix' AND starts_with(l.category_code, r.pattern))"
)
CHILD_GOODS_LINE_SQL = (
    "EXISTS (SELECT 1 FROM segment_rules r WHERE r.segment = 'child_goods' "
    "AND r.match_kind = 'prefix' AND starts_with(l.category_code, r.pattern))"
)
DRINK_LINE_SQL = (
    "EXISTS (SELECT 1 FROM segment_rules r WHERE r.segment = 'drinks' "
    "AND r.match_kind = 'prefix' AND starts_with(l.category_code, r.pattern))"
)
NEW_GOODS_LINE_SQL = (
    "EXISTS (SELECT 1 FROM segment_rules r WHERE r.segment = 'new_goods' "
    "AND r.match_kind = 'contains' AND contains(l.category_code, r.pattern))"
)
ONIGIRI_LINE_SQL = (
    "EXISTS (SELECT 1 FROM segment_rules r WHERE r.segment = 'onigiri' "
    "AND r.match_kind = 'category_name' AND l.category_name = r.pattern)"
)
HOLIDAY_LINE_SQL = "(l.day_of_week IN (6, 7) OR l.holiday_flag IS NOT DISTINCT FROM '1')"
WEEKDAY_LINE_SQL = (
    "(l.day_of_week IS NOT NULL AND l.day_of_week NOT IN (6, 7) "
    "AND l.holiday_flag IS DISTINCT FROM '1')"
)

SWEETS_BY_DAY_HOUR_SQL = f"""
SELECT day, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
GROUP BY day, hour
"""
SWEETS_BY_WEEKDAY_SQL = f"""
SELECT day_of_week, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {SWEETS_LINE_SQL} AND {WEEKDAY_LINE_SQL}
GROUP BY day_of_week
"""
SWEETS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT day_of_week, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {SWEETS_LINE_SQL} AND {WEEKDAY_LINE_SQL}
GROUP BY day_of_week, hour
"""
SWEETS_BY_HOLIDAY_SQL = f"""
SELECT day_of_week, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {SWEETS_LINE_SQL} AND {HOLIDAY_LINE_SQL}
GROUP BY day_of_week
"""
SWEETS_BY_HOLIDAY_HOUR_SQL = f"""
SELECT day_of_week, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {SWEETS_LINE_SQL} AND {HOLIDAY_LINE_SQL}
GROUP BY day_of_week, hour
"""
NEW_GOODS_BY_DAY_HOUR_SQL = f"""
SELECT day, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {NEW_GOODS_LINE_SQL}
GROUP BY day, hour
"""
NEW_GOODS_BY_WEEKDAY_SQL = f"""
SELECT day_of_week, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {NEW_GOODS_LINE_SQL} AND {WEEKDAY_LINE_SQL}
GROUP BY day_of_week
"""
NEW_GOODS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT day_of_week, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {NEW_GOODS_LINE_SQL} AND {WEEKDAY_LINE_SQL}
GROUP BY day_of_week, hour
"""
NEW_GOODS_BY_HOLIDAY_SQL = f"""
SELECT day_of_week, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {NEW_GOODS_LINE_SQL} AND {HOLIDAY_LINE_SQL}
GROUP BY day_of_week
"""
NEW_GOODS_BY_HOLIDAY_HOUR_SQL = f"""
SELECT day_of_week, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {NEW_GOODS_LINE_SQL} AND {HOLIDAY_LINE_SQL}
GROUP BY day_of_week, hour
"""
CHILD_GOODS_BY_DAY_HOUR_SQL = f"""
SELECT day, hour, count(DISTINCT receipt_id) AS receipts
FROM receipt_lines l WHERE {CHILD_GOODS_LINE_SQL}
GROUP BY day, hour
"""
