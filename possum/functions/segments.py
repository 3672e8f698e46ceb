"""Product segments, rice-ball flavors and day types as Spark columns.

Segment membership is configured by a rules table (segment, match_kind,
pattern). A line belongs to a segment when any of that segment's rules
matches, so a repeated rule changes nothing:

* ``prefix``: ``category_code`` starts with the pattern,
* ``contains``: ``category_code`` contains the pattern anywhere,
* ``category_name``: ``category_name`` equals the pattern exactly.

The rules are a small, fixed configuration table. They are read once on the driver
and turned into ORed ``startswith`` / ``contains``
/ ``=`` expressions, which stay inside whole-stage code generation and reach
the Parquet reader as pushed ``StringStartsWith`` filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SWEETS = "sweets"
CHILD_GOODS = "child_goods"
DRINKS = "drinks"
NEW_GOODS = "new_goods"
ONIGIRI = "onigiri"

MATCH_KINDS = ("prefix", "contains", "category_name")


@dataclass(frozen=True)
class SegmentRules:
    """The distinct (segment, match_kind, pattern) rules, in a stable order."""

    rules: tuple[tuple[str, str, str], ...]

    @classmethod
    def from_frame(cls, rules: DataFrame) -> "SegmentRules":
        rows = rules.select("segment", "match_kind", "pattern").collect()
        found = sorted({(r.segment, r.match_kind, r.pattern) for r in rows})
        for segment, kind, _ in found:
            if kind not in MATCH_KINDS:
                raise ValueError(f"unknown match_kind {kind!r} for segment {segment!r}")
        return cls(tuple(found))

    @property
    def segments(self) -> list[str]:
        return sorted({segment for segment, _, _ in self.rules})

    def predicate(self, segment: str) -> Column:
        """True when a line belongs to ``segment``; false (never null) otherwise."""
        return F.coalesce(self.condition(segment), F.lit(False))

    def condition(self, segment: str) -> Column:
        """The ORed rule matches of ``segment`` as a filter condition (null
        where a compared column is null, which a filter drops). Left bare so
        the Parquet reader receives it as pushed string filters."""
        conditions = []
        for rule_segment, kind, pattern in self.rules:
            if rule_segment != segment:
                continue
            if kind == "prefix":
                conditions.append(F.col("category_code").startswith(pattern))
            elif kind == "contains":
                conditions.append(F.col("category_code").contains(pattern))
            else:
                conditions.append(F.col("category_name") == F.lit(pattern))
        if not conditions:
            return F.lit(False)
        return reduce(or_, conditions)

    def filter(self, lines: DataFrame, segment: str) -> DataFrame:
        """Keep the lines of ``segment`` with all their columns."""
        return lines.where(self.condition(segment))


def filter_sweets(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return rules.filter(lines, SWEETS)


def filter_child_goods(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return rules.filter(lines, CHILD_GOODS)


def filter_drinks(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return rules.filter(lines, DRINKS)


def filter_new_goods(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return rules.filter(lines, NEW_GOODS)


def filter_onigiri(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    return rules.filter(lines, ONIGIRI)


# ---------------------------------------------------------------- day types


def is_holiday() -> Column:
    """True on weekends (day_of_week 6 or 7) and flagged public holidays,
    false on other days with a known day of week, null when the day of week
    is unknown and the line is not flagged."""
    dow = F.col("day_of_week")
    return F.when(
        F.coalesce(dow.isin(6, 7), F.lit(False)) | F.col("holiday_flag").eqNullSafe("1"),
        F.lit(True),
    ).when(dow.isNotNull(), F.lit(False))


def day_type() -> Column:
    """'holiday', 'weekday' or null, following ``is_holiday``."""
    holiday = is_holiday()
    return F.when(holiday, F.lit("holiday")).when(~holiday, F.lit("weekday"))


def filter_holidays(lines: DataFrame) -> DataFrame:
    """Lines sold on a weekend day or a flagged holiday.

    Written as plain comparisons (not ``is_holiday``'s CASE) so the Parquet
    reader receives them as pushed filters; a null day of week without the
    flag makes the condition null, which drops the line."""
    dow, flag = F.col("day_of_week"), F.col("holiday_flag")
    return lines.where(dow.isin(6, 7) | (flag == "1"))


def filter_weekdays(lines: DataFrame) -> DataFrame:
    """Lines sold on a known working day that is not flagged as a holiday.

    A line without a day of week and without the flag is in neither set."""
    dow, flag = F.col("day_of_week"), F.col("holiday_flag")
    return lines.where(dow.isNotNull() & ~dow.isin(6, 7) & (flag.isNull() | (flag != "1")))


# ---------------------------------------------------------------- flavors


@dataclass(frozen=True)
class FlavorRules:
    """Regular expressions tried in ascending priority; the first match names
    the flavor."""

    rules: tuple[tuple[int, str, str], ...]

    @classmethod
    def from_frame(cls, rules: DataFrame) -> "FlavorRules":
        rows = rules.select("priority", "pattern", "flavor").collect()
        return cls(tuple(sorted((r.priority, r.pattern, r.flavor) for r in rows)))

    def flavor(self, name: Column | None = None) -> Column:
        """Flavor label of the first matching rule, else the item name as is."""
        name = F.col("item_name") if name is None else name
        result = None
        for _, pattern, label in self.rules:
            matched = name.rlike(pattern)
            result = (F.when if result is None else result.when)(matched, F.lit(label))
        return name if result is None else result.otherwise(name)
