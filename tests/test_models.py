"""Basket mining against a brute-force level-wise search, and the models
against held-out receipts."""

from __future__ import annotations

import math
from collections import Counter
import os
import tempfile
from itertools import combinations

import pandas as pd
import pytest

from possum.operators import learning
from possum.plans import models
from possum.sources.tables import read_receipt_lines
from tests.conftest import data_root, duck, rows_of

BASKETS_SQL = """
SELECT list(DISTINCT substring(category_code, 1, 3)) AS items
FROM receipt_lines GROUP BY receipt_id, location
"""
PRODUCT_BASKETS_SQL = """
WITH u AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1
)
SELECT list(DISTINCT jan_code) AS items FROM u WHERE jan_code IS NOT NULL GROUP BY receipt_id, location
"""


def brute_force_frequent(baskets: list[frozenset], min_count: int) -> dict[frozenset, int]:
    """Level-wise search: a set can be frequent only if all its subsets are."""
    counts: dict[frozenset, int] = {}
    level = {}
    for b in baskets:
        for item in b:
            level[frozenset([item])] = level.get(frozenset([item]), 0) + 1
    level = {s: c for s, c in level.items() if c >= min_count}
    size = 1
    while level:
        counts.update(level)
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = {
            frozenset(c) for c in combinations(items, size)
            if all(frozenset(sub) in level for sub in combinations(c, size - 1))
        }
        level = {}
        for cand in candidates:
            c = sum(1 for b in baskets if cand <= b)
            if c >= min_count:
                level[cand] = c
    return counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_sets_and_rules_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    baskets = [frozenset(r[0]) for r in duck(tables).execute(BASKETS_SQL).fetchall()]
    n = len(baskets)
    expected = brute_force_frequent(baskets, math.ceil(0.01 * n))
    got = {tuple(r[0]): (r[1], r[2], r[3]) for r in rows_of(models.frequent_category_sets(spark, tables))}
    assert set(got) == {tuple(sorted(s)) for s in expected}
    for s, c in expected.items():
        size, receipts, support = got[tuple(sorted(s))]
        assert (size, receipts) == (len(s), c)
        assert support == pytest.approx(c / n, abs=1e-6)

    rules = {}
    for s, c in expected.items():
        for consequent in s:
            antecedent = s - {consequent}
            if not antecedent:
                continue
            confidence = c / expected[antecedent]
            if confidence >= 0.3:
                lift = confidence / (expected[frozenset([consequent])] / n)
                rules[(tuple(sorted(antecedent)), consequent)] = (c / n, confidence, lift)
    got_rules = {(tuple(r[0]), r[1]): r[2:] for r in rows_of(models.category_association_rules(spark, tables))}
    assert set(got_rules) == set(rules)
    for key, values in rules.items():
        assert got_rules[key] == pytest.approx(values, abs=1e-6)


def test_every_product_bought_with_another_gets_suggestions(spark, odd):
    baskets = [frozenset(r[0]) for r in duck(odd).execute(PRODUCT_BASKETS_SQL).fetchall()]
    single, both = Counter(), Counter()
    for basket in baskets:
        single.update(basket)
        both.update((a, b) for a in basket for b in basket if a != b)
    got = rows_of(models.product_recommendations(spark, odd))
    assert {r[0] for r in got} == {a for a, _ in both}
    best = {}
    for (a, b), n in both.items():
        score = n / (single[a] * single[b] / len(baskets) + 3)
        best.setdefault(a, []).append((-round(score, 9), -n, b))
    suggested = {}
    for product, suggestion, receipts, confidence, lift, score, rank in got:
        n = both[product, suggestion]
        assert receipts == n and confidence == pytest.approx(n / single[product], abs=1e-6)
        assert lift == pytest.approx(n * len(baskets) / single[product] / single[suggestion], rel=1e-4)
        suggested.setdefault(product, {})[rank] = suggestion
    for product, ranked in suggested.items():
        assert [ranked[i] for i in sorted(ranked)] == [b for _, _, b in sorted(best[product])[:5]]


@pytest.fixture(scope="module")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_buyer_sex_classifier_beats_the_majority_label(spark, sf01):
    out = tempfile.mkdtemp(prefix="possum-model-")
    scored = models.buyer_sex_classifier(spark, sf01, out)
    lines = read_receipt_lines(spark, sf01)
    features = learning.receipt_basket_features(lines)
    labelled = features.where("label_sex IS NOT NULL")
    train = labelled.where(learning.is_train_receipt()).groupBy("label_sex").count().collect()
    majority = max(r["count"] for r in train) / sum(r["count"] for r in train)
    truth = labelled.where(learning.is_test_receipt()).select("receipt_id", "location", "label_sex")
    joined = scored.join(truth, ["receipt_id", "location"])
    assert joined.count() == scored.count() >= 5000
    accuracy = joined.where("predicted = label_sex").count() / joined.count()
    assert accuracy > majority
    assert scored.where("(probability_male >= 0.5) != (predicted = '1')").count() == 0
    assert os.path.isdir(os.path.join(out, "model")) and os.path.isdir(os.path.join(out, "metrics"))
    again = models.buyer_sex_classifier(spark, sf01, tempfile.mkdtemp(prefix="possum-model-"))
    assert rows_of(again.select("receipt_id", "location", "predicted")) == rows_of(
        scored.select("receipt_id", "location", "predicted")
    )


def test_sweets_propensity_ranks_test_receipts(spark, sf01):
    out = tempfile.mkdtemp(prefix="possum-model-")
    scored = models.sweets_purchase_propensity(spark, sf01, out)
    assert scored.count() >= 5000
    metric = spark.read.json(os.path.join(out, "metrics")).first()
    assert metric.metric == "test_area_under_roc" and metric.value >= 0.55
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_basket_clusters_assign_every_receipt_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="possum-model-")
    assigned = models.receipt_basket_clusters(spark, sf001, out)
    receipts = read_receipt_lines(spark, sf001).select("receipt_id", "location").distinct().count()
    assert assigned.count() == receipts
    assert assigned.select("receipt_id", "location").distinct().count() == receipts
    assert assigned.where("cluster < 0 OR cluster >= 6").count() == 0


def test_forecast_matches_a_direct_computation(spark, odd):
    daily = duck(odd).execute("""
        WITH u AS (SELECT * FROM receipt_lines
                   QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1)
        SELECT location, make_date(year, month, day) AS d,
               coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue
        FROM u GROUP BY 1, 2""").df()
    got = {(r[0], r[1]): r[2:] for r in rows_of(models.daily_revenue_forecast(spark, odd))}
    expected = {}
    for location, frame in daily.groupby("location"):
        frame = frame.assign(d=pd.to_datetime(frame.d))
        last = frame.d.max()
        weight = 0.5 ** ((last - frame.d).dt.days / 28)
        for step in range(1, 29):
            day = last + pd.Timedelta(days=step)
            same = frame.d.dt.dayofweek == day.dayofweek
            same = same if same.any() else same | True
            expected[(location, day.date())] = (frame.revenue * weight)[same].sum() / weight[same].sum()
    assert set(got) == set(expected)
    for key, value in expected.items():
        forecast, lower, upper = got[key]
        assert forecast == pytest.approx(value, rel=1e-6)
        assert lower <= max(forecast, 0) and forecast <= upper
