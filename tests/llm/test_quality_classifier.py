from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from possum.llm import quality_classifier


def text(i: int, good: bool) -> str:
    pick = random.Random(i)
    words = ["".join(pick.choice("aeioustrln") for _ in range(pick.randint(2, 8))) for _ in range(60)]
    if good:
        return " ".join(words).capitalize() + "."
    return " | ".join(words) if i % 4 else " ".join(words[0] for _ in words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(i, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, "unlabelled", None), (901, None, 1)], "doc_id long, text string, label int")
    model = quality_classifier.learn(docs.where("doc_id < 400 OR doc_id >= 900"))
    held_out = docs.where("doc_id BETWEEN 400 AND 599")
    scored = quality_classifier.score(held_out, model).join(held_out, "doc_id")
    right = scored.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count()
    assert right >= 0.97 * 200


def test_one_class_gives_all_texts_one_score(spark):
    docs = spark.createDataFrame([(i, text(i, True), 1) for i in range(5)], "doc_id long, text string, label int")
    scores = {r.score for r in quality_classifier.score(docs, quality_classifier.learn(docs)).collect()}
    assert len(scores) == 1 and 0.5 < scores.pop() < 1


def test_features_take_little_longer_than_sorting_them():
    pick = np.random.default_rng(0)
    texts = pa.array([" ".join(f"w{i}" for i in pick.integers(0, 100_000, 500)) for _ in range(1_000)])
    shapes, keys = quality_classifier.shape_table(), pick.integers(0, 2**28, 3_500_000, np.uint64)

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    features = min(seconds(lambda: quality_classifier.text_features(texts, shapes)) for _ in range(3))
    assert features < 10 * min(seconds(lambda: np.sort(keys)) for _ in range(3))
