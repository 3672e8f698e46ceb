"""A text quality classifier: linear hinge loss on naive Bayes features.

Features say which n-grams occur in a text: runs of one to three words and of one to four
word shapes. A shape keeps what a word looks like (small or capital letters, digits, each
mark) and whether it repeats the word before, so it carries over to unseen words and
languages. N-grams are hashed to 2 ** HASH_BITS features. Each feature is scaled by the
log of how much likelier it is in good than in poor texts, counted over all labelled
texts. The weights come from dual coordinate descent on at most MAX_FITTED of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.batches import pieces
from possum.llm.tables import written
from possum.llm.words import ODD, mix, span_hashes, text_bytes

HASH_BITS = 18
# Labelled texts that the weights are fitted on, chosen by a hash of their doc_id. One task
# holds their features.
MAX_FITTED = 8_000
PASSES = 12
PENALTY = 1.0
WORD_RUNS, SHAPE_RUNS = 3, 4


def shape_table() -> np.ndarray:
    """Byte to letter kind; blanks are 0 and every ASCII mark is its own kind."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(256):
        character = chr(code)
        if code > 127 or character.islower():
            table[code] = ord("a")
        elif character.isupper():
            table[code] = ord("A")
        elif character.isdigit():
            table[code] = ord("0")
    table[[0, 9, 10, 11, 12, 13, 32]] = 0
    return table


def text_features(texts: pa.Array, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: text and feature, sorted by text."""
    raw, ends = text_bytes(texts)
    kind = shapes[raw]
    text, word = span_hashes(raw, kind > 0, ends)
    if not len(word):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    turns = kind.copy()
    turns[1:][kind[1:] == kind[:-1]] = 0  # a run of equal kinds counts once
    _, shape = span_hashes(turns, kind > 0, ends)
    same_text = np.diff(text, prepend=-1) == 0
    again = same_text & (word == np.roll(word, 1))
    shape = mix(shape ^ again.astype(np.uint64))
    found = []
    for single, longest in ((word, WORD_RUNS), (shape, SHAPE_RUNS)):
        run = single ^ np.uint64(longest)
        for length in range(1, longest + 1):
            inside = text[length - 1 :] == text[: len(text) - length + 1]
            if length > 1:
                run = mix(run[: len(run) - 1] ^ (single[length - 1 :] * ODD))
            key = mix(run[inside]) >> np.uint64(64 - HASH_BITS)
            found.append(text[: len(inside)][inside].astype(np.uint64) << np.uint64(HASH_BITS) | key)
    keys = np.sort(np.concatenate(found))  # np.unique hashes them, which takes far longer
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Per feature, the log of its smoothed share of good texts over that of poor texts,
    from all of ``labelled`` (text, label)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, n = shape_table(), np.zeros((2, (1 << HASH_BITS) + 1), np.int64)
        for piece in pieces(batches, "text"):
            text, feature = text_features(piece["text"], shapes)
            label = piece["label"].to_numpy()
            for value in (0, 1):
                n[value, :-1] += np.bincount(feature[label[text] == value], minlength=1 << HASH_BITS)
                n[value, -1] += (label == value).sum()  # the last place counts the texts
        seen = np.flatnonzero(n.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, n[:, seen])], ["feature", "poor", "good"])

    counts = labelled.select("text", "label").mapInArrow(count, "feature long, poor long, good long")
    table = counts.groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow()
    n = np.zeros((2, (1 << HASH_BITS) + 1))
    n[:, table["feature"].to_numpy()] = [table["poor"].to_numpy(), table["good"].to_numpy()]
    share = (n[:, :-1] + 1) / (n[:, -1:] + 2)
    return np.log(share[1] / share[0]).astype(np.float32)


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], label: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss, by dual coordinate descent. Both
    classes have the same total weight in the loss."""
    sign = np.where(label > 0, 1.0, -1.0)
    cost = PENALTY * len(label) / (2 * np.maximum(np.where(label > 0, (label > 0).sum(), (label == 0).sum()), 1))
    ridge = 1 / (2 * cost)
    norm = np.array([v @ v for v in values]) + 1.0 + ridge
    dual, weights, bias = np.zeros(len(label)), np.zeros(1 << HASH_BITS), 0.0
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(label)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1 + ridge[i] * dual[i]
            new = max(dual[i] - slope / norm[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def fit_sigmoid(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1."""
    design = np.stack([margin, np.ones(len(margin))], axis=1)
    target = np.where(label > 0, ((label > 0).sum() + 1) / ((label > 0).sum() + 2), 1 / ((label == 0).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        spread = design * np.maximum(chance * (1 - chance), 1e-6)[:, None]
        step = np.linalg.solve(design.T @ spread + 1e-3 * np.eye(2), design.T @ (target - chance) - 1e-3 * (at - [1, 0]))
        at += np.clip(step, -1, 1)
    return max(float(at[0]), 1e-3), float(at[1])


def unit_rows(feature: np.ndarray, edges: np.ndarray, ratios: np.ndarray) -> tuple[list, list]:
    """The features of each text and their values, which have length 1 as a vector."""
    rows = np.split(feature, edges)
    values = [ratios[row].astype(float) for row in rows]
    return rows, [v / max(np.sqrt(v @ v), 1e-9) for v in values]


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A model from ``labelled`` (doc_id, text, label 0 or 1); rows without a label teach
    nothing, and those without a doc_id count for the ratios only. With no labelled rows,
    or of one class only, all texts score alike."""
    labelled = labelled.where("label IN (0, 1)").select("doc_id", "text", F.col("label").cast("int"))
    ratios = log_ratios(labelled)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = written(labelled.select("doc_id").distinct().orderBy(*order).limit(MAX_FITTED), "fitted-texts")
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").repartition(1).sortWithinPartitions(*order, "text")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, rows, values, label = shape_table(), [], [], []
        for piece in pieces(batches, "text"):
            text, feature = text_features(piece["text"], shapes)
            own_rows, own_values = unit_rows(feature, np.searchsorted(text, np.arange(1, piece.num_rows)), ratios)
            rows += own_rows
            values += own_values
            label += piece["label"].to_pylist()
        label = np.array(label, int)
        if len(set(label.tolist())) < 2:
            rate = (label.sum() + 1) / (len(label) + 2)
            weights, bias, slope, offset = np.zeros(1 << HASH_BITS), 0.0, 1.0, np.log(rate / (1 - rate))
        else:
            # Every fifth text stays out of a first fit, to learn probabilities from.
            check = np.arange(len(label)) % 5 == 4
            part = np.flatnonzero(~check)
            weights, bias = fit_hinge([rows[i] for i in part], [values[i] for i in part], label[part])
            margin = np.array([weights[rows[i]] @ values[i] + bias for i in np.flatnonzero(check)])
            slope, offset = fit_sigmoid(margin, label[check])
            weights, bias = fit_hinge(rows, values, label)
        model = np.concatenate([weights, [bias, slope, offset]])
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()])], ["model"])

    model = sample.mapInArrow(fit, "model binary").first()
    model = np.frombuffer(model["model"]) if model else np.append(np.zeros(1 << HASH_BITS), [0.0, 1.0, 0.0])
    return {"ratios": ratios, "weights": model[:-3].astype(np.float32), "shift": model[-3:]}


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """doc_id and ``score``, the probability that a text is good, for every row of ``docs``
    (doc_id, text). Null texts count as empty and score as the model's bias says."""
    ratios, weights, (bias, slope, offset) = model["ratios"], model["weights"], model["shift"]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = shape_table()
        for piece in pieces(batches, "text"):
            text, feature = text_features(piece["text"], shapes)
            length = np.sqrt(np.bincount(text, ratios[feature].astype(float) ** 2, minlength=piece.num_rows))
            total = np.bincount(text, (ratios * weights)[feature], minlength=piece.num_rows)
            margin = slope * (total / np.maximum(length, 1e-9) + bias) + offset
            chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
