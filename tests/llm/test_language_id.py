from __future__ import annotations

import random

import numpy as np

from possum.llm import language_id
from tests.llm.cases import SENTENCE, documents

# Syllables of two made-up languages.
SYLLABLES = {"north": "ka ru mi to shi na".split(), "south": "ble vor st ein gra üf".split()}


def texts(lang: str, n: int, seed: int) -> list[str]:
    pick = random.Random(f"{lang}{seed}")
    word = lambda: "".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4)))
    return [" ".join(word() for _ in range(40)) for _ in range(n)]


def test_probabilities_add_up_to_one():
    run, _ = language_id.letter_runs(["abba bab caab", "Bac bb", None, "", "1"] * 3, language_id.letter_table())
    model = language_id.LanguageModel(*np.unique(run, return_counts=True), letters=5)
    for before in ("aba", "bb ", "zzz", "  a"):
        context = sum((0 if c == " " else ord(c)) << 16 * (3 - i) for i, c in enumerate(before))
        following = np.array([context | x for x in (0, ord("a"), ord("b"), ord("c"), ord("z"))], np.uint64)
        assert abs((2.0 ** -model.bits(following)).sum() - 1) < 1e-9


def test_held_out_texts_get_their_language(spark):
    rows = [(lang, text) for lang in SYLLABLES for text in texts(lang, 60, 0)] + [(None, "x"), ("north", None)]
    models = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert list(models) == ["north", "south"]
    new = [(i, text) for i, text in enumerate(texts("north", 30, 1) + texts("south", 30, 1))]
    docs = spark.createDataFrame([*new, (90, None), (91, "12 !"), (92, "KARUMI")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(docs, models).collect()}
    assert [got[i].lang_pred for i in range(60)] == ["north"] * 30 + ["south"] * 30
    assert [(got[i].lang_pred, got[i].score) for i in (90, 91)] == [("und", 0.0)] * 2
    assert got[92].lang_pred == "north" and all(0 <= r.score <= 1 for r in got.values())


def test_models_keep_rare_runs(spark):
    rows = [("north", "karu " * 50_000), ("north", "zyxq")]
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))["north"]
    rare, _ = language_id.letter_runs(["zyxq"], language_id.letter_table())
    assert np.isin(rare, model.levels[0][0]).all()


def test_texts_unlike_their_best_language_are_foreign(spark):
    own = [(i, text) for i, text in enumerate(texts("north", 80, 0))]
    models = language_id.learn(spark.createDataFrame([("north", t) for _, t in own], "lang string, text string"))
    known = language_id.identify(spark.createDataFrame(own, "doc_id long, text string"), models)
    other = spark.createDataFrame([(0, own[0][1]), (1, texts("south", 1, 0)[0])], "doc_id long, text string")
    marked = language_id.mark_foreign(language_id.identify(other, models), known).orderBy("doc_id").collect()
    assert [r.foreign for r in marked] == [False, True]


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, SENTENCE, "en", "a"), (2, "\U0001F600 \U0001F680", "en", "a"), (3, "12 \u0301 !?", "en", "a"), (4, "\U00010400\U00010401", "en", "a")]
    docs = documents(spark, rows)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.learn(docs.where("doc_id = 1"))).collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "en"}
    assert language_id.small_letter(0x10400) != language_id.small_letter(0x10401)
