"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes "good", votes "bad" or abstains.
No rule decides alone. Expectation-maximisation over all documents estimates how
often each rule votes each way on good and on bad texts, without labels, and gives
every document the posterior probability of being good.

Everything about a text is computed by Spark's own expressions. Documents with equal
votes are alike to the model, so it is fitted on the number of documents per vote
pattern: at most 3 ** len(RULES) rows, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.shingles import run_hashes, word_hashes
from possum.llm.tables import broadcast_if_small, let, without, written

RESULT = "quality_rules"
BLANKS = " \t\n\x0b\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule: its name, when a text is bad and when it is good; between the two it abstains.
RULES = [
    ("symbols", lambda m: m.n_symbols > 0.10 * m.n_words, lambda m: m.n_symbols <= 0.02 * m.n_words),
    ("repeated_words", lambda m: m.n_repeat_words > 0.30 * m.n_words, lambda m: m.n_repeat_words <= 0.10 * m.n_words),
    ("repeated_lines", lambda m: m.n_dup_lines > 0.30 * m.n_lines, lambda m: m.n_dup_lines <= 0.10 * m.n_lines),
    ("word_length", lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
     lambda m: m.word_chars.between(3 * m.n_words, 10 * m.n_words)),
    ("capitals", lambda m: m.n_capitals > 0.30 * m.word_chars, lambda m: m.n_capitals <= 0.10 * m.word_chars),
    ("marks", lambda m: m.n_marks > 0.40 * m.n_words, lambda m: m.n_marks <= 0.25 * m.n_words),
]


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of WINDOW words that occurs at least twice.

    Runs are compared by 64-bit hash. Texts without a repeated run, the usual case,
    are done after one pass; the others sort their runs by hash to find equal ones."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            twin = lambda i: F.get(runs, i)["h"]
            marked = F.transform(
                runs,
                lambda r, i: F.when((twin(i - 1) == r["h"]) | (twin(i + 1) == r["h"]), r["i"]),
            )
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        return F.aggregate(
            let(placed, starts),
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda acc, i: F.struct(
                (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total"),
                (i + WINDOW).alias("end"),
            ),
            lambda acc: acc["total"],
        )

    hashes = F.slice(run_hashes(word_hashes(words), WINDOW), F.lit(1), F.size(words) - (WINDOW - 1))
    repeats = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts over the whole of ``text`` as one struct. Words are runs of characters other
    than ASCII white space; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
        n_lines = let(
            lines,
            lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(n_lines, lambda n: n["all"] - n["distinct"]).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
        )

    stripped = F.btrim(text, F.lit(BLANKS))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"[\x20\x09-\x0D]+")
    )
    return let(words, counts)


def rule_votes(measures: Column) -> Column:
    """One digit per rule of RULES, in their order: 2 good, 0 bad, 1 abstains. A text
    without words gets no votes."""
    return F.concat(*[
        F.when(measures.n_words == 0, "1").when(bad(measures), "0").when(good(measures), "2").otherwise("1")
        for _, bad, good in RULES
    ])


def fit_votes(patterns: dict[str, int], rounds: int = 100, tolerance: float = 1e-7) -> dict[str, float]:
    """The probability of a good text for each vote pattern, by expectation-maximisation.

    ``patterns`` counts the documents per pattern. The model starts from the share of
    good votes among the votes cast, and takes votes as independent given the class.
    Counts are smoothed so that a vote never seen in a class stays possible."""
    if not patterns:
        return {}
    total = sum(patterns.values())
    good = {}
    for votes in patterns:
        ups, downs = votes.count("2"), votes.count("0")
        good[votes] = (ups + 0.5) / (ups + downs + 1) if not downs else 0.4 / (downs + 1)
    for _ in range(rounds):
        share = [1.0, 1.0]
        seen = [[[1.0, 1.0, 1.0] for _ in range(len(RULES))] for _ in range(2)]
        for votes, n in patterns.items():
            for label, p in enumerate((1 - good[votes], good[votes])):
                share[label] += n * p
                for rule, vote in enumerate(votes):
                    seen[label][rule][int(vote)] += n * p
        new = {}
        for votes in patterns:
            logs = [
                math.log(share[label] / (total + 2))
                + sum(math.log(seen[label][rule][int(v)] / sum(seen[label][rule])) for rule, v in enumerate(votes))
                for label in range(2)
            ]
            new[votes] = 1 / (1 + math.exp(max(-700.0, min(700.0, logs[0] - logs[1]))))
        moved = max(abs(new[v] - good[v]) for v in patterns)
        good = new
        if moved < tolerance:
            break
    return good


def assess(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, and a struct ``quality_rules``: the measures of
    the text, its votes, the posterior probability of a good text, ``base_failed`` and
    ``kept``.

    Two base rules stand outside the vote: texts under MIN_WORDS words (null and empty
    ones too) and texts with over MAX_REPEAT_PERCENT percent of their words in repeated
    runs are never kept. Each row is judged by its own text, so repeated rows and null
    ids get results like any other; an input column of the result's name is replaced."""
    spark = docs.sparkSession
    measured = without(docs, RESULT).withColumn(RESULT, text_measures(F.col("text")))
    measured = written(measured.drop("text"), "quality-rules")
    votes = rule_votes(F.col(RESULT))
    patterns = measured.groupBy(votes.alias("votes")).agg(F.count("*").alias("n")).collect()
    posterior = fit_votes({r["votes"]: r["n"] for r in patterns})
    table = spark.createDataFrame(list(posterior.items()), "_votes string, _posterior double")
    m = F.col(RESULT)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    judged = measured.join(F.broadcast(table), votes == F.col("_votes"), "left")
    return judged.withColumn(
        RESULT,
        m.withField("votes", F.col("_votes"))
        .withField("posterior", F.col("_posterior"))
        .withField("base_failed", failed)
        .withField("kept", ~failed & (F.col("_posterior") >= 0.5)),
    ).drop("_votes", "_posterior")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the quality rules reject. Equal texts are judged alike, so
    the rejected ones are looked up by a hash of the text."""
    text_hash = F.unhex(F.md5("text"))
    judged = assess(docs.select(text_hash.alias("_text"), "text"))
    rejected = written(judged.where(f"NOT {RESULT}.kept").select("_text").distinct(), "rejected-texts")
    kept = docs.where("text IS NOT NULL").join(broadcast_if_small(rejected), text_hash == F.col("_text"), "left_anti")
    return kept.select(*docs.columns)
