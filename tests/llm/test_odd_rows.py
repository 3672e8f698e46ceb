"""Every operator on odd rows and on an empty table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from possum.llm import (
    chat, decontamination, language_id, near_duplicates, quality_classifier, quality_rules, source_mixing,
    token_files, url_filter, word_pieces,
)
from tests.llm.cases import ROWS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def items(spark):
    return spark.createDataFrame([(1, "a text without an id a text"), (None, None), (2, "")], "item_id long, text string")


def encoded(docs):
    path = os.path.join(tempfile.mkdtemp(prefix="possum-tokens-"), "out")
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    return token_files.read_token_files(docs.sparkSession, path)


PER_ROW = {
    "quality rules": quality_rules.assess,
    "benchmark text": lambda docs: decontamination.find_overlap(docs, items(docs.sparkSession)),
    "near duplicates": near_duplicates.near_duplicates,
    "languages": lambda docs: language_id.identify(docs, language_id.learn(docs)),
    "quality": lambda docs: quality_classifier.score(docs, quality_classifier.learn(
        docs.withColumn("label", F.col("doc_id") % 2)
    )),
    "word pieces": lambda docs: word_pieces.count_pieces(docs, TOKENIZER),
    "token files": encoded,
}
STAGES = {
    "quality rules": quality_rules.keep_good,
    "near duplicates": near_duplicates.without_near_duplicates,
    "benchmark text": lambda docs: decontamination.without_benchmark_text(docs, items(docs.sparkSession)),
    "source mix": source_mixing.mix,
}


@pytest.mark.parametrize("name", sorted(PER_ROW))
def test_each_row_gets_one_result(spark, name):
    got = PER_ROW[name](documents(spark)).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in ROWS)
    assert PER_ROW[name](documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", sorted(STAGES))
def test_a_stage_keeps_the_columns(spark, name):
    docs = documents(spark)
    kept = STAGES[name](docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} <= {r[0] for r in ROWS}
    assert STAGES[name](documents(spark, [])).count() == 0


def test_pages_and_conversations_without_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(pages, [url_filter.Rule("block", "net/")]).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, TOKENIZER)
    assert formatted.count() == 0 and chat.read_turns(formatted, TOKENIZER).count() == 0
