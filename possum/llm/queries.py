"""Jobs over the corpus tables: each applies one operator of this package to its whole
table and returns a digest of the result."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import chat, conversation_repair, decontamination, language_id, near_duplicates, packing, quality_classifier, quality_rules, source_mixing, token_files, url_filter, whitening, word_pieces
from possum.llm.tables import broadcast_if_small, written
from possum.session import run_dir


BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
END_OF_PACKED_TEXT = 1
SEQUENCE_LENGTH = 2048
COMPONENTS = 16

URL_RULES = [
    url_filter.Rule("block", "net/"),
    url_filter.Rule("allow", "example.net/en/"),
    url_filter.Rule("block", "example.com/de/"),
    url_filter.Rule("allow", "org/fr/"),
]


def held_out() -> Column:
    """True for the third of the documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and the keep-or-drop decision of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.assess(docs).select("doc_id", "quality_rules.*")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "votes", "posterior")


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return decontamination.find_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with the target words per source."""
    docs = table(spark, tables_dir, "documents")
    sized = docs.select(
        "doc_id", F.col("doc_id").alias("row"), "source", source_mixing.size_in_words(F.col("text")).alias("size")
    )
    mixed = source_mixing.plan_copies(written(sized, "document-sizes"))
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def write_documents_as_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the token
    files that this job writes."""
    return token_file_contents(table(spark, tables_dir, "documents"))


def token_file_contents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new folder and summarise what they hold."""
    path = run_dir(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    read = token_files.read_token_files(docs.sparkSession, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by URL_RULES and the pages' aliases."""
    return url_filter.judge_pages(table(spark, tables_dir, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models of the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    models = language_id.learn(docs.where(~held_out()))
    found = written(language_id.identify(docs, models).withColumn("held_out", held_out()), "languages")
    marked = language_id.mark_foreign(found, found.where("NOT held_out"))
    return marked.select("doc_id", "held_out", "lang_pred", "score", "bits", "foreign")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of those that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.learn(docs.join(broadcast_if_small(labels.where(~held_out())), "doc_id"))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, named by its smallest document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def count_word_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return word_pieces.count_pieces(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with the
    checksum of its token ids as 32-bit integers."""
    docs = table(spark, tables_dir, "documents")
    packed = packing.pack(docs, tokenizer_file(BYTE_TOKENIZER), END_OF_PACKED_TEXT, SEQUENCE_LENGTH)
    return packed.select("doc_id", "start", "length", checksum("ids", "length").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def checksum(ids: str, n: str) -> Column:
    """The CRC-32 of ``n`` token ids of any width as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def of(values: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([
            zlib.crc32(np.frombuffer(x, f"<u{len(x) // k}").astype("<u4").tobytes()) if k else 0 for x, k in zip(values, counts)
        ], dtype="int64")

    return of(ids, n)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 16 largest components, one row per component, from
    vectors rounded to steps of 1/64."""
    rows = table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    vectors = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), whitening.as_whole_numbers(F.col("embedding"), 64, 1_000_000).alias("x")
    )
    model = whitening.fit(vectors, COMPONENTS)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    white = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return white.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def repair_turns(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation of ``turns``, the cheapest edits that mend it, and a
    digest of the result."""
    edits = conversation_repair.repair(turns)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    columns = ["conv_id", "turn", "role", "fault", "edit", "new_role", "text"]
    costs = {"K": 0, "R": 2, "D": 3, "I": 2}

    class Report:
        """The running report of one conversation; only its audit grows with it."""

        def __init__(self, conv_id: int | None):
            self.conv_id, self.turns, self.faults, self.illegal, self.cost = conv_id, [], Counter(), 0, 0
            self.initial, self.audit, self.digest, self.joined = None, [], hashlib.sha256(), ""

        def add(self, turn, role, fault, edit, new_role, text) -> None:
            self.audit.append(edit)
            self.cost += costs[edit] + (fault == "truncated" and edit != "D")
            if edit != "I":
                self.faults[fault] += 1
                self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
                self.initial = role[:1]
                if turn is not None:  # turns rise: the first, the last, and how many differ
                    first, last, n = self.turns or (turn, None, 0)
                    self.turns = (first, turn, n + (turn != last))
            if edit != "D":
                self.digest.update(f"{self.joined}{new_role}:{text}".encode())
                self.joined = "\n"

        def row(self) -> pa.RecordBatch:
            first, last, n = self.turns or (0, -1, 0)
            counts = [last - first + 1 - n, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost]
            values = [self.conv_id, *counts, "".join(self.audit), self.digest.hexdigest()]
            kinds = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for conv_id, *edit in zip(*(batch[c].to_pylist() for c in columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current.row()
                    current = Report(conv_id)
                current.add(*edit)
        if current:
            yield current.row()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select(*columns).mapInArrow(
        report, ", ".join(f"{n} {'string' if n in ('audit', 'repaired_sha256') else 'long'}" for n in names)
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Format all conversations of ``turns`` for training, read them back from the tokens,
    and digest each: its turns, the text to learn, and the length of the formatted string."""
    path = tokenizer_file(BYTE_TOKENIZER)
    formatted = written(chat.format_conversations(turns, path), "chat-tokens")
    read = chat.read_turns(formatted, path)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per conversation, whose turns follow one another; only sums are held."""
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state = None, None

        def row() -> pa.RecordBatch:
            n, turns_sha, loss, loss_sha, length = state
            values = [current, n, turns_sha.hexdigest(), loss, loss_sha.hexdigest(), length]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for conv, role, text, learned, length in zip(*(batch[c].to_pylist() for c in columns)):
                if state is None or conv != current:
                    if state:
                        yield row()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += length
        if state:
            yield row()

    columns = ["conv_id", "role", "text", "learned", "length"]
    ordered = read.withColumn("length", F.length("rendered")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select(*columns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
