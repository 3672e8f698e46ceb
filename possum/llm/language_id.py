"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the letters and word ends of its
texts, kept as sorted arrays. A text is given the language whose model needs the fewest
bits per letter. A text that needs even there more bits than the language's own texts do
is marked as foreign.

Counts cover all labelled texts, and a model keeps every run of letters in them, however
rare, so it grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.batches import pieces

ORDER = 4
LETTER_BITS = 16
DISCOUNT = 0.75
UNKNOWN = "und"
# Texts that need more bits than this share of the language's own texts are foreign to it.
OWN_SHARE = 0.999
EDGE = "\x01" * (ORDER - 1)


# Codes without letters, which rare scripts beyond the 16-bit codes take in turn.
SPARE_CODES = range(0xE000, 0xF900)


def small_letter(code: int) -> int:
    """The code of a small letter for a letter, 0 for any other character."""
    if not chr(code).isalpha():
        return 0
    small = chr(code).lower()
    small = ord(small) if len(small) == 1 else code
    return small if small < 1 << LETTER_BITS else SPARE_CODES[small % len(SPARE_CODES)]


def letter_table() -> np.ndarray:
    """``small_letter`` of all 16-bit codes."""
    return np.array([small_letter(code) for code in range(1 << LETTER_BITS)], np.uint64)


def letter_runs(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter and word end with the letters before it, ORDER in one number, and the
    text it is in. Before its first letter a text has only gaps."""
    joined = "".join(f"{EDGE}{text or ''} " for text in texts)
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = table[np.minimum(code, len(table) - 1)]
    beyond = np.flatnonzero(code >= len(table))
    if len(beyond):
        rare, at = np.unique(code[beyond], return_inverse=True)
        letter[beyond] = np.array([small_letter(c) for c in rare.tolist()], np.uint64)[at]
    text = np.repeat(np.arange(len(texts)), [len(text or "") + len(EDGE) + 1 for text in texts])
    kept = letter > 0
    kept[1:] |= kept[:-1] & (letter[1:] == 0)  # the end of a word
    kept &= code != 1
    scored = kept | (code == 1)
    letter, text, kept = letter[scored], text[scored], kept[scored]
    run = letter.copy()
    for back in range(1, ORDER):
        run[back:] |= letter[:-back] << np.uint64(LETTER_BITS * back)
    return run[kept], text[kept]


def count_runs(labelled: DataFrame) -> DataFrame:
    """lang, run and n over the whole texts of ``labelled`` (lang, text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for piece in pieces(batches, "text"):
            for lang in piece["lang"].unique():
                run, _ = letter_runs(piece.filter(pc.equal(piece["lang"], lang))["text"].to_pylist(), table)
                run, n = np.unique(run, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(n), pa.string()), pa.array(run.view(np.int64)), pa.array(n)],
                    ["lang", "run", "n"],
                )

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Bits per letter run of one language. ``levels`` has, for runs of ORDER letters down to
    one, the known runs and their bits, then the known contexts and the bits that falling
    back to a shorter run costs after them; runs and contexts are sorted."""

    def __init__(self, run: np.ndarray, n: np.ndarray, letters: int):
        self.rest = np.log2(letters)
        order = np.argsort(run)
        counted = [(run[order], n[order].astype(float))]
        for length in range(ORDER - 1, 0, -1):
            # A shorter run counts once for each letter seen before it.
            counted.append(np.unique(self.ends(counted[-1][0], length), return_counts=True))
        self.levels = []
        for run, n in reversed(counted):
            context, at = np.unique(run >> np.uint64(LETTER_BITS), return_inverse=True)
            total, kinds = np.bincount(at, n), np.bincount(at)
            back = DISCOUNT * kinds / total
            shorter = 2.0 ** -self.bits(run) if self.levels else 1 / letters
            chance = (n - DISCOUNT) / total[at] + back[at] * shorter
            self.levels.insert(0, (run, -np.log2(chance), context, -np.log2(back)))

    @staticmethod
    def ends(run: np.ndarray, length: int) -> np.ndarray:
        return run & np.uint64((1 << LETTER_BITS * length) - 1)

    def bits(self, run: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(run)), np.arange(len(run))
        for length, (known, cost, context, back) in zip(range(len(self.levels), 0, -1), self.levels):
            wanted = self.ends(run[left], length)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            found[left[hit]] += cost[at[hit]]
            left, before = left[~hit], wanted[~hit] >> np.uint64(LETTER_BITS)
            at = np.minimum(np.searchsorted(context, before), len(context) - 1)
            found[left] += np.where(context[at] == before, back[at], 0.0)
        found[left] += self.rest
        return found


def learn(labelled: DataFrame) -> dict[str, LanguageModel]:
    """A model for each lang of ``labelled`` (lang, text); null langs and texts teach nothing."""
    table = count_runs(labelled.where("lang IS NOT NULL AND text IS NOT NULL")).select("lang", "run", "n").toArrow()
    letters = len(np.unique(table["run"].to_numpy().view(np.uint64) & np.uint64((1 << LETTER_BITS) - 1))) + 1

    def model(lang: str) -> LanguageModel:
        own = table.filter(pc.equal(table["lang"], lang))
        return LanguageModel(own["run"].to_numpy().view(np.uint64), own["n"].to_numpy(), letters)

    return {lang: model(lang) for lang in sorted(table["lang"].unique().to_pylist())}


def identify(docs: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """doc_id, lang_pred, score and bits for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language whose model needs the fewest ``bits`` per letter, the first
    by name on a tie; ``score`` is its share of the probability among all languages. Null
    texts and those without a letter get UNKNOWN and 0, as do all if there is no model."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = letter_table(), [*models, UNKNOWN]
        for piece in pieces(batches, "text"):
            run, text = letter_runs(piece["text"].to_pylist(), table)
            run, at = np.unique(run, return_inverse=True)
            n = np.bincount(text, minlength=piece.num_rows)
            bits = np.array([
                np.bincount(text, model.bits(run)[at], minlength=piece.num_rows) / np.maximum(n, 1)
                for model in models.values()
            ]).reshape(len(models), piece.num_rows)
            known = (n > 0) & (len(models) > 0)
            best = np.where(known, bits.argmin(axis=0) if len(models) else 0, len(models))
            least = bits.min(axis=0, initial=np.inf)
            share = 1 / np.maximum((2.0 ** ((least - bits) * np.sqrt(n))).sum(axis=0), 1)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array([names[i] for i in best], pa.string()), pa.array(np.where(known, share, 0.0)),
                 pa.array(np.where(known, least, np.nan))],
                ["doc_id", "lang_pred", "score", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double, bits double")


def mark_foreign(found: DataFrame, own: DataFrame) -> DataFrame:
    """``found`` with ``foreign``: more bits per letter than OWN_SHARE of the texts of
    ``own``, labelled texts that went through ``identify``, needed in that language."""
    limits = own.groupBy("lang_pred").agg(F.percentile_approx("bits", OWN_SHARE, 10_000).alias("_limit"))
    marked = found.join(F.broadcast(limits), "lang_pred", "left")
    return marked.withColumn("foreign", F.coalesce(F.col("bits") > F.col("_limit"), F.lit(True))).drop("_limit")
