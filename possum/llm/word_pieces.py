"""Counting word pieces with a longest-match automaton.

The vocabulary is a trie. Where it has no way on, a failure link leads to the state for
what is left after the longest matching pieces are taken off, and the link knows how many
pieces that were. Each letter is thus read once, and only a count is kept. A word's last
letter carries the end-of-word mark, as it does in the vocabulary.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from possum.llm.batches import pieces
from possum.llm.worker_store import WordStore, kept_in_worker


class PieceCounter:
    """Greedy word-piece counts for a vocabulary whose pieces may end in ``end_mark``."""

    def __init__(self, vocabulary: Iterable[str], end_mark: str):
        self.end_mark = end_mark
        self.next: list[dict[str, int]] = [{}]
        complete = [False]
        for piece in vocabulary:
            state = 0
            for letter in self.letters(piece):
                if letter not in self.next[state]:
                    self.next[state][letter] = len(self.next)
                    self.next.append({})
                    complete.append(False)
                state = self.next[state][letter]
            complete[state] = state > 0
        # Failure links by depth: (state after, pieces taken off); None if no piece fits.
        self.fail: list[int | None] = [None] * len(self.next)
        self.taken = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, state in self.next[parent].items():
                queue.append(state)
                if complete[state]:
                    self.fail[state], self.taken[state] = 0, 1
                    continue
                at, taken = self.fail[parent], self.taken[parent]
                while at is not None and letter not in self.next[at]:
                    taken += self.taken[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[state], self.taken[state] = self.next[at][letter], taken

    def letters(self, word: str) -> list[str]:
        if self.end_mark and word.endswith(self.end_mark) and word != self.end_mark:
            word = word[: -len(self.end_mark)]
            return [*word[:-1], word[-1] + self.end_mark]
        return list(word)

    def count(self, word: str) -> int:
        """The number of pieces of ``word``; a word with a part outside the vocabulary is one
        unknown piece."""
        state, n = 0, 0
        for letter in [*word[:-1], word[-1] + self.end_mark]:
            while letter not in self.next[state]:
                if self.fail[state] is None:
                    return 1
                n += self.taken[state]
                state = self.fail[state]
            state = self.next[state][letter]
        while state:
            if self.fail[state] is None:
                return 1
            n += self.taken[state]
            state = self.fail[state]
        return n


def count_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_words and n_pieces for every row of ``docs`` (doc_id, text).

    Words are those of the tokenizer file's own normalizer and splitter, which must drop
    white space; its merges aren't used. Null and empty texts have none."""
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    model = json.loads(settings)["model"]
    vocabulary, end_mark = list(model["vocab"]), model["end_of_word_suffix"] or ""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counter, known = kept_in_worker(
            f"pieces {tokenizer_path}",
            lambda: (Tokenizer.from_str(settings), PieceCounter(vocabulary, end_mark), WordStore()),
        )

        def measure(chunk: str) -> tuple[int, int]:
            words = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk)) if chunk else []
            return len(words), sum(counter.count(word) for word, _ in words)

        for piece in pieces(batches, "text"):
            totals = np.zeros((piece.num_rows, 2), np.int64)
            split = [(text or "").replace("\n", " ").split(" ") for text in piece["text"].to_pylist()]
            known.update((chunk, measure(chunk)) for chunk in known.missing(set().union(*split)))
            for row, chunks in enumerate(split):
                totals[row] = np.sum([known[chunk] for chunk in chunks], axis=0)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["doc_id", "n_words", "n_pieces"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
