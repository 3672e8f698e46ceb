"""Encoding texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Distinct words in one text for the library.
WORDS_PER_TEXT = 5_000
# Bytes of words and ids that an encoder keeps from call to call.
KEPT_BYTES = 32 << 20
# Written between words. Texts that hold the character go to the library whole.
MARK = "\x01"
# A space beside other white space or at the end after white space, and invisible characters.
UNCLEAR_SPACE = r"[\s\pZ\pC] (?:[\s\pZ\pC]|$)"
# Words of these letters alone are most new words of a text.
LETTERS = "".join(c for c in map(chr, range(ord("A"), 256)) if c.isalpha() and c not in "ªµº")
PLAIN_WORD = f"^ ?[{LETTERS}]+$"


class TextEncoder:
    """Token ids of whole texts as the library gives them, without added special tokens.

    Texts are split at spaces in Arrow, each new word is encoded once, and the ids of the
    texts are gathered from those of the words. A text that can't be split that way, such
    as one with runs of white space where they matter, goes to the library whole."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids("a \n b") == ids("a") + ids("b") == ids(" a b ")
        self.folds_case = ids("Ab") == ids("ab")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = ids(" " + MARK)
        apart = ["a", " b.", self.mark, " c\n\n", self.mark, " d"]
        self.by_word = ids(f"a b. {MARK} c\n\n {MARK} d") == [
            i for part in apart for i in (ids(part) if isinstance(part, str) else part)
        ]
        self.model, self.plain = self.tokenizer.model, self._plain_letters()
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _plain_letters(self) -> dict[int, str] | None:
        """What the model reads for a space and each of LETTERS, if it reads any word of them
        letter by letter as one part; else None."""

        def read(text: str) -> str | None:
            normal = self.tokenizer.normalizer
            text = normal.normalize_str(text) if normal else text
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if self.tokenizer.pre_tokenizer else []
            return parts[0][0] if len(parts) == 1 else None

        table = {letter: read(letter) for letter in LETTERS}
        if None in table.values() or not (read(" a") or "").endswith(table["a"]):
            return None
        table[" "] = read(" a").removesuffix(table["a"])
        words = [LETTERS, f" {LETTERS}", *(f" {a}{b}" for a in LETTERS for b in "aZé")]
        same = all(read(word) == "".join(map(table.get, word)) for word in words)
        return {ord(letter): value for letter, value in table.items()} if same else None

    def _forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, self.width), np.zeros(0, np.int64)

    @property
    def kept_bytes(self) -> int:
        return self.known.nbytes + self.ids.nbytes + self.sizes.nbytes

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), self.width, int(sizes.sum())), sizes

    def _new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for distinct words. Plain ones go straight to the tokenizer's model, which
        takes less than half the time."""
        if not self.plain:
            return self._marked_words(words.to_pylist())
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        read = "\n".join(words.filter(plain).to_pylist()).translate(self.plain).split("\n")
        found = [[token.id for token in self.model.tokenize(word)] for word in read if word]
        sizes = np.array([len(ids) for ids in found], np.int64)
        ids = np.fromiter(chain.from_iterable(found), self.width, int(sizes.sum()))
        plain = plain.to_numpy(zero_copy_only=False)
        others = self._marked_words(words.filter(pa.array(~plain)).to_pylist())
        return in_order([(ids, sizes, np.flatnonzero(plain)), (*others, np.flatnonzero(~plain))])

    def _marked_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, many of which make one text, with MARK between them."""
        ends = range(0, len(words), WORDS_PER_TEXT)
        ids, _ = self._whole([f" {MARK}".join([*words[at : at + WORDS_PER_TEXT], ""]) for at in ends])
        ends = np.flatnonzero(ids == self.mark[-1])
        if len(ends) != len(words):
            return self._whole(words)
        marks = (ends[:, None] - np.arange(len(self.mark))).ravel()
        return np.delete(ids, marks), np.diff(ends, prepend=-1) - len(self.mark)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each of the distinct ``words`` where its own start and how many they are."""
        place = pc.index_in(words, value_set=self.known)
        at = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        if place.null_count:
            new = words.filter(pc.is_null(place))
            ids, sizes = self._new_words(new)
            at[pc.is_null(place).to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return self.ids, (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words of ``texts``, each with the space before it, and how many each text has."""
        if self.drops_space:
            texts = pc.replace_substring(texts, "\n", " ")
        split = pc.split_pattern(texts, " ")
        words, counts = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        if self.drops_space:
            return pa.DictionaryArray.from_arrays(coded.indices, spaced), counts
        # The first word of a text has no space before it.
        first = np.cumsum(counts) - counts
        codes = coded.indices.to_numpy().copy()
        codes[first] += len(spaced)
        return pa.DictionaryArray.from_arrays(codes, pa.concat_arrays([spaced, coded.dictionary])), counts

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = self._split(texts)
        codes, used = words.indices.to_numpy(), np.zeros(len(words.dictionary), bool)
        used[codes] = True
        distinct, codes = words.dictionary.filter(pa.array(used)), (np.cumsum(used) - 1)[codes]
        if self.folds_case:  # small letters can't change the ids of plain words, so fewer differ
            folded = pc.if_else(pc.string_is_ascii(distinct), pc.ascii_lower(distinct), distinct).dictionary_encode()
            distinct, codes = folded.dictionary, folded.indices.to_numpy()[codes]
        ids, starts, sizes = self._words(distinct)
        starts, lengths = starts[codes], sizes[codes]
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths)
        at += np.arange(len(at))
        return ids[at], np.diff(ends[np.cumsum(counts) - 1], prepend=0) if len(counts) else counts

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, ``end`` after each, and how many each
        text has. Null texts are empty."""
        texts = pc.fill_null(texts, "")
        apart = pa.array(np.full(len(texts), not self.by_word))
        if self.by_word:
            for token in [MARK, *self.special]:
                apart = pc.or_(apart, pc.match_substring(texts, token, ignore_case=self.folds_case))
            if not self.drops_space:
                apart = pc.or_(apart, pc.match_substring_regex(texts, UNCLEAR_SPACE))
                apart = pc.or_(apart, pc.starts_with(texts, "'"))
        whole = apart.to_numpy(zero_copy_only=False)
        ids, sizes = self._by_word(texts.filter(pc.invert(apart)))
        if self.kept_bytes > KEPT_BYTES:
            self._forget()
        if whole.any():
            more, more_sizes = self._whole(texts.filter(apart).to_pylist())
            ids, sizes = in_order([(ids, sizes, np.flatnonzero(~whole)), (more, more_sizes, np.flatnonzero(whole))])
        if end is None:
            return ids, sizes
        return np.insert(ids, np.cumsum(sizes), end), sizes + 1


def in_order(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join arrays of (values, sizes of their runs, place of each run) by the places."""
    place = np.argsort(np.concatenate([p for _, _, p in parts]))
    sizes = np.concatenate([s for _, s, _ in parts])
    starts, lengths = (np.cumsum(sizes) - sizes)[place], sizes[place]
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return np.concatenate([v for v, _, _ in parts])[at + np.arange(len(at))], lengths


def as_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ``ids`` of the given sizes as one binary value each, without copying them."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * np.int32(ids.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
