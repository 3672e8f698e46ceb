"""Token files, encoding, Huffman codes and word-piece counts."""

from __future__ import annotations

import heapq
import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from possum.llm import token_files
from possum.llm.huffman import Code, code_lengths
from possum.llm.tokens import KEPT_BYTES, TextEncoder
from possum.llm.word_pieces import PieceCounter, count_pieces
from tests.llm.cases import ROWS, documents

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with everything that could make a word depend on its neighbours.
TRICKY = [
    "a<|endoftext|>b <|STARTOFTEXT|> x y\x1cz é ́a\tÀ'S it's I'M\r\n 12 ΑΣ ΑΣ. İ. ǅ ½, ab.. ab,. a. . , ., カ゛ 한글 ㅎㅏㄴ.",
    "The END. the end, THE", "", None, ". ,", "\U00010D50. \U0001F600",
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder, library = TextEncoder(path), Tokenizer.from_file(path)
    pick = random.Random(3)
    signs = ["a", "b", " ", " ", "'s", "\n", "\t", ".", "1", "\u3000", "\x01", "é", "Σ", "<|endoftext|>", "H\u0331"]
    texts = TRICKY + ["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(3_000)]
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts), 2)
        for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert own.tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_straight_to_the_model(file, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder, library, pick, slow = TextEncoder(path), Tokenizer.from_file(path), random.Random(4), []
    words = ["".join(pick.choices("abcdeinorstABÉßñüÿÆ", k=pick.randint(1, 14))) for _ in range(3_000)]
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: slow.extend(texts) or whole(texts))
    ids, _ = encoder.encode(pa.array([" ".join([*words, "it.", "中1"])]))
    assert ids.tolist() == library.encode(" ".join([*words, "it.", "中1"]), add_special_tokens=False).ids
    assert 0 < sum(map(len, slow)) < 20


def test_an_encoder_keeps_few_bytes():
    encoder = TextEncoder(WORD_FILE)
    ids, sizes = encoder.encode(pa.array([" ".join(f"w{i}" for i in range(1_000_000)), "a b"]))
    assert len(ids) == sizes.sum() and encoder.kept_bytes <= KEPT_BYTES
    encoder.encode(pa.array(["a b"]))
    assert 0 < encoder.kept_bytes <= KEPT_BYTES


def test_token_files_give_every_text_back_in_order(spark):
    rows = ROWS + [(50 - i, text, "en", "t") for i, text in enumerate(TRICKY)]
    path = os.path.join(tempfile.mkdtemp(prefix="possum-tokens-"), "out")
    token_files.write_token_files(documents(spark, rows).repartition(3), path, WORD_FILE, 2)
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(WORD_FILE)
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in read) == sorted(ids(r[1]) for r in rows)
    places = [r.doc_id for r in read]
    assert places == sorted(places, key=lambda i: (i is not None, i))
    assert [r.start for r in read] == (np.cumsum([r.n_tokens for r in read]) - [r.n_tokens for r in read]).tolist()


@pytest.mark.parametrize("symbols,limit", [(1, 16), (2, 16), (5, 3), (300, 9), (300, 20), (40_000, 17)])
def test_codes_are_short_and_round_trip(symbols, limit):
    pick = np.random.default_rng(symbols)
    counts = pick.zipf(1.3, symbols) % 100_000 + 1
    lengths = code_lengths(counts, limit)
    assert lengths.min() > 0 and lengths.max() <= limit and (2.0 ** -lengths.astype(float)).sum() <= 1
    if limit == 20:  # no limit in effect: as short as plain Huffman codes
        heap, bits = sorted(counts.tolist()), 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            bits += both
            heapq.heappush(heap, both)
        assert (counts * lengths).sum() == bits
    code = Code(lengths)
    for n in (0, 1, 255, 256, 257, 20_000):
        ids = pick.integers(0, symbols, n)
        bits, starts = code.encode(ids)
        assert (code.decode(bits, starts, n) == ids).all()


def greedy(vocabulary: set[str], word: str, mark: str) -> int:
    letters, at, n = [*word[:-1], word[-1] + mark], 0, 0
    while at < len(letters):
        at = next((end for end in range(len(letters), at, -1) if "".join(letters[at:end]) in vocabulary), None)
        if at is None:
            return 1
        n += 1
    return n


@pytest.mark.parametrize("mark", ["", "</w>"])
def test_the_automaton_counts_like_a_greedy_search(mark):
    pick = random.Random(1)
    for _ in range(200):
        part = lambda n: "".join(pick.choice("abc") for _ in range(pick.randint(1, n)))
        vocabulary = {part(5) + pick.choice([mark, ""]) for _ in range(pick.randint(1, 25))}
        counter = PieceCounter(vocabulary, mark)
        for _ in range(40):
            word = part(12)
            assert counter.count(word) == greedy(vocabulary, word, mark)


def test_piece_counts_of_texts(spark):
    library = Tokenizer.from_file(WORD_FILE)
    vocabulary = set(library.get_vocab())
    rows = [(i, text, "en", "t") for i, text in enumerate(TRICKY)]
    for r in count_pieces(documents(spark, rows), WORD_FILE).collect():
        normal = library.normalizer.normalize_str(TRICKY[r.doc_id] or " ")
        words = [word for word, _ in library.pre_tokenizer.pre_tokenize_str(normal)]
        assert (r.n_words, r.n_pieces) == (len(words), sum(greedy(vocabulary, word, "</w>") for word in words))
