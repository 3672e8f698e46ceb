"""Word hashes of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + ODD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` in one array, and where each text ends; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts), np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def _folded() -> np.ndarray:
    """ASCII letters in lower case, digits and bytes of other characters as they are; 0 for
    all bytes between words."""
    table = np.arange(256)
    table[ord("A") : ord("Z") + 1] += 32
    word = [chr(b).isalnum() or b > 127 for b in range(256)]
    return np.where(word, table, 0).astype(np.uint8)


FOLDED = _folded()
VALUES = np.append(np.uint64(0), mix(np.arange(1, 256, dtype=np.uint64)))


def span_hashes(letters: np.ndarray, inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each run of ``inside`` bytes is in, and the hash of its ``letters``. Runs end
    with their text, of which ``ends`` has the ends; a letter 0 adds nothing to a hash."""
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    first_bytes = ends[:-1][ends[:-1] < len(letters)]
    starts_here[first_bytes] = inside[first_bytes]
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # The hash of a run is a polynomial of its letters; a running sum gives all at once.
    powers = np.cumprod(np.full(len(letters), ODD))
    total = np.cumsum(VALUES[letters] * powers * inside)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    upto = np.append(before[1:], total[-1])
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    back = np.cumprod(np.full(len(letters), inverse))
    return np.searchsorted(ends, starts, side="right"), mix((upto - before) * back[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which text each word is in, and its hash. Words are runs of ASCII letters and digits
    and of all characters beyond ASCII, compared without regard to A-Z or a-z."""
    raw, ends = text_bytes(texts)
    letters = FOLDED[raw]
    return span_hashes(letters, letters > 0, ends)


def shingle_counts(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words in each text: text, hash, count. A text with
    fewer words, but some, has one run of them all."""
    doc, word = word_hashes(texts)
    n_words = np.bincount(doc, minlength=len(texts))
    runs = word.copy()
    place = np.arange(len(word)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    remaining = np.repeat(n_words, n_words) - place
    for i in range(1, length):
        more = np.flatnonzero(remaining > i)
        runs[more] = mix(runs[more] ^ (word[more + i] * ODD))
    keep = (remaining >= length) | (place == 0)
    doc, runs = doc[keep], runs[keep]
    order = np.lexsort((runs, doc))
    doc, runs = doc[order], runs[order]
    new = np.flatnonzero(np.diff(runs, prepend=~runs[:1]).astype(bool) | np.diff(doc, prepend=-1).astype(bool))
    return doc[new], runs[new], np.diff(np.append(new, len(runs)))
