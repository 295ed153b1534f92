"""Vectorised splitting of texts into words, and 64-bit hashes of words and word sequences."""

from __future__ import annotations

import functools

import numpy as np

PIECE = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

#: Bytes that end a word when only white space does (space and U+0009 to U+000D).
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False

#: Bytes of lower-case letters, digits and all non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if LETTERS[b] else 32 for b in range(256))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@functools.cache
def _letters() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def word_hashes(text: bytes, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (byte offsets) and hash of each maximal run of ``inside`` bytes.

    Long texts are hashed piece by piece, cut between words, so that memory stays a small
    multiple of the text.
    """
    data = np.frombuffer(text, np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):
            gaps = np.flatnonzero(~inside[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and inside[data[end]]:
                    end += 1
        piece = data[at:end]
        edges = np.flatnonzero(np.diff(np.pad(inside[piece], 1).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(max(PIECE, 1 << (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_letters()[piece] * up[:len(piece)], out=sums[1:])
        parts.append((starts + at, ends + at, mixed((sums[ends] - sums[starts]) * down[starts])))
        at = end
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; empty if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + words[j:j + count]
    return mixed(total)


def shingles(text: bytes, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``n`` words, case and punctuation aside.

    A text of one to ``n - 1`` words counts as a single run; one without words has none.
    """
    words = word_hashes(text.translate(NORMAL), LETTERS)[2]
    return np.unique(sequence_hashes(words, min(n, max(1, len(words)))))
