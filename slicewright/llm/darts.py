"""Weighted MinHash signatures by throwing darts, and the shingles they sketch.

A text is the multiset of its five-word shingles; a shingle used w times weighs
w. Every shingle owns a region as wide as its weight on a plane whose other axis
is rank, and hashes throw darts into the region, one unit of area getting one
dart on average. Each dart belongs to one coordinate of the signature, and a
coordinate keeps its dart of lowest rank. Two texts agree on a coordinate with
the probability of their weighted Jaccard similarity. Ranks are searched upwards
in cells until every coordinate has a dart, so long texts need a part of a dart
per shingle instead of one hash per coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
COORDINATES = 100
BAND_ROWS = 4  # 25 bands: two texts of similarity 0.8 share none once in 500,000 times
_CHUNK_CHARS = 3_000_000
_MEMO_WORDS = 400_000
_MEMO_CHARS = 40  # longer words are rare and hashed anew
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread hash of 64-bit integers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash

        h = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(word) <= _MEMO_CHARS:
            self[word] = h
        return h


_WORDS = _WordHashes()


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Slices of ``texts`` that are small enough to be worked on at once."""
    start, chars = 0, 0
    for at, text in enumerate(texts):
        chars += len(text or "")
        if chars >= _CHUNK_CHARS:
            yield start, at + 1
            start, chars = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit pieces of all shingles' regions, and the text each belongs to.

    A shingle used w times gives w different pieces, so the sizes of sets of
    pieces add up like weights. Words are lower-cased and divided by white
    space; a text of fewer than five words is one shingle, an empty one none.
    """
    if len(_WORDS) > _MEMO_WORDS:
        _WORDS.clear()
    rows = []
    for text in texts:
        words = (text or "").lower().split()
        if 0 < len(words) < SHINGLE_WORDS:
            words += [""] * (SHINGLE_WORDS - len(words))
        rows.append(np.fromiter(map(_WORDS.__getitem__, words), _U, len(words)))
    lengths = np.array([len(r) for r in rows])
    words = np.concatenate(rows) if rows else np.empty(0, _U)
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, _U), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    n = len(words) - SHINGLE_WORDS + 1
    shingles = words[:n].copy()
    for j in range(1, SHINGLE_WORDS):
        shingles = _mix(shingles) + words[j:n + j]
    inside = owner[:n] == owner[SHINGLE_WORDS - 1:]
    shingles, owner = _mix(shingles[inside]), owner[:n][inside]
    order = np.argsort(_mix(shingles + _mix(owner.astype(_U))))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(shingles))
    use = at - np.maximum.accumulate(np.where(new, at, 0))
    return _mix(shingles + use.astype(_U) * _U(0x9E3779B97F4A7C15)), owner


def _dart_limits(area: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2... darts in a cell."""
    counts = np.arange(int(area + 12 * np.sqrt(area) + 12))
    logs = counts * np.log(area) - area - np.cumsum(np.log(np.maximum(counts, 1)))
    return np.cumsum(np.exp(logs))


def signatures(pieces: np.ndarray, owner: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` hashes per text; rows of texts without pieces are 0."""
    lowest = np.full(texts * coordinates, np.inf)
    found = np.zeros(texts * coordinates, _U)
    low, high, cell = 0.0, 0.25, 0
    while len(pieces):
        cell += 1
        draw = _mix(pieces ^ _mix(np.array([cell], _U)))
        darts = np.searchsorted(_dart_limits(high - low), (draw >> _U(11)) * 2.0**-53, side="right")
        thrown = np.repeat(draw, darts)
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        place = _mix(thrown + (number + 1).astype(_U) * _U(0xD1342543DE82EF95))
        rank = low + (high - low) * ((place >> _U(11)) * 2.0**-53)
        name = _mix(place ^ _U(0xA0761D6478BD642F))
        slot = np.repeat(owner, darts) * coordinates + (name % _U(coordinates)).astype(np.int64)
        np.minimum.at(lowest, slot, rank)
        first = rank == lowest[slot]
        found[slot[first]] = name[first]
        open_texts = np.isinf(lowest).reshape(texts, coordinates).any(axis=1)
        still = open_texts[owner]
        pieces, owner = pieces[still], owner[still]
        low, high = high, high * 2
    return found.reshape(texts, coordinates)


def band_hashes(found: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of ``rows`` coordinates, different from band to band."""
    bands = found.reshape(len(found), -1, rows)
    out = np.broadcast_to(np.arange(bands.shape[1], dtype=_U), bands.shape[:2]).copy()
    for j in range(rows):
        out = _mix(out) + bands[:, :, j]
    return _mix(out).view(np.int64)
