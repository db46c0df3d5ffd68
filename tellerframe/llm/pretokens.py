"""Split texts into the words that byte-level vocabularies encode one by one.

The words are the matches of the pattern below. Finding them costs more than
anything else in encoding a corpus, so they are found with numpy, by the kinds of
neighbouring characters, for many texts at once.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from tellerframe.llm.words import mix, powers

LETTER, NUMBER, SPACE = 1, 2, 3
BLANK, APOSTROPHE = ord(" "), ord("'")
ONE_LETTER = np.frombuffer("stmd".encode("utf-32-le"), np.uint32)
TWO_LETTERS = [tuple(map(ord, x)) for x in ("re", "ve", "ll")]
KNOWN_WORDS = 2_000_000  # that a Python worker remembers
TOGETHER = 1 << 21  # characters looked at together


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or (0) other."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, every):
            a, b = (x + 0x800 * (x >= 0xD800) for x in (match.start(), match.end() - 1))
            kinds[a:b + 1] = kind
    kinds[0xD800:0xE000] = 0
    return kinds


def word_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where words start in the code points of joined texts; ``rows`` has the start of each text that isn't empty."""
    kind = character_kinds()[points]
    row = np.zeros(len(points) + 1, bool)
    row[rows] = row[-1] = True
    start = row[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]

    # The last character of white space before a word stands alone, or joins the word if it is a blank.
    after = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & ~row[1:-1]) + 1
    start[after - 1] = True
    start[after[points[after - 1] == BLANK]] = False

    # 's and its like: a lone apostrophe that starts a word takes one or two letters.
    quote = np.flatnonzero((points[:-1] == APOSTROPHE) & start[:-1] & start[1:] & (kind[1:] == LETTER) & ~row[1:-1])
    if len(quote):
        first, second = points[quote + 1], points[np.minimum(quote + 2, len(points) - 1)]
        inside = ~row[quote + 2]
        taken = np.where(np.isin(first, ONE_LETTER), 1, 0)
        for a, b in TWO_LETTERS:
            taken[(first == a) & (second == b) & inside] = 2
        quote, taken = quote[taken > 0], taken[taken > 0]
        start[quote + 1] = False
        end = quote + 1 + taken
        start[end[end < len(points)]] = True
    return np.flatnonzero(start)


class WordTable:
    """Ids of texts, word by word; each distinct word is encoded once.

    ``encode`` gives the ids of a list of words. Words are told apart by 64-bit
    hashes. After ``KNOWN_WORDS`` words, new ones are no longer kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _with(self, hashes: np.ndarray, words: list[str]) -> tuple[np.ndarray, ...]:
        """The table with more words; it stays sorted by hash."""
        found = self.encode(words)
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))
        at = np.searchsorted(self.hashes, hashes)
        first = len(self.ids) + np.cumsum(count) - count
        return np.insert(self.hashes, at, hashes), np.insert(self.first, at, first), np.insert(self.count, at, count), np.concatenate([self.ids, ids])

    def texts_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        at = 0
        while at < len(texts):
            end, total = at + 1, len(texts[at])
            while end < len(texts) and total + len(texts[end]) <= TOGETHER:
                total += len(texts[end])
                end += 1
            joined, bounds = "".join(texts[at:end]), np.concatenate([[0], np.cumsum([len(t) for t in texts[at:end]])])
            at = end
            if not joined:
                yield from (np.zeros(0, np.uint32) for _ in bounds[1:])
                continue
            points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            starts = word_starts(points, np.unique(bounds[:-1][np.diff(bounds) > 0]))
            ends = np.append(starts[1:], len(points))
            up, down = powers(1 << max(21, len(points).bit_length()))
            summed = np.zeros(len(points) + 1, np.uint64)
            np.cumsum((points + np.uint64(0x9E37)) * up[:len(points)], out=summed[1:])
            distinct, example, word = np.unique(mix((summed[ends] - summed[starts]) * down[starts]), return_index=True, return_inverse=True)

            place = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
            fresh = self.hashes[place] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
            table = self.hashes, self.first, self.count, self.ids
            if fresh.any():
                table = self._with(distinct[fresh], [joined[a:b] for a, b in zip(starts[example[fresh]].tolist(), ends[example[fresh]].tolist())])
                if len(table[0]) <= KNOWN_WORDS:
                    self.hashes, self.first, self.count, self.ids = table
                place = np.searchsorted(table[0], distinct)
            first, count = table[1][place][word], table[2][place][word]
            before = np.concatenate([[0], np.cumsum(count)])
            ids = table[3][np.repeat(first - before[:-1], count) + np.arange(before[-1])]
            cuts = before[np.searchsorted(starts, bounds)]
            yield from (ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))
