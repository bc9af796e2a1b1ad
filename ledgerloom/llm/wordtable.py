"""Work done once per distinct word, for use inside tasks.

Tokenizers spend their time on words that keep coming back. A ``WordTable``
remembers what was computed for each word as flat arrays, so that whole
columns of texts are put together with numpy instead of word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import count, islice

import numpy as np

# A word takes the white space before it. Texts are cut only between a
# character that is no white space and a space, line feed or tab: there,
# neither byte-level nor piece tokenizers put two sides into one token.
WORD = re.compile(r"\s*\S+(?:[^\S \n\t]\s*\S*)*|\s+")

Column = tuple[np.ndarray, np.ndarray]  # values end to end, number of values per word


class _Ragged:
    """Lists of values, stored end to end."""

    def __init__(self, dtype: np.dtype):
        self.values, self.first, self.rows = np.zeros(1024, dtype), np.zeros(1024, np.int64), 0

    @staticmethod
    def _room(held: np.ndarray, needed: int) -> np.ndarray:
        if needed <= len(held):
            return held
        larger = np.zeros(max(needed, 2 * len(held)), held.dtype)
        larger[: len(held)] = held
        return larger

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        end, rows = self.first[self.rows], self.rows + len(sizes)
        self.values = self._room(self.values, end + len(values))
        self.values[end : end + len(values)] = values
        self.first = self._room(self.first, rows + 1)
        self.first[self.rows + 1 : rows + 1] = end + np.cumsum(sizes)
        self.rows = rows

    def take(self, rows: np.ndarray) -> Column:
        start = self.first[rows]
        sizes = self.first[rows + 1] - start
        upto = np.cumsum(sizes)
        total = int(upto[-1]) if len(upto) else 0
        return self.values[np.arange(total) + np.repeat(start - upto + sizes, sizes)], sizes


def reordered(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Column:
    """The lists of values in the order of ``rows``."""
    held = _Ragged(values.dtype)
    held.extend(values, sizes)
    return held.take(rows)


class WordTable:
    """What ``work`` gives for each distinct word.

    ``work`` takes new words and returns one ``Column`` per entry of
    ``dtypes``. Beyond ``limit`` words the later half is forgotten: frequent
    words come early, and a forgotten one is only computed again.
    """

    def __init__(self, work: Callable[[list], Sequence[Column]], dtypes: Sequence[type], limit: int = 500_000):
        self.work, self.limit = work, limit
        self.columns = [_Ragged(np.dtype(t)) for t in dtypes]
        self._keep([])

    def _keep(self, words: Iterable[Hashable]) -> None:
        self.number = defaultdict(count().__next__)  # gives new words the next number
        for _ in map(self.number.__getitem__, words):
            pass

    def rows(self, words: list) -> np.ndarray:
        """The row of every word; ``take`` reads them until the next call."""
        known = len(self.number)
        if known > self.limit:
            known = self.limit // 2
            self._keep(list(islice(self.number, known)))
            for column in self.columns:
                column.rows = known
        rows = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.number), len(self.number) - known))[::-1]
        if new:
            for column, (values, sizes) in zip(self.columns, self.work(new)):
                column.extend(values, sizes)
        return rows

    def take(self, column: int, rows: np.ndarray) -> Column:
        """The values that ``column`` holds for ``rows``, and their number per row."""
        return self.columns[column].take(rows)


def per_text(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sum ``sizes``, one per word, for texts of ``words`` words each."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    end = np.cumsum(words)
    return upto[end] - upto[end - words]
