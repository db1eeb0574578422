"""Texts as runs between spaces, runs as words, and words as token ids, in flat arrays.

Most of a text repeats words that were met before. A tokenizer therefore sees each distinct
word once; everything else is array work on the numbers of runs and words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 1_000_000   # words that a worker keeps from one slice of texts to the next


def take_lists(values: np.ndarray, stops: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``which``, one after another, and where they stop. List i is
    ``values[stops[i]:stops[i + 1]]``, in the result as in the arguments."""
    starts = stops[which]
    sizes = stops[which + 1] - starts
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends


def space_runs(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct runs, number of every run of every text, where the texts stop): the texts
    cut at single spaces."""
    cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    runs = cut.flatten().dictionary_encode()
    stops = np.concatenate(([0], np.cumsum(pc.list_value_length(cut).to_numpy())))
    return runs.dictionary.to_numpy(zero_copy_only=False).tolist(), runs.indices.to_numpy().astype("i8"), stops


class WordIds:
    """Token ids of words; ``encode`` gives those of new ones, in one array, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, Sequence[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.stops = np.empty(0, "<u4"), np.zeros(1, "i8")

    def forget_if_many(self) -> None:
        if len(self.number) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self.forget()

    def numbers(self, words: list[str]) -> np.ndarray:
        """A number for each word, the same for equal ones until they are forgotten."""
        new = list(set(words) - self.number.keys())
        if new:
            ids, sizes = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.stops = np.concatenate((self.stops, self.stops[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, ids))
        return np.fromiter(map(self.number.__getitem__, words), "i8", len(words))

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words, one after another, and where each word's stop."""
        return take_lists(self.ids, self.stops, numbers)
