"""A table of distinct words, so that a tokenizer sees each word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_WORDS = 500_000
IDS = pa.list_(pa.int32())


class WordTable:
    """Words with their ids, kept between the batches of a process.

    ``encode`` gives the ids of words that the table lacks. A table of ``most``
    words starts anew, which bounds its memory and never changes a result.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self.words, self.ids = pa.array([], pa.string()), pa.array([], IDS)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of every word, by its position."""
        table = words.dictionary_encode()
        if len(self.words) + len(table.dictionary) > self.most:
            self.words, self.ids = self.words[:0], self.ids[:0]
        place = pc.index_in(table.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        fresh = np.flatnonzero(place < 0)
        if len(fresh):
            place[fresh] = len(self.words) + np.arange(len(fresh))
            words = table.dictionary.take(pa.array(fresh))
            self.words = pa.concat_arrays([self.words, words])
            self.ids = pa.concat_arrays([self.ids, self.encode(words).cast(IDS)])
        return self.ids.take(pa.array(place).take(table.indices))

    def ids_of_rows(self, rows: pa.ListArray) -> pa.ListArray:
        """The ids of all words of every row, joined."""
        ids = self.ids_of(rows.flatten())
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        bounds = np.append(0, np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), ids.flatten())


def filled(words: pa.ListArray, split: Callable[[int], list[str]]) -> pa.ListArray:
    """``words`` with ``split(row)`` in place of each NULL."""
    parts, at = [], 0
    for row in np.flatnonzero(words.is_null().to_numpy(zero_copy_only=False)).tolist():
        parts += [words[at:row], pa.array([split(row)], words.type)]
        at = row + 1
    return pa.concat_arrays([*parts, words[at:]])
