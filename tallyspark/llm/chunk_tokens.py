"""Token ids of texts, put together from the ids of their chunks.

A tokenizer that never joins two words gives a text the ids of its chunks, one
after another.  Most chunks occur again and again, so each worker asks the
tokenizer's library about a chunk once and looks it up from then on.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, repeat

import numpy as np

MOST_CHUNKS = 600_000
Encoded = tuple[list[str], np.ndarray, np.ndarray]  # and two more arrays for each further kind of ids


def flat(chunks: list[str], found: Iterable[list[int]]) -> Encoded:
    """One list of ids per chunk, as ``ChunkTokens`` takes them."""
    found = list(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return chunks, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which would walk through millions of
    chunks again and again; lists of texts and numbers have no cycles."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class ChunkTokens:
    """``encode(chunks)`` gives the chunks in any order, all their ids in that
    order, and how many ids each has.  With several ``kinds`` of ids, these two come
    once for each, here and in the results, so that a chunk is looked up only once.

    About ``most_chunks`` chunks are remembered between calls; beyond them all
    are forgotten and learned again, which changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], most_chunks: int = MOST_CHUNKS, kinds: int = 1):
        self.encode, self.most_chunks, self.kinds = encode, most_chunks, kinds
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.known = [(np.empty(0, np.int32), np.zeros(1, np.int64))] * self.kinds

    def learn(self, chunks: list[str]) -> None:
        chunks, *found = self.encode(chunks)
        self.number.update(zip(chunks, range(len(self.number), len(self.number) + len(chunks))))
        self.known = [(np.concatenate([ids, more]), np.concatenate([ends, ends[-1] + np.cumsum(sizes)]))
                      for (ids, ends), more, sizes in zip(self.known, found[::2], found[1::2])]

    @no_cycle_search()
    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, ...]:
        """The ids of all texts, given as lists of chunks, and each text's end among them."""
        if len(self.number) > self.most_chunks:
            self.forget()
        chunks = list(chain.from_iterable(texts))
        chunk = np.fromiter(map(self.number.get, chunks, repeat(-1)), np.int64, len(chunks))
        new = np.flatnonzero(chunk < 0)
        if len(new):
            missing = [chunks[k] for k in new.tolist()]
            self.learn(list(set(missing)))
            chunk[new] = np.fromiter(map(self.number.__getitem__, missing), np.int64, len(new))
        last, found = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))), []
        for ids, ends in self.known:
            first, size = ends[chunk], ends[chunk + 1] - ends[chunk]
            stops = np.concatenate([[0], np.cumsum(size)])
            at = np.repeat(first - stops[:-1], size) + np.arange(stops[-1])
            found += [ids[at], stops[last]]
        return tuple(found)


def slices(texts: list[str | None], most_characters: int = 1_000_000) -> Iterable[slice]:
    """Runs of texts of about ``most_characters`` together, to bound what is held at once."""
    start = held = 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= most_characters:
            yield slice(start, k + 1)
            start, held = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
