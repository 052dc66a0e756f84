"""Find the units (bytes or words) covered by a window that also starts earlier.

"Earlier" means in a document with a smaller id or, where asked for, at an
earlier start of the same document.  Windows are judged on the input.

1. Anchors: short windows at positions whose residue lies in a difference set.
   Two equal long windows always share an aligned anchor, so a long window can
   only repeat where one of its anchors does.  This settles most of the corpus.
2. Stretches: runs of suspect windows are cut where the content says so, and
   whole stretches are compared.  All but the first copy of a stretch is known
   to repeat and takes no further part; the first copy stands in for it.
3. The long windows that are left are compared one by one.

Each step compares one range of fingerprints per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm import blocks as B
from tallyspark.llm.fingerprints import DIFFERENCE_SETS, run_fingerprints, window_fingerprints, within
from tallyspark.session import checkpoint_root

STRETCH = 32


def is_in(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


@dataclass(frozen=True)
class Search:
    """``units(texts)`` gives a value per unit and the unit count at each text's end.

    ``anchor_bits`` of an anchor's fingerprint are compared: enough for few
    chance matches, which cost time but change no result.
    """

    units: Callable[[B.Texts], tuple[np.ndarray, np.ndarray]]
    length: int
    within_document: bool
    anchor_bits: int = 64

    @property
    def period(self) -> int:
        return max((p for p in DIFFERENCE_SETS if p <= 0.6 * self.length), default=1)

    def anchors(self, values: np.ndarray, ends: np.ndarray):
        period, short = self.period, self.length - self.period + 1
        residues = np.zeros(period, bool)
        residues[list(DIFFERENCE_SETS.get(period, (0,)))] = True
        chosen = np.resize(residues, len(values)) & within(ends, len(values), short)
        low = np.uint64(64 - self.anchor_bits)
        return np.flatnonzero(chosen), window_fingerprints(values, short, chosen) >> low << low

    def suspects(self, values: np.ndarray, ends: np.ndarray, repeated: np.ndarray):
        """Starts of long windows that hold a repeated anchor, and their fingerprints."""
        at, prints = self.anchors(values, ends)
        kinds, counts = np.unique(prints, return_counts=True)
        hits = np.zeros(len(values) + self.period + 1, np.int32)
        hits[at[is_in(prints, kinds[(repeated > 0) | (counts > 1)])] + 1] = 1
        np.cumsum(hits, out=hits)
        chosen = (hits[self.period:-1] > hits[:-self.period - 1]) & within(ends, len(values), self.length)
        del hits
        return np.flatnonzero(chosen).astype(np.int32), window_fingerprints(values, self.length, chosen)

    def stretches(self, starts: np.ndarray, prints: np.ndarray):
        """Runs of consecutive suspects between two content-defined cuts: the
        first suspect of each and of the next, and the fingerprint of all their windows."""
        cuts = np.flatnonzero(prints < np.uint64(2 ** 64 // STRETCH))
        first, last = cuts[:-1], cuts[1:]
        whole = starts[last] - starts[first] == last - first
        first, last = first[whole], last[whole]
        return first, last, run_fingerprints(prints, first, last)

    def again(self, starts, prints, ends, earlier) -> np.ndarray:
        """Which prints also occur earlier, in this part or (``earlier``) in others."""
        order = np.argsort(prints, kind="stable")
        new = np.ones(len(order), bool)
        ranked = prints[order]
        np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
        del ranked
        kind = np.cumsum(new, dtype=np.int32)
        kind -= 1
        if self.within_document:
            found = ~new
        else:
            text = np.searchsorted(ends, starts, side="right").astype(np.int32)[order]
            found = text != text[new][kind]
        found |= earlier[kind] > 0
        out = np.empty(len(order), bool)
        out[order] = found
        return out

    def known(self, ends, starts, prints, stretches) -> np.ndarray:
        """Which suspects lie in a stretch that also occurs earlier."""
        first, last, text = self.stretches(starts, prints)
        again = self.again(starts[first], text, ends, stretches)
        steps = np.zeros(len(starts) + 1, np.int8)
        steps[first[again]] += 1
        steps[last[again]] -= 1
        return np.cumsum(steps[:-1], dtype=np.int8) > 0

    def covered(self, values, ends, repeated, stretches, windows) -> np.ndarray:
        """Whether each unit lies in a window that also starts earlier."""
        starts, prints = self.suspects(values, ends, repeated)
        again = self.known(ends, starts, prints, stretches)
        left = ~again
        again[left] = self.again(starts[left], prints[left], ends, windows)
        steps = np.zeros(len(values) + 1, np.int32)
        steps[starts[again]] += 1
        steps[starts[again] + self.length] -= 1
        return np.cumsum(steps[:-1]) > 0


def mark_repeats(blocks: B.Blocks, search: Search,
                 result: Callable[[B.Texts, np.ndarray], pa.Table], schema) -> DataFrame:
    """Run ``result(texts, covered)`` for every part of the blocks."""
    checkpoint_root(blocks.table.sparkSession)
    search = Search(search.units, search.length, search.within_document,
                    min(64, blocks.n_bytes.bit_length() + 10))

    def first_ids(texts: B.Texts, ends, starts, prints) -> tuple[np.ndarray, np.ndarray]:
        kinds, first = np.unique(prints, return_index=True)
        return kinds, texts.ids[np.searchsorted(ends, starts[first], side="right")]

    def anchors(texts: B.Texts) -> tuple[np.ndarray, None]:
        return np.unique(search.anchors(*search.units(texts))[1]), None

    def stretch_keys(texts: B.Texts, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, ends = search.units(texts)
        starts, prints = search.suspects(values, ends, repeated)
        first, _, text = search.stretches(starts, prints)
        return first_ids(texts, ends, starts[first], text)

    def window_keys(texts: B.Texts, repeated, stretches) -> tuple[np.ndarray, np.ndarray]:
        values, ends = search.units(texts)
        starts, prints = search.suspects(values, ends, repeated)
        left = ~search.known(ends, starts, prints, stretches)
        return first_ids(texts, ends, starts[left], prints[left])

    def finish(texts: B.Texts, repeated, stretches, windows) -> pa.Table:
        values, ends = search.units(texts)
        return result(texts, search.covered(values, ends, repeated, stretches, windows))

    anchor_ranges, stretch_ranges, window_ranges = map(blocks.ranges, (0.14, 0.01, 0.1))
    repeated = B.compared(B.sent_keys(blocks, [], anchors, anchor_ranges), B.repeated_elsewhere).checkpoint()
    stretches = B.compared(B.sent_keys(blocks, [repeated], stretch_keys, stretch_ranges),
                           B.first_elsewhere).checkpoint()
    windows = B.compared(B.sent_keys(blocks, [repeated, stretches], window_keys, window_ranges), B.first_elsewhere)
    return B.with_answers(blocks, [repeated, stretches, windows], finish, schema)
