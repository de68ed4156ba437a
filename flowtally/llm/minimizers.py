"""Assign a content-defined anchor to every sliding byte window of a text.

The anchor is the window's minimizer: the substring of about half the window length with the
smallest hash. Identical windows have the same anchor at the same offset, and adjacent windows
usually share an anchor, so a text has about one anchor per quarter window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of ``width`` consecutive windows from ``start`` sharing the ``anchor`` at ``place``."""

    anchor: np.ndarray
    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(*(column[indices] for column in self))


def _hash(words: list[np.ndarray]) -> np.ndarray:
    hashes = words[0] * _HASH_MULTIPLIER
    for word in words[1:]:
        hashes ^= hashes >> np.uint64(32)
        hashes += word
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes. ``length`` must be at least 16."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return self.length // 16 * 8

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor_bytes

    @property
    def frame_bytes(self) -> int:
        """Size of a frame: the byte range around an anchor that its windows can cover."""
        return self.reach + self.length

    def _runs_in(self, data: np.ndarray, offset: int) -> np.ndarray:
        data = data[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        n_candidates = len(data) - self.anchor_bytes + 1
        hashes = _hash(
            [words[i : i + n_candidates] for i in range(0, self.anchor_bytes, 8)]
        )
        minima = hashes & ~_POSITION_MASK | np.arange(n_candidates, dtype=np.uint64)
        span = 1
        while span <= self.reach:
            stride = min(span, self.reach + 1 - span)
            minima = np.minimum(minima[:-stride], minima[stride:])
            span = span + stride
        bounds = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        positions = (minima[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        anchors = hashes[positions].view(np.int64)
        return np.stack(
            [anchors, offset + positions, offset + bounds[:-1], offset + bounds[1:]]
        )

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Runs:
        """Assign each window in ``data`` to exactly one run, skipping those that span texts."""
        batch_starts = range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH)
        batch_runs = [
            np.empty((4, 0), np.int64),
            *(self._runs_in(data, offset) for offset in batch_starts),
        ]
        anchor, position, start, end = np.concatenate(batch_runs, axis=1)
        text_index = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(position, offsets))
        )
        start = np.maximum(start, offsets[text_index])
        width = np.minimum(end, offsets[text_index + 1] - self.length + 1) - start
        # Minimizer hashes are biased towards small values; rehash to distribute them uniformly.
        anchor = (anchor ^ anchor >> 32) * _HASH_MULTIPLIER.view(np.int64)
        return Runs(anchor, text_index, position, start, width).take(
            np.flatnonzero(width > 0)
        )

    def frames(self, data: np.ndarray, runs: Runs) -> np.ndarray:
        """Extract one frame per run, zeroing bytes outside the run's windows."""
        frames = sliding_window_view(np.pad(data, self.reach), self.frame_bytes)[
            runs.place
        ]
        starts = runs.start - runs.place + self.reach
        suffix_masks = np.triu(
            np.ones((self.frame_bytes + 1, self.frame_bytes), np.uint8)
        )
        frames *= (
            suffix_masks[starts] - suffix_masks[starts + runs.width - 1 + self.length]
        )
        return frames

    def anchor_hashes(self, frames: np.ndarray) -> np.ndarray:
        """Hash the anchor bytes of each frame."""
        return _hash(list(frames[:, self.reach : self.length].copy().view("<u8").T))
