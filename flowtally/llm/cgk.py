"""Edit-distance search over word sequences, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances if a random bit derived from the step and symbol is
set. Two walks diverge after an edit but soon resynchronise, so a small edit distance gives a small
Hamming distance. Each hash table indexes one length bucket of items by a few sampled embedding
positions and is probed with every window of that length. Tables are added until the target recall
is reached.

Symbols are word bigrams, because single words are too common to distinguish windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowtally.llm.batches import lengths_to_offsets, concat_ranges, runs

OOV_WORD_ID = -1

_SAMPLED_POSITIONS = 3
_PROBES = 1000
_KEY_MULTIPLIER = 0x2545F4914F6CDD1D


def cgk_walk(
    symbols: np.ndarray, positions: np.ndarray, step_seeds: np.ndarray
) -> np.ndarray:
    """Run one CGK step per seed from each of ``positions`` and return the final positions."""
    for step_seed in step_seeds:
        positions = positions + (symbols[positions] * step_seed < 0)
    return positions


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' bit-parallel dynamic programming algorithm, which is exact.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Standard notation: vp/vn and hp/hn mark vertical and horizontal deltas of +1/-1,
    # and d0 marks diagonal deltas of 0.
    vp = full_mask
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        xv = match_masks.get(word, 0) | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _SymbolStream:
    """Concatenated sequences as 1-based bigram IDs, with an inverted index of the items' bigrams."""

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, bigrams: pa.Array, padding: int
    ):
        self.offsets = lengths_to_offsets(lengths)
        self.foreign = len(bigrams) + 1
        self.symbols = np.full(len(words) + padding, self.foreign)
        bigram_indices = (
            pc.index_in(_encode_bigrams(words), bigrams)
            .fill_null(len(bigrams))
            .to_numpy()
        )
        self.symbols[: len(bigram_indices)] = bigram_indices + 1
        self.symbols[self.offsets[1:] - 1] = self.foreign
        known_positions = np.flatnonzero(self.symbols != self.foreign)
        self._places = known_positions[np.argsort(self.symbols[known_positions])]
        self._bounds = lengths_to_offsets(
            np.bincount(self.symbols[known_positions], minlength=self.foreign)
        )

    def places(self, symbols: np.ndarray) -> np.ndarray:
        starts = self._bounds[symbols]
        return self._places[concat_ranges(starts, self._bounds[symbols + 1] - starts)]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _encode_bigrams(words: np.ndarray) -> np.ndarray:
    return (words[:-1].astype(np.int64) << 32) + words[1:]


def _keys(
    stream: _SymbolStream, positions: np.ndarray, seed_segments: Sequence[np.ndarray]
):
    """Walk from the first sampled position to the last; return the hash keys and final positions."""
    keys = stream.symbols[positions]
    for step_seeds in seed_segments:
        positions = cgk_walk(stream.symbols, positions, step_seeds)
        keys = keys * _KEY_MULTIPLIER + stream.symbols[positions]
    return keys, positions


class _LshTable:
    """LSH table for one length bucket, with its own embedding and sampled positions."""

    def __init__(
        self, items: _SymbolStream, item_ids: np.ndarray, rng: np.random.Generator
    ):
        starts = items.offsets[item_ids]
        ends = items.offsets[item_ids + 1]
        num_steps = 2 * int((ends - starts).min() - 1)
        step_seeds = rng.integers(-(2**63), 2**63, num_steps) | 1
        # Stratify the sampled positions across the embedding so they rarely hit the same symbol.
        samples = np.arange(_SAMPLED_POSITIONS) + rng.random(_SAMPLED_POSITIONS)
        prefix_seeds, *self._legs, _ = np.split(
            step_seeds, (samples * num_steps / _SAMPLED_POSITIONS).astype(int)
        )
        anchors = cgk_walk(items.symbols, starts, prefix_seeds)
        keys, final_positions = _keys(items, anchors, self._legs)
        in_bounds = np.flatnonzero(final_positions < ends - 1)
        entries = in_bounds[np.argsort(keys[in_bounds])]
        self.items = item_ids[entries]
        self._keys = keys[entries]
        self._leads = (anchors - starts)[entries]
        self._first_symbols = np.unique(items.symbols[anchors[entries]])

    def collisions(self, stream: _SymbolStream) -> np.ndarray:
        """Return stacked item, sequence and start arrays for windows that share an item's hash key.

        The rest of a walk depends only on its current step and position, so windows that reach the
        same word at the first sampled position share a single walk from there.
        """
        anchors = stream.places(self._first_symbols)
        keys, _ = _keys(stream, anchors, self._legs)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        entries = concat_ranges(bucket_starts, counts)
        anchors = np.repeat(anchors, counts)
        starts = anchors - self._leads[entries]
        return np.stack([self.items[entries], stream.owners(anchors), starts])


class Match(NamedTuple):
    """A match of ``item`` in ``sequence``, with its edit ``distance`` and ``end`` offset."""

    sequence: int
    item: int
    distance: int
    end: int


class EditIndex:
    """Fuzzy search index that finds items with up to ``max_edit_rate`` edits per word.

    Items are passed as concatenated word IDs and bucketed by length. Each bucket spans a factor of
    sqrt(2) and shares a window size. Tables are added to each bucket until they reach ``recall`` on
    1,000 synthetic copies with the maximum allowed edits. Exact matches are always found.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        max_edit_rate: float,
        recall: float,
        seed: int,
    ):
        self._items = [
            item.tolist() for item in np.split(words, np.cumsum(lengths)[:-1])
        ]
        self._lengths = lengths
        self._max_edits = (lengths * max_edit_rate + 1e-9).astype(int)
        self._pairs = pc.unique(_encode_bigrams(words))
        self.tables: list[_LshTable] = []
        items = self._stream(words, lengths)
        rng = np.random.default_rng(seed)
        length_buckets = np.floor(2 * np.log2(lengths))
        for bucket in np.unique(length_buckets):
            self._add_tables(
                items, np.flatnonzero(length_buckets == bucket), recall, rng
            )

    def _stream(self, words: np.ndarray, lengths: np.ndarray) -> _SymbolStream:
        return _SymbolStream(words, lengths, self._pairs, 2 * int(self._lengths.max()))

    def _edited(self, item: int, rng: np.random.Generator) -> list[int]:
        edited = list(self._items[item])
        positions = np.sort(rng.permutation(len(edited))[: self._max_edits[item]])[::-1]
        for position, edit_type in zip(positions, rng.integers(3, size=len(positions))):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
            edited[position : position + num_deleted] = [OOV_WORD_ID] * num_inserted
        return edited

    def _add_tables(
        self, items: _SymbolStream, item_ids: np.ndarray, recall: float, rng
    ) -> None:
        sampled_ids = rng.choice(item_ids, _PROBES)
        edited_items = [self._edited(item, rng) for item in sampled_ids]
        probes = self._stream(
            np.concatenate(edited_items), np.array(list(map(len, edited_items)))
        )
        is_found = np.zeros(_PROBES, bool)
        is_indexed = np.zeros(len(self._items), bool)
        while is_found.mean() < recall or not is_indexed[item_ids].all():
            table = _LshTable(items, item_ids, rng)
            item, probe, _ = table.collisions(probes)
            is_found[probe[item == sampled_ids[probe]]] = is_indexed[table.items] = True
            self.tables.append(table)

    def _candidates(self, stream: _SymbolStream) -> Iterator[tuple[int, int, int, int]]:
        """Return colliding windows, padded by the maximum edit count and merged where they overlap."""
        hits = np.concatenate(
            [table.collisions(stream) for table in self.tables], axis=1
        )
        item, sequence, start = hits[:, np.lexsort(hits[::-1])]
        max_edits = self._max_edits[item]
        low = np.maximum(start - max_edits, stream.offsets[sequence])
        high = np.minimum(
            start + self._lengths[item] + max_edits, stream.offsets[sequence + 1]
        )
        first, count = runs(item, sequence, np.cumsum(low > np.roll(high, 1)))
        columns = item[first], sequence[first], low[first], high[first + count - 1]
        return zip(*(column.tolist() for column in columns))

    def search(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[Match]:
        """Yield verified matches in concatenated sequences. No match crosses a sequence boundary."""
        stream = self._stream(words, lengths)
        for item, sequence, low, high in self._candidates(stream):
            pattern = self._items[item]
            window = words[low:high].tolist()
            if len(set(pattern).difference(window)) <= self._max_edits[item]:
                distance, end = find_best_match(pattern, window)
                if distance <= self._max_edits[item]:
                    yield Match(
                        sequence, item, distance, low + end - stream.offsets[sequence]
                    )
