"""Run-length Burrows-Wheeler transform (BWT) index of strings (Gagie, Navarro and Prezza, 2020).

The strings are concatenated, each followed by a unique terminator, and positions refer to the
concatenated text. The built index stores a few values per BWT run and nothing per byte, so more
repetitive input produces a smaller index.
"""

from collections.abc import Iterator

import numpy as np

from spokehouse.llm.arrays import run_start_mask, lengths_to_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by generalized prefix doubling, packing as many ranks as fit into each key."""
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for offset in range(prefix_length, prefix_length * (63 // bits), prefix_length):
            keys <<= bits
            keys[: max(0, len(keys) - offset)] |= ranks[offset:]
        prefix_length *= 63 // bits
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of positions, comparing 8 bytes at a time."""
    words = np.ndarray(len(text), "<u8", np.pad(text, (0, 8)), strides=1)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + lengths[active]]
            ^ words[right[active] + lengths[active]]
        )
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)


class RunLengthIndex:
    """Index of each BWT run's first row, that row's LF mapping and a run-end suffix array sample."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        n_strings = len(self._lengths)
        self.string_starts = offsets + np.arange(n_strings + 1)
        symbols = np.insert(
            data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
        )
        suffixes = suffix_array(symbols)
        # All terminators map to symbol 0 in the BWT.
        char_codes = np.maximum(symbols - n_strings + 1, 0).astype(np.uint16)
        bwt = char_codes[suffixes - 1]

        self._first_rows = np.flatnonzero(run_start_mask(bwt))
        run_heads = bwt[self._first_rows]
        run_lengths = np.diff(self._first_rows, append=len(bwt))
        self._end_samples = suffixes[self._first_rows + run_lengths - 1]
        # Terminators sort in string order, so the last one precedes the first non-terminator row.
        self._end_samples[run_heads == 0] = len(symbols)

        # The LF mapping sends runs, ordered by symbol, to consecutive rows.
        symbol_order = np.argsort(run_heads, kind="stable")
        self._next_rows, self._run_above = np.empty((2, len(run_heads)), np.int64)
        self._next_rows[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self._run_above[symbol_order] = np.append(-1, symbol_order[:-1])

        runs = np.flatnonzero(
            (run_heads > 0) & (run_heads == run_heads[self._run_above])
        )
        curr_pos = suffixes[self._first_rows[runs]] - 1
        prev_pos = self._end_samples[self._run_above[runs]] - 1
        ends = np.repeat(self.string_starts[1:] - 1, self._lengths + 1)
        limits = np.minimum(ends[curr_pos] - curr_pos, ends[prev_pos] - prev_pos)
        self._agreement = np.zeros(len(run_heads), np.int64)
        self._agreement[runs] = _common_prefix_lengths(
            char_codes.astype(np.uint8), curr_pos, prev_pos, limits
        )

    @property
    def n_runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Stream all strings backward through the index, one byte of each per step.

        Each step yields (rows, positions, matches, lengths). A length is the longest common prefix
        of the suffixes at a position and its match; no lexicographically smaller suffix shares a
        longer one. Within a run, a match extends by one byte. At the start of a run, it restarts
        from the end sample of the previous run with the same symbol.
        """
        rows = np.argsort(-self._lengths, kind="stable")
        positions = self.string_starts[rows + 1] - 1
        matches = self.string_starts[rows] - 1
        lengths = np.zeros(len(rows), np.int64)
        for n_active in len(rows) - np.cumsum(np.bincount(self._lengths))[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = np.searchsorted(self._first_rows, rows, "right") - 1
            offset_in_run = rows - self._first_rows[runs]
            samples = self._end_samples[self._run_above[runs]]
            matches = np.where(offset_in_run > 0, matches[:n_active], samples) - 1
            lengths = np.where(
                offset_in_run > 0, lengths[:n_active] + 1, self._agreement[runs]
            )
            rows = self._next_rows[runs] + offset_in_run
            yield rows, positions, matches, lengths

    def later_occurrences(self, min_length: int) -> np.ndarray:
        """Return the sorted positions whose next ``min_length`` bytes also occur earlier."""
        long_matches = [np.zeros((3, 0), np.int64)]
        for rows, positions, matches, lengths in self.matching_statistics():
            long_matches.append(
                np.stack([rows, positions, matches])[:, lengths >= min_length]
            )
        long_matches = np.hstack(long_matches)
        rows, positions, matches = long_matches[:, np.argsort(long_matches[0])]
        # Occurrences of a substring occupy consecutive rows, each matching the previous row.
        group_starts = np.flatnonzero(run_start_mask(rows - np.arange(len(rows))))
        first_occurrences = np.minimum.reduceat(
            np.minimum(positions, matches), group_starts
        )
        is_duplicate = np.zeros(self.string_starts[-1], bool)
        is_duplicate[positions] = is_duplicate[matches] = True
        is_duplicate[first_occurrences] = False
        return np.flatnonzero(is_duplicate)
