"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
Computing longest common prefixes (LCPs) and skipping resolved rows follow Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017).

A *row* is a suffix. Each string ends in a unique terminator that sorts before all bytes and never
compares equal, so common prefixes cannot cross string boundaries.
"""

import numpy as np

from gearlake.llm.arrays import run_start_mask, expand_sizes

_SYMBOL_BITS = 9

# Number of bytes by which each merge pass refines the interleave.
_STRIDE = 7


def _tie_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block contains more than one row."""
    is_tied = ~is_block_start
    is_tied[:-1] |= ~is_block_start[1:]
    return is_tied


def transform(
    data: np.ndarray, offsets: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-shard BWTs and the row index of each full string.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and ``shard_ids`` ascend from 0. The
    symbol in a full string's row is a placeholder for a terminator.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    suffix_array, ranks = _sort_suffixes(
        symbols, np.repeat(shard_ids, np.diff(offsets) + 1)
    )
    starts = offsets[:-1] + np.arange(len(shard_ids))
    return (symbols[suffix_array - 1] - 1).astype(np.uint8), ranks[starts]


def _sort_suffixes(
    symbols: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each shard's suffix array and its inverse by prefix doubling on the tied rows."""
    count = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(count)
    depth = (63 - int(shard_ids[-1]).bit_length()) // _SYMBOL_BITS
    keys = shard_ids.astype(np.int64)
    padded = np.pad(symbols, (0, depth))
    for step in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[step : step + count] * (suffix_lengths > step)

    suffix_array = np.empty(count, np.int64)
    ranks = np.empty(count, np.int64)
    slots = positions = np.arange(count)
    while len(positions):
        order = np.argsort(keys)
        positions = positions[order]
        is_block_start = run_start_mask(keys[order])
        suffix_array[slots] = positions
        ranks[positions] = np.maximum.accumulate(slots * is_block_start)
        tied = np.flatnonzero(_tie_mask(is_block_start))
        slots, positions = slots[tied], positions[tied]
        # Break ties by string order when suffixes are equal up to their terminators.
        tiebreakers = np.where(
            suffix_lengths[positions] < depth,
            positions,
            ranks.take(positions + depth, mode="clip"),
        )
        keys = ranks[positions] * count + tiebreakers
        depth *= 2
    return suffix_array, ranks


class ShardedBWT:
    """Concatenated per-shard BWTs with global row indices."""

    def __init__(self, bwt: np.ndarray, sizes: np.ndarray, start_rows: np.ndarray):
        symbols = bwt.astype(np.uint16) + 1
        symbols[start_rows] = 0
        shard_ids = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        # Inverse LF mapping: the row in the same shard whose suffix is one byte shorter.
        self._shorter = np.lexsort([symbols, shard_ids])
        # Decode each row's first _STRIDE symbols and the row of the suffix that follows them.
        self._fronts, self._ahead = [symbols[self._shorter]], self._shorter
        for _ in range(_STRIDE - 1):
            self._ahead = self._shorter[self._ahead]
            self._fronts.append(symbols[self._ahead] * (self._fronts[-1] > 0))

    def rows_from(self, start_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the rows of the ``counts[i]`` longest suffixes of each start row, in order."""
        rows_by_step = [start_rows]
        for _ in range(counts.max() - 1):
            rows_by_step.append(self._shorter[rows_by_step[-1]])
        string_ids, positions = expand_sizes(counts)
        return np.stack(rows_by_step)[positions, string_ids]

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the interleave that sorts rows by their first ``depth`` bytes, and the LCP array.

        ``bwt[interleave]`` is the merged transform. ``lcp[i]`` is the length, capped at ``depth``,
        of the prefix that the suffix in slot ``i`` shares with its predecessor.

        Suffixes are never compared directly. Each pass scans the rows in interleave order, steps
        back from each with its shard's LF mapping, and buckets the resulting rows by the symbols
        traversed. This extends the sorted prefix by ``_STRIDE`` bytes. Adjacent rows from the same
        block with the same symbols still form a block. A row in a singleton block is in its final
        slot and is skipped in later passes.
        """
        # Each tail row starts with the last stride of the prefix matched so far for its row.
        rows = tail_rows = np.lexsort(self._fronts[::-1])
        lcp = np.append(0, self._shared_front(rows[:-1], rows[1:]))
        is_block_start = lcp < _STRIDE
        lcp[~is_block_start] = depth
        interleave = rows.copy()
        slots = np.arange(len(rows))
        strided_lf = np.empty_like(rows)
        strided_lf[self._ahead] = slots
        bucket_by_slot = np.cumsum(is_block_start & _tie_mask(is_block_start))
        bucket_by_row = np.empty(len(rows), np.min_scalar_type(bucket_by_slot[-1]))
        bucket_by_row[rows] = bucket_by_slot

        for matched_bytes in range(_STRIDE, depth, _STRIDE):
            is_tied = _tie_mask(is_block_start)
            resolved = np.flatnonzero(~is_tied)
            unresolved = np.flatnonzero(is_tied)
            interleave[slots.take(resolved)] = resolved_rows = rows.take(resolved)
            strided_lf[self._ahead.take(resolved_rows)] = -1
            slots = slots.take(unresolved)
            was_block_start = is_block_start.take(unresolved)

            mapped_rows = strided_lf.take(rows)
            active = np.flatnonzero(mapped_rows >= 0)
            bucket_ids = bucket_by_row.take(mapped_rows.take(active))
            order = np.argsort(bucket_ids, kind="stable")
            sorted_active = active.take(order)
            block_ids = np.cumsum(is_block_start.astype(np.int32), dtype=np.int32)
            rows = mapped_rows.take(sorted_active)
            tail_rows = tail_rows.take(sorted_active)
            is_block_start = run_start_mask(
                bucket_ids.take(order), block_ids.take(sorted_active)
            )
            splits = np.flatnonzero(is_block_start & ~was_block_start)
            lcp[slots[splits]] = matched_bytes + self._shared_front(
                tail_rows[splits - 1], tail_rows[splits]
            )
            if not len(rows):
                break
        interleave[slots] = rows
        return interleave, np.minimum(lcp, depth)

    def _shared_front(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        lcp = np.zeros(len(left_rows), np.uint8)
        is_match = True
        for symbols in self._fronts:
            left_symbols = symbols.take(left_rows)
            is_match = (
                is_match
                & (left_symbols == symbols.take(right_rows))
                & (left_symbols > 0)
            )
            lcp += is_match
        return lcp.astype(np.int64)
