"""NumPy helpers for the work inside a task: hashing, grouping and searching 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# So many keys stay in the processor's cache over several passes.
HASH_BATCH_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all their bits look random."""
    return _mix64_in_place(values.view(np.uint64).copy())


def combine_hashes(keys: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The ``row_keys`` of rows that have one more ``column``."""
    return _mix64_in_place(keys + column.view(np.uint64))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some 64-bit columns."""
    keys = GOLDEN_GAMMA
    for column in columns:
        keys = combine_hashes(keys, column)
    return keys


def hash_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive hashes."""
    count = max(len(keys) - width + 1, 0)
    combined = keys[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += keys[offset : offset + count]
    return _mix64_in_place(combined)


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ascending order, and the stable permutation that sorts them.

    Sorting values is far quicker than ``argsort``, so positions travel in the keys' lowest bits.
    """
    low_bits = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys & ~low_bits
    tagged |= np.arange(len(keys), dtype=np.uint32)
    tagged.sort()
    tagged &= low_bits
    order = tagged.view(np.int64)
    ordered = keys.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        repair = np.argsort(ordered, kind="stable")
        return ordered[repair], order[repair]
    return ordered, order


def argsort_groups(groups: np.ndarray) -> np.ndarray:
    """The stable permutation that sorts non-negative integers below 2**31."""
    bits = len(groups).bit_length()
    kind = (
        np.uint32 if int(groups.max(initial=0)).bit_length() + bits <= 32 else np.uint64
    )
    tagged = groups.astype(kind)
    tagged <<= bits
    tagged |= np.arange(len(groups), dtype=np.uint32)
    tagged.sort()
    tagged &= (1 << bits) - 1
    return tagged.astype(np.int64)


def is_run_start(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_start = np.ones(len(ordered), bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    return is_start


def get_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    return np.append(np.flatnonzero(is_run_start(ordered)), len(ordered))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending positions at which hashes first occur, and which of them each hash repeats."""
    ordered, order = sort_hashes(keys)
    is_repeat = ~is_run_start(ordered)
    repeats = np.flatnonzero(is_repeat)
    originals = np.maximum.accumulate(np.where(is_repeat[repeats - 1], 0, repeats - 1))
    is_first = np.ones(len(keys), bool)
    is_first[order[repeats]] = False
    codes = np.cumsum(is_first, dtype=np.int32) - 1
    codes[order[repeats]] = codes[order[originals]]
    return np.flatnonzero(is_first), codes


def find_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each ``wanted`` value among ascending values, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def find_hashes(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each ``wanted`` hash among ``keys``, or -1."""
    ordered, order = sort_hashes(keys)
    asked, asked_order = sort_hashes(wanted)
    places = np.empty(len(wanted), np.int64)
    places[asked_order] = take_or_default(order, find_sorted(ordered, asked), -1)
    return places


def take_or_default(
    values: np.ndarray, places: np.ndarray, default: float
) -> np.ndarray:
    """``values`` at ``places``, and ``default`` where the place is -1."""
    return np.append(values, np.array(default, values.dtype))[places]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where consecutive segments of these sizes start, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list of each segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _mix64_in_place(values: np.ndarray) -> np.ndarray:
    flat = values.reshape(-1)
    for start in range(0, len(flat), HASH_BATCH_SIZE):
        some = flat[start : start + HASH_BATCH_SIZE]
        some ^= some >> 30
        some *= MIX_MULTIPLIERS[0]
        some ^= some >> 27
        some *= MIX_MULTIPLIERS[1]
        some ^= some >> 31
    return values
