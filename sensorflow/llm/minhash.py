"""One-permutation MinHash signatures and their bands."""

import numpy as np

from .shingles import mixed


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row per set: the smallest hash in each of ``bins`` equal parts of the
    hash range.

    Each set is sorted and distinct, and not empty. An empty bin copies the
    first filled bin of its own fixed random sequence (optimal densification),
    so bins of two sets agree as often as the sets are alike.
    """
    out = np.zeros(len(sets) * bins, np.uint64)
    if not sets:
        return out.reshape(0, bins)
    hashes = np.concatenate(sets)
    cell = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    cell += np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    filled = np.zeros(len(out), bool)
    out[cell[first]] = hashes[first]
    filled[cell[first]] = True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        sequence = (mixed(np.arange(bins, dtype=np.uint64) + np.uint64(attempt << 32)) % np.uint64(bins)).astype(np.int64)
        source = empty - empty % bins + sequence[empty % bins]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(len(sets), bins)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One key per run of ``rows`` bins of each signature; equal keys at one
    place mean equal bins."""
    table = values.reshape(len(values), values.shape[1] // rows, rows)
    keys = np.broadcast_to(np.arange(table.shape[1], dtype=np.uint64), table.shape[:2])
    for k in range(rows):
        keys = mixed(keys + table[:, :, k])
    return keys
