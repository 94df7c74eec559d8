"""Suffix arrays by two-stage sorting, and the strings that they show to repeat."""

from __future__ import annotations

import numpy as np

#: Stands between texts; never part of UTF-8.
_BETWEEN = b"\xff"


#: Strings compared with their neighbours at a time.
_COMPARED = 1 << 14


def _strings(text: bytes, depth: int) -> np.ndarray:
    """The ``depth`` bytes from each place of ``text`` on, zeros after its end, as a view that copies nothing."""
    return np.ndarray((len(text),), f"S{depth}", text + bytes(depth), strides=(1,))


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted.  A scan over the
    buckets of first bytes then places every other suffix: it comes up when
    its successor, which is smaller, has been placed.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)  # of stretches of one byte
    smaller = np.repeat(np.append(data[ends[:-1]] < data[ends[:-1] + 1], False), np.diff(ends, prepend=-1))
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(_strings(text, max(depth, 1))[direct], kind="stable")]

    bucket_end = np.cumsum(np.bincount(data, minlength=256))
    head = bucket_end - np.bincount(data, minlength=256)
    tail = bucket_end - np.bincount(data[direct], minlength=256)
    order = np.zeros(n, np.int64)
    firsts = data[direct]
    sorted_part = np.searchsorted(firsts, np.arange(257))

    def induce(placed: np.ndarray) -> None:
        before = placed[placed > 0] - 1
        before = before[~smaller[before]]
        before = before[np.argsort(data[before], kind="stable")]
        first = data[before]
        counts = np.bincount(first, minlength=256)
        order[head[first] + np.arange(len(before)) - (np.cumsum(counts) - counts)[first]] = before
        head[:] += counts

    done = head.copy()
    induce(np.array([n]))
    for byte in np.unique(data).tolist():
        while done[byte] < head[byte]:
            placed = order[done[byte]:head[byte]]
            done[byte] = head[byte]
            induce(placed)
        placed = direct[sorted_part[byte]:sorted_part[byte + 1]]
        order[tail[byte]:bucket_end[byte]] = placed
        induce(placed)
    return order


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, whether the string of ``length`` bytes at each place also starts elsewhere in ``texts``."""
    joined = _BETWEEN.join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(joined) + 1, bool)
    for begin, size in zip(begins, sizes, strict=True):
        whole[begin:begin + max(size - length + 1, 0)] = True
    order = suffix_array(joined, length)
    order = order[whole[order]]
    # Neighbours whose common prefix reaches the length; most others differ in its last bytes already.
    few = min(length, 8)
    strings, ends, last = _strings(joined, length), _strings(joined, few), order + length - few
    same = ends[last[:-1]] == ends[last[1:]]
    near = np.flatnonzero(same)
    for at in range(0, len(near), _COMPARED):
        some = near[at:at + _COMPARED]
        same[some] = strings[order[some]] == strings[order[some + 1]]
    repeated = np.zeros(len(joined) + 1, bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[begin:begin + max(size - length + 1, 0)] for begin, size in zip(begins, sizes, strict=True)]
