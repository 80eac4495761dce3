"""Suffix arrays by induced sorting, in numpy.

A suffix is small (S) or large (L) against the one after it.  Leftmost-small
suffixes, which follow a large one, are sorted first; the order of all others
follows from theirs in one pass upwards and one downwards.  Each pass handles
all suffixes of one first character at a time, not one by one.
"""

from __future__ import annotations

import numpy as np


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last one is not."""
    rises = np.append(text[:-1] < text[1:], False)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.flatnonzero(differs)
    return rises[np.repeat(at, np.diff(at, prepend=-1))]


def induce(text: np.ndarray, small: np.ndarray, sorted_lms: np.ndarray, letters: int) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost-small ones."""
    size = np.bincount(text, minlength=letters)
    ends = np.cumsum(size)
    found = np.full(len(text), -1, np.int64)

    def place(suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
        letter = text[suffixes]
        order = np.argsort(letter, kind="stable")
        letter, count = letter[order], np.bincount(letter, minlength=letters)
        rank = np.arange(len(order)) - (np.cumsum(count) - count)[letter]
        found[free[letter] + step * rank] = suffixes[order]
        free += step * count

    by_letter = np.split(sorted_lms, np.cumsum(np.bincount(text[sorted_lms], minlength=letters))[:-1])
    head = ends - size
    place(np.array([len(text) - 1]), head, 1)  # the end of the text precedes everything and induces the last suffix
    for letter in range(letters):
        done = ends[letter] - size[letter]
        while done < head[letter]:
            before = found[done:head[letter]] - 1
            done = head[letter]
            before = before[before >= 0]
            place(before[~small[before]], head, 1)
        before = by_letter[letter] - 1
        before = before[before >= 0]
        place(before[~small[before]], head, 1)
    tail = ends - 1
    for letter in range(letters - 1, -1, -1):
        done = ends[letter] - 1
        while done > tail[letter]:
            before = found[tail[letter] + 1:done + 1][::-1] - 1
            done = tail[letter]
            before = before[before >= 0]
            place(before[small[before]], tail, -1)
        before = found[ends[letter] - size[letter]:head[letter]][::-1] - 1
        before = before[before >= 0]
        place(before[small[before]], tail, -1)
    return found


def sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a string of names by their first ``depth`` names at least, doubling the compared length."""
    rank, length = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        length *= 2
        if new[-1] == len(rank) - 1 or length >= min(depth, len(rank)):
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a text of small integers in order of at least their first ``depth`` characters."""
    letters = int(text.max()) + 1
    small = small_suffixes(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        # Sorting by first letters alone induces the order of the substrings between leftmost-small suffixes.
        rough = induce(text, small, lms[np.argsort(text[lms], kind="stable")], letters)
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        order = rough[is_lms[rough]]
        number = np.zeros(len(text), np.int64)
        number[lms] = np.arange(len(lms))
        size = np.append(np.diff(lms), len(text) - 1 - lms[-1]) + 1
        first, second = order[:-1], order[1:]
        same = size[number[first]] == size[number[second]]
        length, left = np.where(same, size[number[first]], 0), np.flatnonzero(same)
        for k in range(int(length.max(initial=0))):
            left = left[length[left] > k]
            differ = text[first[left] + k] != text[second[left] + k]
            same[left[differ]] = False
            left = left[~differ]
        names = np.empty(len(lms), np.int64)
        names[number[order]] = np.concatenate([[0], np.cumsum(~same)])
        lms = lms[sort_names(names, depth)]
    return induce(text, small, lms, letters)
