"""Longest common subsequence (LCS) of two sequences of line hashes, in linear memory."""

import numpy as np


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the ascending indices in `left` of one longest subsequence shared with `right`."""
    common = set(left) & set(right)
    positions = [i for i, value in enumerate(left) if value in common]
    aligned = _align(
        [left[i] for i in positions], [value for value in right if value in common]
    )
    return [positions[i] for i in aligned]


def _align(left: list[int], right: list[int]) -> list[int]:
    """Strip the common prefix and suffix (usually everything), then run Hirschberg's algorithm."""
    head = _common_prefix_length(left, right)
    tail = _common_prefix_length(left[head:][::-1], right[head:][::-1])
    rest = left[head : len(left) - tail]
    right = right[head : len(right) - tail]
    if len(rest) > 1 and right:
        mid = len(rest) // 2
        lengths = (
            _lengths(rest[:mid], right) + _lengths(rest[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        second_half = _align(rest[mid:], right[split:])
        middle = [*_align(rest[:mid], right[:split]), *(mid + i for i in second_half)]
    else:
        middle = [0] if rest and rest[0] in right else []
    return [
        *range(head),
        *(head + i for i in middle),
        *range(len(left) - tail, len(left)),
    ]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (values == value)), out=row[1:]
        )
    return row
