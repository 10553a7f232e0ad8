"""Multi-pattern matching with a suffix array."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np

from ledgermill.llm.arrays import concat_ranges, run_offsets


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset in `text` and the row index in `patterns` of every match.

    Symbols are small positive integers, and each pattern is a zero-padded row.

    Each round sorts the suffixes by a few more symbols, up to the length of the longest pattern.
    The sort key is the rank of the suffix's current group followed by its next symbols, so each
    round narrows every pattern's suffix range with two binary searches.
    """
    is_present = np.bincount(text, minlength=patterns.max() + 1) > 0
    symbol_to_digit = (
        np.cumsum(is_present, dtype=np.min_scalar_type(is_present.sum())) * is_present
    )
    digit_bits = int(symbol_to_digit.max()).bit_length()
    step = min((63 - len(text).bit_length()) // digit_bits, patterns.shape[1])

    def pack_digits(digits: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(lambda key, digit: key << digit_bits | digit, digits, np.int64(0))

    lengths = np.count_nonzero(patterns, axis=1)
    pattern_digits = np.pad(symbol_to_digit.take(patterns), [(0, 0), (0, step)])
    text_digits = np.pad(symbol_to_digit[text], (0, patterns.shape[1] + step))
    packed_ngrams = pack_digits(
        text_digits[pos : len(text_digits) - step + pos] for pos in range(step)
    )

    suffixes = np.arange(len(text))
    group_ranks = np.zeros(len(text), np.int64)
    low = np.zeros(len(patterns), np.int64)
    high = np.where(
        (lengths > 0) & (np.count_nonzero(pattern_digits, axis=1) == lengths),
        len(text),
        0,
    )
    for depth in range(0, patterns.shape[1], step):
        active = np.flatnonzero((lengths > depth) & (high > low))
        if not len(active):
            break
        keys = group_ranks << step * digit_bits | packed_ngrams[suffixes + depth]
        order = np.argsort(keys, kind="stable" if depth else None)
        suffixes, keys = suffixes[order], keys[order]

        min_keys = pack_digits(
            [low[active], *pattern_digits[active, depth : depth + step].T]
        )
        wildcard_mask = (
            1 << digit_bits * np.maximum(depth + step - lengths[active], 0)
        ) - 1
        low[active] = np.searchsorted(keys, min_keys)
        high[active] = np.searchsorted(keys, min_keys | wildcard_mask, "right")
        group_offsets = run_offsets(keys)
        group_ranks = np.repeat(group_offsets[:-1], np.diff(group_offsets))
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(patterns)), high - low
    )
