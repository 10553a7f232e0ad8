"""Viterbi word segmentation: match all pieces, sort the edges by position, and relax them."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from ledgermill.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from ledgermill.llm.pieces.gains import BpeScorer, UnigramScorer
from ledgermill.llm.pieces.model import PieceModel
from ledgermill.llm.pieces.suffixes import find_occurrences

# Number of characters covered by one suffix array, regardless of word length.
WINDOW = 2**17

# Relaxation is vectorized across words, one character position at a time. Once only a few very
# long words remain, it is cheaper to relax their edges sequentially.
LOCKSTEP_CHARACTERS, LOCKSTEP_EDGES = 256, 64

UNKNOWN_SYMBOL = 1


class _Edges(NamedTuple):
    """Lattice edges, one per piece occurrence. Edges that start a word have source 0."""

    sources: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Segmenter:
    """Segments batches of words into the same pieces as the model's reference algorithm."""

    def __init__(self, model: PieceModel):
        self._gains = BpeScorer(model) if model.is_bpe else UnigramScorer(model)
        self._unknown = model.unknown
        vocab = self._gains.usable
        alphabet = [piece for piece in vocab if len(piece) == 1]
        symbols = {
            char: symbol for symbol, char in enumerate(alphabet, UNKNOWN_SYMBOL + 1)
        }
        self._symbols = np.full(max(map(ord, alphabet)) + 2, UNKNOWN_SYMBOL, np.int32)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())

        self._patterns = np.zeros((len(model.pieces), max(map(len, vocab))), np.int32)
        self._patterns[self._unknown, 0] = UNKNOWN_SYMBOL
        for piece, piece_id in vocab.items():
            if symbols.keys() >= set(piece):
                self._patterns[piece_id, : len(piece)] = [
                    symbols[char] for char in piece
                ]
        self._lengths = np.count_nonzero(self._patterns, axis=1)

    def segment(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words of the given `lengths`, returning piece end offsets and ids.

        Each out-of-vocabulary character becomes the unknown piece.
        """
        text = self._symbols.take(code_points, mode="clip")
        depths = np.r_[0, concat_ranges(1, lengths)]
        # For each position: the last piece and total score of the best path from the word's start.
        last = np.full(len(text) + 1, self._unknown)
        best_scores = np.zeros(len(text) + 1)
        for start in range(0, len(text), WINDOW):
            edges, step_offsets = self._edges(
                text, depths, start, min(start + WINDOW, len(text))
            )
            for step, (first, stop) in enumerate(zip(step_offsets, step_offsets[1:])):
                if step >= LOCKSTEP_CHARACTERS and stop - first < LOCKSTEP_EDGES:
                    self._relax_in_turn(
                        _Edges(*(field[first:] for field in edges)), last, best_scores
                    )
                    break
                self._relax_together(
                    _Edges(*(field[first:stop] for field in edges)), last, best_scores
                )
        ends = _backtrack(
            np.maximum(np.arange(len(last)) - self._lengths[last], 0), lengths
        )
        return ends, last[ends]

    def _edges(
        self, text: np.ndarray, depths: np.ndarray, start: int, stop: int
    ) -> tuple[_Edges, np.ndarray]:
        """Return the edges ending in a window, sorted by position in word, and the step offsets."""
        max_piece_length = self._patterns.shape[1]
        search_start = max(start - max_piece_length, 0)
        starts, piece_ids = find_occurrences(text[search_start:stop], self._patterns)
        lengths = self._lengths[piece_ids]
        ends = search_start + starts + lengths

        step_by_position = np.minimum(
            depths[start + 1 : stop + 1], np.arange(1, stop - start + 1)
        )
        valid_indices = np.flatnonzero((ends > start) & (lengths <= depths[ends]))
        positions = ends[valid_indices] - start - 1
        steps, positions, lengths, piece_ids = _lexsort_columns(
            step_by_position[positions],
            positions,
            lengths[valid_indices],
            piece_ids[valid_indices],
        )
        ends = positions + start + 1
        sources = np.where(lengths == depths[ends], 0, ends - lengths)
        return _Edges(sources, ends, piece_ids), run_offsets(steps)

    def _relax_together(
        self, edges: _Edges, last: np.ndarray, best_scores: np.ndarray
    ) -> None:
        """Relax a batch of edges whose source scores are final. Ties go to the longest edge."""
        path_scores = best_scores[edges.sources] + self._gains(
            last[edges.sources], edges.pieces
        )
        best_scores[edges.ends] = -np.inf
        np.maximum.at(best_scores, edges.ends, path_scores)
        best_indices = np.flatnonzero(path_scores == best_scores[edges.ends])
        last[edges.ends[best_indices]] = edges.pieces[best_indices]

    def _relax_in_turn(
        self, edges: _Edges, last: np.ndarray, best_scores: np.ndarray
    ) -> None:
        @lru_cache(2**18)
        def score_edge(previous_id: int, piece_id: int) -> float:
            return self._gains(np.array([previous_id]), np.array([piece_id])).item()

        best_scores[edges.ends] = -np.inf
        last = memoryview(last)
        best_scores = memoryview(best_scores)
        for source, end, piece_id in zip(*map(memoryview, edges)):
            path_score = best_scores[source] + score_edge(last[source], piece_id)
            if path_score >= best_scores[end]:
                best_scores[end], last[end] = path_score, piece_id


def _lexsort_columns(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort rows of non-negative integers lexicographically, bit-packing them for speed if possible."""
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(widths) > 63:
        order = np.lexsort(columns[::-1])
        return [column[order] for column in columns]
    shifts = [sum(widths[index + 1 :]) for index in range(len(columns))]
    packed_rows = np.sort(
        sum(column << shift for column, shift in zip(columns, shifts))
    )
    return [
        packed_rows >> shift & (1 << width) - 1 for shift, width in zip(shifts, widths)
    ]


def _backtrack(before: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions reached via backpointers from each word's end, using pointer doubling."""
    on_path = np.zeros(len(before), bool)
    on_path[lengths_to_offsets(lengths)] = True
    while not on_path[reached := before[on_path]].all():
        on_path[reached] = True
        before = before[before]
    return np.flatnonzero(on_path)[1:]
