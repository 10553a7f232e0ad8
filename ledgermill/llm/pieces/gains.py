"""Edge scoring for the segmentation lattice, for unigram and BPE models."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from ledgermill.llm.pieces.model import NORMAL, PieceModel

# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10

NO_MERGE_RANK = np.iinfo(np.int32).max
CACHE_BITS = 20


class UnigramScorer:
    """Scores each piece by its log-probability, independent of the previous piece."""

    def __init__(self, model: PieceModel):
        self.usable = model.ids_of(NORMAL)
        self._scores = model.scores.copy()
        self._scores[model.unknown] = (
            model.scores[model.kinds == NORMAL].min() - UNKNOWN_PENALTY
        )

    def __call__(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class BpeScorer:
    """Scores a transition as 0 if byte-pair encoding could produce it, and -inf otherwise.

    BPE does not maximize a score: it repeatedly merges the best-ranked adjacent pair, leftmost
    first. However, a sequence of pieces is the BPE output if and only if each piece's characters
    merge into that piece and no merge crosses the boundary between adjacent pieces (Berglund and
    van der Merwe, 2023). This condition is pairwise and leaves exactly one valid lattice path.
    """

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        rank_by_id = np.unique(-model.scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in vocab.items()}
        self._size = len(model.pieces)
        merges = sorted(
            (vocab[piece[:split]] * self._size + vocab[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._pairs, self._ranks = np.array(
            [*merges, (self._size**2, NO_MERGE_RANK)]
        ).T.copy()

        # For each side of each piece: the successive boundary parts and their maximum merge ranks.
        self._parts = np.full(
            (2, self._size, max(map(len, vocab))), model.unknown, np.int32
        )
        self._lasts = np.full(self._parts.shape, NO_MERGE_RANK, np.int32)
        self.usable = {}
        for piece, piece_id in vocab.items():
            for side, history in enumerate(_boundary_merge_histories(piece, ranks)):
                for step, (part, max_rank) in enumerate(history.items()):
                    self._parts[side, piece_id, step] = vocab.get(part, model.unknown)
                    self._lasts[side, piece_id, step] = max_rank
                self.usable[piece] = piece_id

    def __call__(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        pair_keys = previous_ids * self._size + piece_ids
        slots = pair_keys * 0x5851F42D4C957F2D >> 64 - CACHE_BITS
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                pair_keys[misses] << 1
                | self._stay_apart(*divmod(unique_keys, self._size))[inverse]
            )
            self._memo[slots[misses]] = entries[misses]
        return np.array([-np.inf, 0.0])[entries & 1]

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recently checked pairs, with each result in the lowest bit."""
        return np.full(2**CACHE_BITS, -1)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in order and return True where none crosses the boundary."""
        is_valid = np.ones(len(left_ids), bool)
        pending, left_step, right_step = np.arange(len(left_ids)), *np.zeros(
            (2, len(left_ids)), np.int64
        )
        while len(pending):
            left_index = (1, left_ids[pending], left_step)
            right_index = (0, right_ids[pending], right_step)
            pair_keys = (
                self._parts[left_index].astype(np.int64) * self._size
                + self._parts[right_index]
            )
            merge_indices = np.searchsorted(self._pairs, pair_keys)
            rank = np.where(
                self._pairs[merge_indices] == pair_keys,
                self._ranks[merge_indices],
                NO_MERGE_RANK,
            )
            left_max_rank = self._lasts[left_index]
            right_max_rank = self._lasts[right_index]
            crosses_boundary = (rank < left_max_rank) & (rank <= right_max_rank)
            is_valid[pending[crosses_boundary]] = False

            is_unresolved = ~crosses_boundary & (
                np.minimum(left_max_rank, right_max_rank) < NO_MERGE_RANK
            )
            advance_left = left_max_rank <= right_max_rank
            left_step = (left_step + advance_left)[is_unresolved]
            right_step = (right_step + ~advance_left)[is_unresolved]
            pending = pending[is_unresolved]
        return is_valid


def _boundary_merge_histories(
    piece: str, ranks: Mapping[str, int]
) -> list[dict[str, int]]:
    """Return the successive leftmost and rightmost parts as a piece's characters are merged.

    Each part maps to the worst rank merged while it was at the boundary: a better-ranked merge
    with an adjacent piece would have consumed it first. Returns an empty list if the merges do not
    produce the whole piece.
    """
    parts = list(piece)
    left_history = {}
    right_history = {}
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(a + b, NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank == NO_MERGE_RANK:
            return []
        left_history[parts[0]] = max(left_history.get(parts[0], rank), rank)
        right_history[parts[-1]] = max(right_history.get(parts[-1], rank), rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [
        {**left_history, piece: NO_MERGE_RANK},
        {**right_history, piece: NO_MERGE_RANK},
    ]
