"""Task-local steps of the max-plus scan: the lattice of a chunk and the product of transfer matrices.

A segmentation is a path through the vocabulary's pieces. Under a unigram model, the encoding is the path with the
highest total score. Under a BPE model, it is the only path in which every pair of adjacent pieces is itself the
encoding of its text (Berglund and van der Merwe, 2023), so all other transitions score negative infinity.

The state at a chunk boundary is the piece that covers the next character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

Span = tuple[int, int]

SPACE_MARK = "▁"

# Appending this protobuf message to a model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Segmentation lattice over normalized text. A chunk's `window` extends slightly beyond its boundaries."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        self._may_follow = lru_cache(1 << 16)(self._may_follow)
        self.transfer = lru_cache(8)(self.transfer)

    def transfer(
        self, window: str, chunk_start: int, chunk_end: int
    ) -> dict[str, list]:
        """Compute the transfer matrix: the best `scores` from each state at `chunk_start` to each at `chunk_end`.

        `leads` holds how many characters before `chunk_start` each entry state begins.

        All paths pass through any split point, a position that no piece spans. The text between the first and last
        split points adds a constant to every score, so it is skipped.
        """
        entries = (
            self._covering(window, chunk_start)
            if chunk_start > 0
            else [(chunk_start, chunk_start)]
        )
        exits = (
            self._covering(window, chunk_end)
            if chunk_end < len(window)
            else [(chunk_end, chunk_end)]
        )
        interior = range(
            max(stop for _, stop in entries), min(start for start, _ in exits) + 1
        )
        first_split = self._first_seam(window, interior)
        if first_split is None:
            scores = np.array([self._sweep(window, entry, exits) for entry in entries])
        else:
            last_split = self._first_seam(window, interior[::-1])
            prefix_scores = np.array(
                [
                    self._sweep(window, entry, [(first_split, first_split)])
                    for entry in entries
                ]
            )
            scores = prefix_scores + self._sweep(
                window, (last_split, last_split), exits
            )
        return {
            "leads": [chunk_start - start for start, _ in entries],
            "scores": scores.ravel().tolist(),
        }

    def trace(self, window: str, start: int, stop: int) -> np.ndarray:
        """Return the token ids on the best path between two positions known to be on the document's path."""
        ids = np.array(self._processor.encode(window[start:stop]), np.int32)
        if start > 0 and self._processor.encode(window[start - 1 : start + 1]) == [
            self._processor.unk_id()
        ]:
            # A run of unknown characters maps to a single id, which the previous chunk already emitted.
            return ids[1:]
        return ids

    @cached_property
    def _is_unigram(self) -> bool:
        try:
            self._processor.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            return False
        return True

    @cached_property
    def _scores(self) -> dict[str, float]:
        """The score of every piece that can appear in an encoding. BPE pieces all score -1."""
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.piece_size())
            if not any(check(i) for check in special_checks)
        ]
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        if self._is_unigram:
            return {
                piece: processor.get_score(piece_id)
                for piece, piece_id in zip(pieces, ids)
            }
        encodings = processor.encode(pieces, num_threads=1)
        return {
            piece: -1.0
            for piece, piece_id, encoded in zip(pieces, ids, encodings)
            if encoded == [piece_id]
        }

    @cached_property
    def _prefixes(self) -> set[str]:
        return {
            piece[:length]
            for piece in self._scores
            for length in range(2, len(piece) + 1)
        }

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._scores))

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._scores.values()) - _UNKNOWN_PENALTY

    def _pieces_at(self, text: str, start: int) -> Iterator[str]:
        yield text[start]
        for stop in range(start + 2, len(text) + 1):
            piece = text[start:stop]
            if piece not in self._prefixes:
                return
            if piece in self._scores:
                yield piece

    def _covering(self, text: str, pos: int) -> list[Span]:
        starts = range(max(pos - self._longest + 1, 0), min(pos + 1, len(text)))
        spans = (
            (start, start + len(piece))
            for start in starts
            for piece in self._pieces_at(text, start)
        )
        return [(start, stop) for start, stop in spans if stop > pos]

    def _first_seam(self, text: str, positions: range) -> int | None:
        return next(
            (
                pos
                for pos in positions
                if all(start == pos for start, _ in self._covering(text, pos))
            ),
            None,
        )

    def _may_follow(self, previous: str, piece: str) -> bool:
        if (
            self._is_unigram
            or previous not in self._scores
            or piece not in self._scores
        ):
            return True
        encode = self._processor.encode
        return encode(previous + piece) == encode(previous) + encode(piece)

    def _step(self, path_scores: dict[str, float], piece: str) -> float:
        best_score = max(
            (
                score
                for prev, score in path_scores.items()
                if self._may_follow(prev, piece)
            ),
            default=-inf,
        )
        return (
            best_score + self._scores.get(piece, self._unknown_score)
            if piece
            else best_score
        )

    def _sweep(self, text: str, source: Span, targets: Sequence[Span]) -> list[float]:
        """Run the Viterbi forward pass and return the best score from the end of `source` to the end of each target."""
        scores_by_pos = {source[1]: {text[slice(*source)]: 0.0}}
        for pos in range(source[1], max(start for start, _ in targets)):
            for piece in self._pieces_at(text, pos) if pos in scores_by_pos else ():
                score = self._step(scores_by_pos[pos], piece)
                if score > -inf:
                    scores_by_pos.setdefault(pos + len(piece), {})[piece] = score
        return [
            self._step(scores_by_pos.get(start, {}), text[start:stop])
            for start, stop in targets
        ]


def best_leads(transfers: Sequence[dict]) -> list[int]:
    """Return how far before each chunk boundary the best path's covering piece starts, including both document ends.

    Adjacent matrices are multiplied in the max-plus semiring as a tree reduction. Backtracking down the tree then
    recovers the states: given a product's entry and exit states, it selects the best intermediate state.
    """
    levels = [
        [
            np.reshape(transfer["scores"], (len(transfer["leads"]), -1))
            for transfer in transfers
        ]
    ]
    while len(level := levels[-1]) > 1:
        products = [
            (left[:, :, None] + right).max(axis=1)
            for left, right in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])

    states = [0, 0]
    for level in reversed(levels[:-1]):
        level_states = []
        for index, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            level_states.append(entry_state)
            if 2 * index + 1 < len(level):
                level_states.append(
                    np.argmax(
                        level[2 * index][entry_state]
                        + level[2 * index + 1][:, exit_state]
                    )
                )
        states = [*level_states, 0]
    return [
        *(transfer["leads"][state] for transfer, state in zip(transfers, states)),
        0,
    ]
