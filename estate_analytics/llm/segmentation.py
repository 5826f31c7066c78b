"""Vectorized marginalization over all subword segmentations of a batch of words."""

from typing import NamedTuple

import numpy as np
import sentencepiece

# SentencePiece's marker for the space before a word.
WORD_START = "▁"


class Vocabulary(NamedTuple):
    """Subword vocabulary stored as a byte trie in two arrays.

    Node 0 is the root, and ``steps[i]`` = parent * 256 + byte is the transition to node i + 1. ``pieces[i]`` is the id
    of the piece ending at that node, or -1. Every single byte is a piece, so any word has at least one segmentation.
    """

    steps: np.ndarray
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: set[bytes]) -> "Vocabulary":
        """Build a vocabulary from ``pieces`` and all single bytes, assigning ids in sorted order."""
        piece_ids = {
            piece: i
            for i, piece in enumerate(sorted(pieces | {bytes([b]) for b in range(256)}))
        }
        prefixes = {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: i for i, prefix in enumerate(ordered)}
        transitions = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in ordered[1:]],
            np.int32,
        )
        return cls(
            transitions,
            np.array([piece_ids.get(prefix, -1) for prefix in ordered[1:]], np.int32),
            len(piece_ids),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load the non-special pieces of a SentencePiece model, ignoring its scores and merge order."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls.of(
            {
                piece.replace(WORD_START, " ").encode()
                for piece in model.id_to_piece(regular_ids)
            }
        )


class Lattice:
    """Segmentation lattice: each piece occurrence is an edge between two byte offsets in the concatenated ``words``.

    An offset that no edge spans is a boundary in every segmentation, so the sum factorizes there. The runs between
    these boundaries are processed in parallel, so the number of steps is the length of the longest run.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._word_ends = lengths.cumsum()
        data = np.frombuffer(b"".join(words), np.uint8)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        self._start, self._end, self.piece = _find_edges(
            data, self._word_ends[word_indices], vocabulary
        )
        self.word = word_indices[self._start]
        max_end = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_end, self._start + 1, self._end)
        is_boundary = np.maximum.accumulate(max_end) == np.arange(len(max_end))
        self._cuts = np.flatnonzero(is_boundary)
        self._run = (is_boundary.cumsum() - 1)[self._start]
        # The forward and backward passes start each run from a sentinel position initialized to log(1).
        self._origin = len(max_end)
        self._before = np.where(is_boundary[self._start], self._origin, self._start)
        self._after = np.where(is_boundary[self._end], self._origin, self._end)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece log-probabilities."""
        run_scores = self._forward(log_probabilities[self.piece])[self._cuts]
        run_scores[0] = 0
        cumulative = run_scores.cumsum(axis=0, dtype=np.float64)[
            np.searchsorted(self._cuts, self._word_ends)
        ]
        return np.diff(cumulative, axis=0, prepend=0)

    def edge_posteriors(self, edge_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability from the edge log-probabilities, using forward-backward."""
        weights = edge_weights[:, None].astype(np.float64)
        run_end = self._cuts[self._run + 1]
        forward = self._forward(weights)
        backward = self._sweep(self._after, self._start, run_end - self._start, weights)
        return np.exp(
            forward[self._before] + weights + backward[self._after] - forward[run_end]
        )[:, 0]

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._before, self._end, self._end - self._cuts[self._run], weights
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log mass of all paths to each position. Edges of equal depth and length never share a target."""
        log_mass = np.full((self._origin + 1, weights.shape[1]), -np.inf, weights.dtype)
        log_mass[self._origin] = 0
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        changes = np.diff(depth[order]) | np.diff((self._end - self._start)[order])
        for edges in np.split(order, np.flatnonzero(changes) + 1):
            targets = target[edges]
            incoming = log_mass.take(source[edges], axis=0) + weights.take(
                edges, axis=0
            )
            log_mass[targets] = np.logaddexp(log_mass.take(targets, axis=0), incoming)
        return log_mass


def _find_edges(
    data: np.ndarray, word_end: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Traverse the trie from all offsets at once and return edge starts, ends and piece ids, shortest edge first."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int32)
    edges, length = [], 0
    while not edges or len(starts):
        transitions = nodes * 256 + data[starts + length]
        length += 1
        indices = np.minimum(
            np.searchsorted(vocabulary.steps, transitions), len(vocabulary.steps) - 1
        )
        is_match = vocabulary.steps[indices] == transitions
        starts = starts[is_match]
        indices = indices[is_match]
        piece_ids = vocabulary.pieces[indices]
        is_terminal = piece_ids >= 0
        edges.append(
            (starts[is_terminal], starts[is_terminal] + length, piece_ids[is_terminal])
        )
        can_extend = starts + length < word_end[starts]
        starts = starts[can_extend]
        nodes = (indices[can_extend] + 1).astype(np.int32)
    return [np.concatenate(column) for column in zip(*edges)]
