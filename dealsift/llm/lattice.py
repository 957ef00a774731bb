"""A unigram model over an existing subword vocabulary, and the lattice of all possible word segmentations."""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from dealsift.llm.arrays import to_bytes_and_offsets, offsets_to_run_ids

# Word-start marker used in vocabulary files. This module uses a leading space instead.
WORD_MARK = "▁"
END_OF_TEXT_PROBABILITY = 1e-3


class PieceModel(NamedTuple):
    """Subword pieces as UTF-8 bytes and their natural log probabilities. The last weight is the end-of-text token's.

    Every single byte is a piece, so any word can be segmented.
    """

    pieces: list[bytes]
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> Self:
        """Build a model by normalizing log scores. Missing single-byte pieces are added with the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([value]): min_score for value in range(256)} | scores
        log_probs = np.array(list(scores.values()), np.float64)
        log_probs += np.log1p(-END_OF_TEXT_PROBABILITY) - np.logaddexp.reduce(log_probs)
        return cls(list(scores), np.append(log_probs, np.log(END_OF_TEXT_PROBABILITY)))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they
        are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            index
            for index in range(len(processor))
            if not any(check(index) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [
            piece.replace(WORD_MARK, " ").encode()
            for piece in processor.id_to_piece(ids)
        ]
        return cls.from_scores(dict(zip(pieces, scores)))


class PieceTrie:
    """A trie for vectorized matching of pieces at every position in a buffer."""

    def __init__(self, pieces: list[bytes]):
        branches: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = branches.setdefault(node << 8 | byte, len(branches) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(branches))
        self._piece_at = np.full(len(branches) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece ID of every match. A match at ``i`` cannot extend past ``limits[i]``."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros_like(starts)
        results = [(starts[:0],) * 3]
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append((starts[matched], ends[matched], piece_ids[matched]))
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return [np.concatenate(column) for column in zip(*results)]


class SegmentationLattice:
    """A lattice over a batch of words, with a node at each byte boundary and an edge for each matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        data, offsets = to_bytes_and_offsets(words)
        prefixed = np.insert(np.frombuffer(data, np.uint8), offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ids = offsets_to_run_ids(offsets)
        starts, ends, self._pieces = trie.matches(prefixed, offsets[1:][word_ids])
        self._words = word_ids[starts]
        self._log_weights = log_weights
        # A word of n bytes has n + 1 nodes.
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._nodes = len(prefixed) + len(words)

    def log_probabilities(self) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return self._sweep(self._first, self._sources, self._targets)[self._last]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(self._first, self._sources, self._targets)
        backward = self._sweep(self._last, self._targets, self._sources)
        edge_log_probs = (
            forward[self._sources]
            + self._log_weights[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(self._log_weights)
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Run the forward algorithm in log space, summing the weights of all paths from a word's origin to each node.

        Vectorized across words. Edges that start at the same distance from their origins all have distinct targets.
        """
        distances = np.abs(sources - origins[self._words])
        # Downcast to the narrowest dtype so that NumPy uses radix sort.
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._log_weights[self._pieces[order]]
        log_probs = np.full(self._nodes, -np.inf)
        log_probs[origins] = 0.0
        ends = np.cumsum(np.bincount(distances)).tolist()
        for step in map(slice, [0, *ends], ends):
            log_probs[targets[step]] = np.logaddexp(
                log_probs[targets[step]], log_probs[sources[step]] + weights[step]
            )
        return log_probs
