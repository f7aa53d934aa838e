"""A semi-Markov conditional random field, following Sarawagi and Cohen (2004).

A sequence is modelled as consecutive segments, each with one label. Label 0 marks a single token outside
any entity and scores 0. Any other segment's score is the sum of its feature weights, and features may
describe the whole segment. Each pair of adjacent segments adds the transition weight between their labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# (start token, exclusive end token, label)
Entity = tuple[int, int, int]

_MINIBATCH_SIZE = 32


class Lattice(NamedTuple):
    """The ordered candidate segments ``(start, end)`` of a sequence, each with the same number of features."""

    tokens: int
    segments: list[tuple[int, int]]
    features: list[tuple[str, ...]]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. ``weights`` has a row per feature and a column per label; row 0 is zeros, for unknown features."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> list[Entity]:
        """Return the entities of the best segmentation, using Viterbi to decode boundaries and labels jointly."""
        if not lattice.segments:
            return []
        scores = self.weights[self.rows(lattice)].sum(axis=1)
        n_labels = len(self.transitions)
        # Prune segments that cannot outscore non-entity tokens even with the best transitions.
        is_viable = scores[:, 1:].max(axis=1) > -2 * np.ptp(self.transitions)
        scores[:, 0] = -np.inf
        outside_scores = np.where(np.arange(n_labels) == 0, 0.0, -np.inf)
        edges = [[(token + 1, outside_scores)] for token in range(lattice.tokens)]
        for i in np.flatnonzero(is_viable):
            start, end = lattice.segments[i]
            edges[start].append((end, scores[i]))

        best_scores = np.vstack(
            [outside_scores, np.full((lattice.tokens, n_labels), -np.inf)]
        )
        backpointers = np.zeros(best_scores.shape, np.int32)
        for start, outgoing_edges in enumerate(edges):
            incoming_scores = (best_scores[start][:, None] + self.transitions).max(
                axis=0
            )
            for end, score in outgoing_edges:
                backpointers[end][incoming_scores + score > best_scores[end]] = start
                np.maximum(
                    best_scores[end], incoming_scores + score, out=best_scores[end]
                )

        entities = []
        end = lattice.tokens
        label = int(best_scores[-1].argmax())
        while end:
            start = int(backpointers[end, label])
            if label:
                entities.append((start, end, label))
            end = start
            label = int((best_scores[start] + self.transitions[:, label]).argmax())
        return entities[::-1]

    def rows(self, lattice: Lattice) -> np.ndarray:
        """Map each candidate segment's features to row indices in ``weights``."""
        get_feature_id = self.features.get
        return np.array(
            [
                [get_feature_id(feature, 0) for feature in features]
                for features in lattice.features
            ],
            np.int32,
        )


def fit_semi_crf(
    examples: Sequence[tuple[Lattice, list[Entity]]],
    n_labels: int,
    epochs: int = 4,
    learning_rate: float = 0.3,
) -> SemiCrf:
    """Fit a model on short sequences by maximizing conditional likelihood with AdaGrad, shuffling with a fixed seed."""
    examples = [
        (lattice, entities) for lattice, entities in examples if lattice.segments
    ]
    vocab = dict.fromkeys(
        name
        for lattice, _ in examples
        for features in lattice.features
        for name in features
    )
    model = SemiCrf(
        {name: i for i, name in enumerate(vocab, 1)},
        np.zeros((len(vocab) + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    feature_ids = [model.rows(lattice) for lattice, _ in examples]
    observed_counts = [
        _empirical_counts(lattice, entities, n_labels) for lattice, entities in examples
    ]
    weight_sq_grads = np.full(model.weights.shape, 0.1)
    transition_sq_grads = np.full((n_labels, n_labels), 0.1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(examples)), len(examples) // _MINIBATCH_SIZE + 1
        ):
            batch_features = np.concatenate([feature_ids[i] for i in batch])
            lattices = [examples[i][0] for i in batch]
            marginals, expected_transitions = compute_marginals(
                lattices, model.weights[batch_features].sum(axis=1), model.transitions
            )

            residuals = (
                np.concatenate([observed_counts[i][0] for i in batch]) - marginals
            )
            active_ids, inverse_idx = np.unique(
                batch_features.ravel(), return_inverse=True
            )
            gradient = np.column_stack(
                [
                    np.bincount(inverse_idx, np.repeat(col, batch_features.shape[1]))
                    for col in residuals.T
                ]
            )
            weight_sq_grads[active_ids] += gradient**2
            model.weights[active_ids] += (
                learning_rate * gradient / np.sqrt(weight_sq_grads[active_ids])
            )

            gradient = sum(observed_counts[i][1] for i in batch) - expected_transitions
            gradient[0, 0] = 0
            transition_sq_grads += gradient**2
            model.transitions[:] += (
                learning_rate * gradient / np.sqrt(transition_sq_grads)
            )
    return model


def compute_marginals(
    lattices: list[Lattice], scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over all lattices to get each candidate's label marginals and the expected transition counts."""
    seq_lengths = np.array([lattice.tokens for lattice in lattices])
    lattice_idx = np.repeat(
        np.arange(len(lattices)), [len(lattice.segments) for lattice in lattices]
    )
    starts, ends = np.concatenate([lattice.segments for lattice in lattices]).T
    n_steps = seq_lengths.max()
    max_segment_len = (ends - starts).max()
    exp_trans = np.exp(transitions)

    # Indexed by [start token, segment length - 1, lattice, label].
    potentials = np.zeros((n_steps, max_segment_len, len(lattices), len(exp_trans)))
    potentials[starts, ends - starts - 1, lattice_idx, 1:] = np.exp(
        scores[:, 1:].clip(max=30)
    )
    potentials[:, 0, :, 0] = np.arange(n_steps)[:, None] < seq_lengths
    forward, backward, outgoing = np.zeros(
        (3, n_steps + max_segment_len + 1, len(lattices), len(exp_trans))
    )
    forward[0, :, 0] = backward[seq_lengths, np.arange(len(lattices))] = 1
    for start in range(n_steps):
        forward[start + 1 : start + 1 + max_segment_len] += (
            forward[start] @ exp_trans * potentials[start]
        )
    for start in reversed(range(n_steps)):
        outgoing[start] = (
            potentials[start] * backward[start + 1 : start + 1 + max_segment_len]
        ).sum(axis=0)
        backward[start] += outgoing[start] @ exp_trans.T

    forward /= backward[0, :, :1]
    marginals = (
        forward[starts, lattice_idx]
        @ exp_trans
        * potentials[starts, ends - starts - 1, lattice_idx]
        * backward[ends, lattice_idx]
    )
    marginals[:, 0] = 0
    return marginals, exp_trans * (
        forward.reshape(-1, len(exp_trans)).T @ outgoing.reshape(-1, len(exp_trans))
    )


def _empirical_counts(
    lattice: Lattice, entities: list[Entity], n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed segment and transition counts for the given entities, in the format of ``compute_marginals``."""
    segment_counts = np.zeros((len(lattice.segments), n_labels))
    transition_counts = np.zeros((n_labels, n_labels))
    label_sequence, position = [0], 0
    for start, end, label in entities:
        segment_counts[lattice.segments.index((start, end)), label] = 1
        label_sequence = [*label_sequence, *[0] * (start - position), label]
        position = end
    for prev_label, label in pairwise(
        label_sequence + [0] * (lattice.tokens - position)
    ):
        transition_counts[prev_label, label] += 1
    return segment_counts, transition_counts
