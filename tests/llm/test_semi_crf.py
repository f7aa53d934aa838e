from itertools import pairwise

import numpy as np
import pytest

from plantroom.llm.semi_crf import Lattice, SemiCrf, compute_marginals

NUM_LABELS = 3


def make_random_problem(seed, num_tokens):
    rng = np.random.default_rng(seed)
    segments = [
        (start, end)
        for start in range(num_tokens)
        for end in range(start + 1, min(num_tokens, start + 3) + 1)
        if start == 0 or rng.random() < 0.7
    ]
    transitions = np.random.default_rng(seed // 2).normal(
        scale=0.5, size=(NUM_LABELS, NUM_LABELS)
    )
    transitions[0, 0] = 0
    features = {str(segment): index for index, segment in enumerate(segments, 1)}
    model = SemiCrf(
        features,
        rng.normal(scale=3, size=(len(segments) + 1, NUM_LABELS)) - 1,
        transitions,
    )
    return model, Lattice(num_tokens, segments, [(name,) for name in features])


def enumerate_segmentations(model, lattice):
    """Yield the score, entities and label transitions of every possible segmentation."""

    def enumerate_paths(start):
        if start == lattice.tokens:
            return [[]]
        entities = [
            (*segment, label)
            for segment in lattice.segments
            if segment[0] == start
            for label in (1, 2)
        ]
        return [
            [span, *suffix]
            for span in [(start, start + 1, 0), *entities]
            for suffix in enumerate_paths(span[1])
        ]

    for path in enumerate_paths(0):
        label_pairs = list(pairwise([0, *(label for _, _, label in path)]))
        entities = [span for span in path if span[2]]
        score = sum(
            model.weights[model.features[str(span[:2])], span[2]] for span in entities
        )
        yield score + sum(
            model.transitions[pair] for pair in label_pairs
        ), entities, label_pairs


@pytest.mark.parametrize("seed", range(12))
def test_decode_returns_highest_scoring_segmentation(seed):
    model, lattice = make_random_problem(seed, 6)
    assert model.decode(lattice) == max(enumerate_segmentations(model, lattice))[1]


def test_marginals_match_brute_force_enumeration():
    problems = [make_random_problem(0, 5), make_random_problem(1, 3)]
    expected_marginals = []
    expected_transitions = np.zeros((NUM_LABELS, NUM_LABELS))
    for model, lattice in problems:
        paths, marginals = list(enumerate_segmentations(model, lattice)), np.zeros(
            (len(lattice.segments), NUM_LABELS)
        )
        normalizer = sum(np.exp(score) for score, _, _ in paths)
        for score, entities, label_pairs in paths:
            for start, end, label in entities:
                marginals[lattice.segments.index((start, end)), label] += (
                    np.exp(score) / normalizer
                )
            for pair in label_pairs:
                expected_transitions[pair] += np.exp(score) / normalizer
        expected_marginals.append(marginals)
    scores = np.concatenate([model.weights[1:] for model, _ in problems])
    actual = compute_marginals(
        [lattice for _, lattice in problems], scores, problems[0][0].transitions
    )
    assert np.allclose(actual[0], np.concatenate(expected_marginals)) and np.allclose(
        actual[1], expected_transitions
    )
