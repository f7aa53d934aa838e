from math import log2

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantroom.llm.elias_fano import EliasFano


@given(
    st.lists(
        st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1)), max_size=400
    ).map(sorted)
)
def test_serialization_round_trip_preserves_values(values):
    sequence, remaining_bytes = EliasFano.from_bytes(
        EliasFano.of(np.array(values, np.uint64)).to_bytes() + b"rest"
    )
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert remaining_bytes == b"rest"


def test_encodes_offsets_in_near_optimal_space():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 2000, 50_000)
    lengths[1234] = 5_000_000
    offsets = lengths.cumsum()
    sequence = EliasFano.of(offsets)
    ranks = rng.integers(0, len(offsets), 5000)
    assert (sequence.select(ranks) == offsets[ranks]).all()
    assert 8 * len(sequence.to_bytes()) / len(offsets) < log2(lengths.mean()) + 2.3


def test_rejects_unsorted_values_and_out_of_range_ranks():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).select([2])
