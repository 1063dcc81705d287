import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm.arrays import find_previous_occurrences

# Hashes that differ in their high bits, in their low bits alone, or not at all.
HASHES = st.builds(
    lambda high, low: high << 60 | low,
    st.integers(0, 15),
    st.sampled_from([0, 0, 0, 1, 1 << 20]),
)


@given(st.lists(HASHES, max_size=40))
def test_find_previous_occurrences_matches_brute_force(hashes):
    expected = [
        max((j for j in range(i) if hashes[j] == value), default=-1)
        for i, value in enumerate(hashes)
    ]
    assert find_previous_occurrences(np.array(hashes, np.uint64)).tolist() == expected
