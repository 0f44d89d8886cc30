"""Round-trip tests for packed integer and string encodings."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from menuledger.llm import packed
from menuledger.llm.tasks import sizes_to_offsets

NUMBERS = st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 2**14 - 1, 2**14])


@given(st.lists(st.lists(NUMBERS, max_size=5), max_size=4))
def test_varint_runs_decode_independently(runs):
    numbers = np.array([number for run in runs for number in run], np.int64)
    column = packed.encode_varints(numbers, sizes_to_offsets(list(map(len, runs))))
    assert packed.decode_varints(column).tolist() == numbers.tolist()
    assert [
        packed.decode_varints(column.slice(i, 1)).tolist() for i in range(len(runs))
    ] == runs


@given(st.lists(st.text(), min_size=1, max_size=5))
def test_flatten_bytes_round_trips_sliced_column(texts):
    data, offsets = packed.flatten_bytes(
        pa.chunked_array([pa.array(texts).slice(1), pa.array(texts)])
    )
    assert packed.to_binary_array(data, offsets).to_pylist() == [
        text.encode() for text in texts[1:] + texts
    ]


def test_run_offsets_delimit_consecutive_equal_values():
    assert packed.run_offsets(np.array([4, 4, 7, 4])).tolist() == [0, 2, 3, 4]
    assert packed.run_offsets(np.array([])).tolist() == [0]
