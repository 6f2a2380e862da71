import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tablevet.llm.arrays import (
    Bytes,
    bounded_slices,
    lengths_to_offsets,
    run_sums,
    encode_varints,
    decode_varints,
)
from tests.llm.corpora import WORD_PATTERN


@given(st.lists(st.lists(st.integers(0, 2**62), max_size=6), max_size=6))
def test_varints_round_trip(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    encoded = encode_varints(values, lengths_to_offsets([len(run) for run in runs]))
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(runs))
    ] == runs


@given(st.lists(st.none() | st.text("ab é\n\t\x0b\x1c\xa0", max_size=8), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    text_bytes = Bytes.of(pa.array(["skipped", *texts], pa.string())[1:])
    starts, ends, offsets = text_bytes.words()
    words = [word.decode() for word in text_bytes.cut(starts, ends).to_pylist()]
    actual = [words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [WORD_PATTERN.findall(text or "") for text in texts]


@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 20))
def test_slices_cover_input_with_bounded_weight(weights, limit):
    batches = [
        weights[batch_slice]
        for batch_slice in bounded_slices(np.array(weights, np.int64), limit)
    ]
    assert [weight for batch in batches for weight in batch] == weights
    assert all(sum(batch[:-1]) < limit for batch in batches)


def test_empty_runs_sum_to_zero():
    assert run_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
