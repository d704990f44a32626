import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.batches import chunks, lower_ascii, split_words, sum_segments


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é\n\x1c\u00a0", max_size=8).map(str.encode), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    words, counts = split_words(
        lower_ascii(pa.array([b"sliced off", *texts], pa.binary())[1:])
    )
    assert words.to_pylist() == [
        word for text in texts for word in text.lower().split()
    ]
    assert counts.tolist() == [len(text.split()) for text in texts]


def test_oversized_row_gets_its_own_chunk():
    assert list(chunks(np.array([2, 3, 0, 9, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert sum_segments(np.array([]), np.array([0])).tolist() == [0]
