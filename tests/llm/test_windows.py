from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chandlery.llm import windows
from chandlery.llm.corpus import use_small_batches
from chandlery.llm.spans import merge_spans
from chandlery.llm.windows import segment_by_minimizer, window_hashes
from tests.llm.brute_force import find_runs

TEXTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60), min_size=1, max_size=4
)


def test_window_hashes_do_not_collide_on_low_entropy_input():
    data = np.random.default_rng(1).choice(
        np.array([0, 128], np.uint8), 200_000, p=[0.97, 0.03]
    )
    for width in (3, 8, 9, 51):
        window_bytes = [
            data[start : start + width].tobytes()
            for start in range(len(data) - width + 1)
        ]
        hashes = window_hashes(data, width).tolist()
        assert (
            len(set(window_bytes))
            == len(set(hashes))
            == len(set(zip(window_bytes, hashes, strict=True)))
        )


@given(TEXTS, st.integers(1, 12), st.integers(0, 12), st.sampled_from([3, 1000]))
def test_segment_minimizers_match_per_window_minimizers(
    texts, gram_size, extra_width, step
):
    data = np.array(sum(texts, []), np.uint8)
    width = gram_size + extra_width
    offsets = np.cumsum([0, *map(len, texts)])
    with patch.object(windows, "_STEP", step):
        segments = segment_by_minimizer(
            data, offsets[:-1], offsets[1:], width, gram_size
        )
    expected = [
        (
            text_index,
            start,
            start + window_hashes(data[start : start + width], gram_size).argmin(),
        )
        for text_index in range(len(texts))
        for start in range(offsets[text_index], offsets[text_index + 1] - width + 1)
    ]
    actual = [
        (text_index, window_start, anchor)
        for text_index, *span, anchor, _ in zip(*segments)
        for window_start in range(*span)
    ]
    assert actual == expected and len(set(segments.anchor)) == len(segments.anchor)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))))
def test_spans_merge_into_maximal_runs(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = [
        any((starts <= offset) & (offset < starts + lengths)) for offset in range(40)
    ]
    assert list(zip(*merge_spans(starts, starts + lengths))) == find_runs(covered)


def test_sets_arrow_batch_size_only_when_unset(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    use_small_batches(session)
    assert session.conf.get(conf_key) == "4m"
    session.conf.set(conf_key, "1m")
    use_small_batches(session)
    assert session.conf.get(conf_key) == "1m"
