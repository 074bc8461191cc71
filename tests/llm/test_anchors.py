import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.anchors import iter_text_chunks, find_anchors
from tests.llm.corpus import random_text

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"\xff\0", b"abcdefghijk", b"z" * 30]), max_size=12
    ).map(b"".join)
)


def anchors_by_text(texts, window_size):
    """Return each text's anchors, with offsets relative to the start of that text."""
    result = []
    for chunk in iter_text_chunks(
        [pa.record_batch({"bytes": pa.array(texts, pa.binary())})]
    ):
        anchors = find_anchors(chunk, window_size)
        anchors_by_row = [[] for _ in range(len(chunk.rows))]
        row_indices = chunk.row_at(anchors[2])
        anchors[:3] -= chunk.offsets[row_indices]
        for row_index, anchor in zip(row_indices, anchors.T.tolist()):
            anchors_by_row[row_index].append(anchor)
        result += anchors_by_row
    return result


@settings(deadline=None)
@given(TEXTS, st.integers(8, 70))
def test_each_window_has_one_content_defined_anchor(texts, window_size):
    seen = {}
    for text, anchors in zip(texts, anchors_by_text(texts, window_size), strict=True):
        windows = [
            (offset, anchor_pos - offset, digest)
            for start, end, anchor_pos, digest in anchors
            for offset in range(start, end)
        ]
        assert [offset for offset, *_ in windows] == list(
            range(len(text) - window_size + 1)
        )
        for offset, *anchor in windows:
            assert (
                seen.setdefault(text[offset : offset + window_size], anchor) == anchor
            )


def test_long_text_anchors_are_independent_of_slice_and_chunk_boundaries():
    text = random_text(1, 20_000).encode()
    [expected] = anchors_by_text([text], 100)
    assert anchors_by_text([text, b"", b"short"] * 12, 100) == [expected, [], []] * 12
