from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shoptally.llm.tasks import rebatch_by_group
from shoptally.llm.units import WordBatch


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(0, 1000))
def test_rebatching_preserves_rows_without_splitting_groups(
    keys, rows_per_batch, batch_bytes
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        rows_per_batch
    )
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, "key", batch_bytes)
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_batch)
    )


@given(
    st.lists(
        st.lists(st.sampled_from([b" ", b"\n", b"\0", b"a", b"12345678", b"\xff"]))
    )
)
def test_word_hashes_match_iff_words_are_equal(fragment_lists):
    texts = list(map(b"".join, fragment_lists))
    words = WordBatch(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
