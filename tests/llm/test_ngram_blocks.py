"""Tests for selecting n-grams by shard in each language model pass."""

import numpy as np
import pytest

from highstreet.llm.language_model import _BlockNgrams, _compress_int64


@pytest.mark.parametrize("shard_count", [1, 3, 7, 24])
def test_boundary_hashes_are_assigned_to_correct_shard(shard_count):
    bounds = [(shard << 32) // shard_count << 32 for shard in range(shard_count)]
    values = [
        (bound + offset) % 2**64
        for bound in bounds
        for offset in (-1, 0, 2**32 - 1, 2**32)
    ]
    hashes = np.array(values, np.uint64)
    columns = {
        "lengths": np.array([len(values)]),
        "hashes": hashes,
        "codes": np.arange(len(values)),
    }
    ngrams = _BlockNgrams(
        {name: _compress_int64(array) for name, array in columns.items()},
        1,
        shard_count,
    )
    for shard in range(shard_count):
        expected = hashes[ngrams.shards_of(hashes) == shard]
        assert ngrams.in_shards(range(shard, shard + 1)).tolist() == expected.tolist()
