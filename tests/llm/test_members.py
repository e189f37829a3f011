"""The membership filter grows with its keys, and holds all of them at any size."""

import numpy as np

from starmill.llm.members import filter_size, maybe_members, member_filter


def test_filter_holds_every_key_and_few_others(spark):
    others = np.arange(1 << 40, (1 << 40) + 20_000)
    for n in (0, 1_000, 50_000):
        keys = spark.range(n).selectExpr("id * 7919 - 5000 AS key")
        words = member_filter(keys, least=64).value
        assert maybe_members(words, np.arange(n) * 7919 - 5000).all()
        assert maybe_members(words, others).mean() < 0.08
        # Too small on purpose: it lets more through, but still all of its keys.
        full = member_filter(keys, least=64, most=1 << 10).value
        assert len(full) <= 16 and maybe_members(full, np.arange(n) * 7919 - 5000).all()


def test_size_follows_the_keys_up_to_a_bound():
    assert [filter_size(n, 64, 1 << 20) for n in (0, 8, 9, 1_000, 10**9)] == [64, 64, 128, 8_192, 1 << 20]
