import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from runlake.llm.memo import SetAssociativeCache


def to_binary_array(strings):
    return pa.array(list(strings), pa.binary())


def test_keys_differing_only_in_padding_do_not_collide():
    cache = SetAssociativeCache(1024)
    pairs = {
        b"": b"empty",
        b"\0": b"",
        b"a": b"\0\0",
        b"a\0": b"x\0",
        b"k" * 23: b"v" * 23,
    }
    for key, value in pairs.items():
        assert cache.get(to_binary_array([key])).to_pylist() == [None]
        cache.offer(to_binary_array([key]), to_binary_array([value]))
    assert cache.get(to_binary_array(pairs)).to_pylist() == list(pairs.values())


def test_oversized_entries_are_not_cached_or_matched_by_prefix():
    cache = SetAssociativeCache(1024)
    cache.offer(
        to_binary_array([b"k" * 23, b"k" * 24, b"short"]),
        to_binary_array([b"fits", b"long key", b"v" * 24]),
    )
    assert cache.get(
        to_binary_array([b"k" * 23, b"k" * 24, b"k" * 279, b"short"])
    ).to_pylist() == [b"fits", None, None, None]


def test_full_cache_retains_earliest_keys_and_latest_key():
    cache = SetAssociativeCache(4)
    keys = [b"%d" % i for i in range(6)]
    for key in keys:
        cache.offer(to_binary_array([key]), to_binary_array([key]))
    assert cache.get(to_binary_array(keys)).to_pylist() == [
        b"0",
        b"1",
        b"2",
        None,
        None,
        b"5",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=30))), st.sampled_from([1, 16, 1024]))
def test_lookup_never_returns_value_of_another_key(batches, capacity):
    cache = SetAssociativeCache(capacity)
    for keys in batches * 2:
        assert all(
            value in (None, key[::-1])
            for key, value in zip(keys, cache.get(to_binary_array(keys)).to_pylist())
        )
        cache.offer(to_binary_array(keys), to_binary_array(key[::-1] for key in keys))
