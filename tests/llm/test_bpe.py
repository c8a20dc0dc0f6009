import hashlib
import os
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from runlake.llm.bpe import decode_ids, encode_texts
from runlake.llm.bpe_chunks import CachingCodec, chunks
from runlake.llm.corpus import default_tokenizer_file
from runlake.llm.queries import token_digests
from tests.llm.support import documents, mutate_words, prose, read_sample_rows, table
from tests.support.build import LARGE_SCALE_CONF, settings
from tests.support.compare import assert_same_rows, collect_sorted_tuples

# Synthetic fragments that stress chunk boundaries: contractions, special tokens, combining marks and varied whitespace.
EDGE_CASE_FRAGMENTS = [
    *"aeΣİ'sl1.!, \n\t\u00a0\u2028\x1f\u0301\u0316\u1100\u1161😀中",
    " ",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name):
    return os.path.join(os.path.dirname(default_tokenizer_file()), name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    return CachingCodec(Tokenizer.from_file(get_tokenizer_path(request.param)).to_str())


def reference_encode_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def encode_chunks(codec, text, mean_chars):
    return {
        digest: codec.encode([text[start:end]])[0]
        for start, end, digest in chunks(text, mean_chars)
    }


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sets(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=2),
)
def test_chunked_encoding_matches_full_text_encoding(codec, rng, alphabet):
    text = "".join(rng.choices([*sorted(alphabet), " "], k=600))
    cached_chunks = {
        digest: ids
        for digest, ids in encode_chunks(codec, text, 32).items()
        if rng.random() < 0.8
    }
    ids = codec.unpack(codec.encode_reusing([text, text], [cached_chunks, {}], 32))
    assert (
        list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
        == [reference_encode_decode(codec.tokenizer, text)] * 2
    )


def test_cached_chunks_are_not_reencoded(codec):
    text = prose(1, 5000)
    cached_chunks = encode_chunks(codec, text, 1024)
    fresh_codec = CachingCodec(codec.tokenizer.to_str())
    with mock.patch.object(
        fresh_codec, "_encode_plainly", wraps=fresh_codec._encode_plainly
    ) as encode_spy:
        ids = fresh_codec.unpack(
            fresh_codec.encode_reusing([text], [cached_chunks], 1024)
        )
    assert ids[0].as_py() == reference_encode_decode(codec.tokenizer, text)[0]
    assert (
        sum(
            len(segment)
            for call in encode_spy.call_args_list
            for segment in call.args[0]
        )
        < len(text) / 10
    )


def test_full_word_cache_does_not_change_ids(codec):
    small_cache_codec = CachingCodec(codec.tokenizer.to_str(), memo_words=32)
    for text in ("", "a", *(prose(seed, 200) for seed in range(5))):
        assert (
            small_cache_codec.unpack(small_cache_codec.encode([text]))[0].as_py()
            == reference_encode_decode(codec.tokenizer, text)[0]
        )
    assert (small_cache_codec._memo._keys != b"").sum() == 32


def test_chunk_boundaries_are_stable_when_passage_is_shifted():
    passage = prose(2, 3000)
    original_digests, shifted_digests = (
        {digest for *_, digest in chunks(text, 256)}
        for text in (passage, f"{prose(3, 77)}{passage}!")
    )
    assert len(original_digests) > 50 and len(original_digests - shifted_digests) <= 3


@pytest.mark.parametrize("session_settings", [{}, LARGE_SCALE_CONF])
def test_encodes_shared_passages_and_edge_case_rows(spark, session_settings):
    passage = prose(4, 400)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = [
        (doc_id, f"{prose(doc_id, doc_id)}{mutate_words(passage, doc_id, 2)}")
        for doc_id in range(30)
    ]
    rows += [
        rows[0],
        (None, passage),
        (40, None),
        (41, ""),
        (42, prose(5, 200_000)),
        (43, "x" * 20_000),
        (43, "y"),
    ]
    with settings(spark, session_settings):
        result = encode_texts(
            documents(spark, rows),
            default_tokenizer_file(),
            with_decoded=True,
            chunk_chars=64,
        )
        result = result.collect()
    expected = [
        (doc_id, *reference_encode_decode(tokenizer, text)) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids, row.decoded) for row in result], expected)
    assert all(row.shared_chunks > 10 for row in result if row.doc_id in range(30))


def test_byte_level_encoding_round_trips(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, "".join(EDGE_CASE_FRAGMENTS) * 40), (2, prose(6, 500)), (3, "")]
    assert (
        collect_sorted_tuples(
            decode_ids(
                encode_texts(documents(spark, rows), tokenizer_path), tokenizer_path
            )
        )
        == rows
    )


def test_decoding_skips_null_and_invalid_ids(spark):
    ids_df = table(
        spark,
        [(1, None), (2, [None, 320, -1, 10**6, 320]), (3, [320])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_tuples(
        decode_ids(ids_df.coalesce(1), default_tokenizer_file())
    ) == [(1, ""), (2, "a</w> a</w>"), (3, "a</w>")]


def test_empty_input_returns_no_rows(spark):
    assert encode_texts(documents(spark, []), default_tokenizer_file()).count() == 0


def test_rejects_tokenizer_that_does_not_split_on_spaces(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.pre_tokenizer = None
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(PythonException, match="does not split"):
        encode_texts(
            documents(spark, [(1, "text")]), str(tmp_path / "unsplit.json")
        ).collect()


def test_query_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids, decoded = reference_encode_decode(tokenizer, row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        token_digests(spark, sample_dir).drop("shared_chunks").collect(), expected
    )
