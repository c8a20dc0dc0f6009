"""Task-local content-defined chunking, and tokenization that reuses already encoded chunks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from runlake.llm.memo import SetAssociativeCache

ChunkCache = Mapping[bytes, bytes]

# Each step doubles the rolling hash window, up to 32 characters. The multipliers are arbitrary odd numbers.
_ROLLING_HASH_STEPS = (
    (1, 0x85EBCA6B),
    (2, 0xC2B2AE35),
    (4, 0x27D4EB2F),
    (8, 0x165667B1),
    (16, 0x9E3779B1),
)
_HASH_WINDOW_SIZE = 32
# UTF-8 leading bytes of characters that cannot be whitespace.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_ENCODE_BATCH_SIZE = 128
_INITIAL_MARGIN = 8
_SPLIT_PROBE_TEXT = "It's of the 12 345 ,, (a) e.g. it, it.  b\n c \n\n d\t é ́ 中 文"


def chunks(text: str, mean_chars: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start, end and 128-bit digest of each reusable content-defined chunk of ``text``.

    A boundary is placed wherever the rolling hash of the last 32 characters is below a threshold, even mid-word.
    A passage is therefore chunked the same way at any offset, and an edit only affects nearby chunks. Chunks
    without a space are skipped, because re-encoding their boundaries would re-encode the entire chunk.
    """
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    for shift, multiplier in _ROLLING_HASH_STEPS:
        hashes[shift:] += hashes[:-shift] * np.uint32(multiplier)
    ends = np.flatnonzero(hashes[:-1] < (1 << 32) // mean_chars) + 1
    for start, end in pairwise(
        [0, *ends[np.diff(ends, prepend=0) >= _HASH_WINDOW_SIZE].tolist(), len(text)]
    ):
        if " " in (chunk := text[start:end]):
            yield start, end, xxhash.xxh3_128_digest(chunk.encode())


class CachingCodec:
    """Tokenizer wrapper that caches up to ``memo_words`` words. Token ids are packed into two or four bytes each."""

    def __init__(self, tokenizer_json: str, memo_words: int = 1 << 19) -> None:
        self._definition = tokenizer_json
        self._memo_words = memo_words
        self._is_checked = False

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self._tokens) <= 1 << 16 else "<u4")

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_id = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        return pa.array(
            [token_by_id.get(token_id) for token_id in range(max(token_by_id) + 1)],
            pa.string(),
        )

    @cached_property
    def _memo(self) -> SetAssociativeCache:
        return SetAssociativeCache(self._memo_words)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text. Only words missing from the cache are tokenized."""
        if not self._is_checked:
            self._check_splitting()
        words = _split_at_word_boundaries(texts)
        dict_encoded = words.values.dictionary_encode()
        cached_ids = self._memo.get(dict_encoded.dictionary)
        uncached_words = dict_encoded.dictionary.filter(cached_ids.is_null())
        new_ids = pa.array(
            self._encode_plainly(uncached_words.cast(pa.string()).to_pylist()),
            pa.binary(),
        )
        self._memo.offer(uncached_words, new_ids)
        ids_per_word = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), new_ids
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
        ).to_pylist()

    def encode_reusing(
        self, texts: Sequence[str], chunk_caches: Sequence[ChunkCache], mean_chars: int
    ) -> list[bytes]:
        """Return the same result as ``encode``, reusing ids from each text's chunk cache, keyed by digest."""
        segments_per_text = [
            _segment_by_cached_chunks(text, cache, mean_chars)
            for text, cache in zip(texts, chunk_caches)
        ]
        uncached_texts = [
            text[start:end]
            for text, segments in zip(texts, segments_per_text)
            for start, end, ids in segments
            if ids is None
        ]
        new_ids = iter(self.encode(uncached_texts))
        encoded = []
        for text, segments in zip(texts, segments_per_text):
            buffer = bytearray()
            for start, end, ids in segments:
                self._append(
                    buffer, text, start, end, next(new_ids) if ids is None else ids
                )
            encoded.append(bytes(buffer))
        return encoded

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Nulls and out-of-vocabulary ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        if tokens.null_count:
            offsets -= np.searchsorted(
                np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
            )
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if self.tokenizer.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self.tokenizer.decoder.decode, token_lists.to_pylist()), pa.string()
        )

    def unpack(self, packed: list[bytes]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, packed)]) // self.id_type.itemsize
        ids = np.frombuffer(b"".join(packed), self.id_type).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _check_splitting(self) -> None:
        """Validate that no token spans the word boundaries at which texts are split."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = " ".join([*added_tokens, _SPLIT_PROBE_TEXT])
        full_ids, *ids_per_word = self._encode_plainly(
            [
                probe_text,
                *(
                    word.decode()
                    for word in _split_at_word_boundaries([probe_text])[0].as_py()
                ),
            ]
        )
        if self.tokenizer.pre_tokenizer is None or full_ids != b"".join(ids_per_word):
            raise ValueError(
                "The tokenizer does not split texts at spaces and punctuation."
            )
        self._is_checked = True

    def _append(
        self, ids: bytearray, text: str, boundary: int, end: int, segment_ids: bytes
    ) -> None:
        """Extend ``ids`` in place from the encoding of ``text[:boundary]`` to that of ``text[:end]``.

        ``segment_ids`` is the encoding of ``text[boundary:end]`` on its own. A window around the boundary is
        re-encoded and widened until its first and last tokens match the existing ones, which shows that the split
        did not affect any tokens outside the window.
        """
        if boundary == 0:
            ids += segment_ids
            return
        id_size = self.id_type.itemsize
        margin = _INITIAL_MARGIN
        while True:
            start = max(text.rfind(" ", 0, max(boundary - margin, 0)), 0)
            stop = text.find(" ", boundary + margin, end)
            stop = end if stop < 0 else stop
            left_ids, right_ids, window_ids = self._encode_plainly(
                [text[start:boundary], text[boundary:stop], text[start:stop]]
            )
            left_matches = start == 0 or (
                left_ids
                and ids.endswith(left_ids)
                and window_ids.startswith(left_ids[:id_size])
            )
            right_matches = stop == end or (
                right_ids
                and segment_ids.startswith(right_ids)
                and window_ids.endswith(right_ids[-id_size:])
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :] = (
                    window_ids + segment_ids[len(right_ids) :]
                )
                return
            margin *= 2

    def _encode_plainly(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, self.id_type).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.id_type.itemsize
            )
            encoded += [packed[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded


def _segment_by_cached_chunks(
    text: str, cache: ChunkCache, mean_chars: int
) -> list[tuple[int, int, bytes | None]]:
    """Split ``text`` into (start, end, ids) segments: cached chunks, and the gaps around them with ids of None."""
    segments, prev_end = [], 0
    for start, end, digest in chunks(text, mean_chars) if cache else ():
        if digest in cache:
            segments += [(prev_end, start, None), (start, end, cache[digest])]
            prev_end = end
    return [
        (start, end, ids)
        for start, end, ids in (*segments, (prev_end, len(text), None))
        if start < end
    ]


def _split_at_word_boundaries(texts: Sequence[str]) -> pa.ListArray:
    """Split each text's UTF-8 bytes before every space that starts a word and every period or comma that ends one."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE.take(data[1:])
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
