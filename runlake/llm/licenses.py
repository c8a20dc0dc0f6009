"""Detect license texts and notices in documents, even when reflowed or lightly edited.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects a subset of each template's word trigrams as fingerprints.
An inverted index of the fingerprints yields candidate positions in a document, and a banded local alignment
around each candidate measures how much of the template is present.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.batches import map_batch_slices, to_utf8_bytes
from runlake.llm.license_templates import LicenseTemplate, standard_templates
from runlake.llm.words import TokenizedTexts, ngram_hashes

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_PREFILTER_BITS = 20
# Cap the total template size because the index is sent to every task.
_MAX_TEMPLATE_BYTES = 16 << 20
_MATCH_SCORE, _EDIT_COST = 2, 1

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# UTF-8 byte patterns for Latin-1 symbols (e.g. the copyright sign) and typographic spaces, dashes and quotes.
_UNICODE_PUNCTUATION_REPLACEMENTS = (
    (re.compile(rb"\xc2."), b"  "),
    (re.compile(rb"\xe2\x80."), b"   "),
)

_MATCHES_TYPE = "array<struct<license string, coverage double, matched_words int, start long, end long>>"


class Alignment(NamedTuple):
    """An alignment over words ``[first, end)`` of a text. Bit ``n`` of ``matched`` is set if template word ``n`` matched."""

    score: int
    first: int
    matched: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Return ``doc_id`` and its license ``matches``, in text order, for each input row. Requires no shuffle.

    Each match has the ``license``, its ``coverage`` (the fraction of template words found in order, at least
    ``min_coverage``), the ``matched_words`` count, and a zero-based ``[start, end)`` span in code points.
    Punctuation, line breaks and ASCII case are ignored. Any six consecutive words of a template are enough to make
    it a candidate, and insertions and deletions may shift the remainder by up to ``band`` words, or a quarter of
    the length of a short template. Among overlapping matches the highest alignment score wins; ties go to the
    shorter (more fully covered) template, then to the first license name.

    Null and empty texts have no matches, and long texts are never truncated. Null ids and duplicate rows are
    processed like any other row, other columns are ignored, and empty input produces empty output.
    """
    index = LicenseIndex(
        standard_templates() if templates is None else templates, min_coverage, band
    )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "matches": index.scan(to_utf8_bytes(batch["text"])),
        }

    return map_batch_slices(
        documents.select(F.col("doc_id").cast("long"), "text"),
        scan_batch,
        f"doc_id long, matches {_MATCHES_TYPE}",
    )


class LicenseIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ) -> None:
        if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_BYTES:
            raise ValueError(
                "The templates are too large to send to every task; scan for them in several passes."
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._band = band
        self._words = []
        self._postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = TokenizedTexts([_folded(template.text.encode())])
            ngrams = ngram_hashes(words.hashes(), _NGRAM_SIZE)
            if not len(ngrams):
                raise ValueError(
                    f"A template of {template.license} has fewer than {_NGRAM_SIZE} words."
                )
            self._words.append(words.between(0, len(words.starts)))
            for position in winnow(
                ngrams, min(_WINNOW_WINDOW, max(len(ngrams) // 8, 1))
            ):
                self._postings[int(ngrams[position])].append((template_idx, position))
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[
            [fingerprint >> (64 - _PREFILTER_BITS) for fingerprint in self._postings]
        ] = True

    def scan(self, texts: Sequence[bytes]) -> list[list[dict]]:
        words = TokenizedTexts([_folded(text) for text in texts])
        alignments = defaultdict(list)
        for (text_idx, template_idx), diagonals in self._candidates(words).items():
            alignments[text_idx] += [
                (template_idx, alignment)
                for alignment in self._align_around(
                    words, text_idx, template_idx, diagonals
                )
            ]
        return [
            self._best_matches(words, text_idx, text, alignments[text_idx])
            for text_idx, text in enumerate(texts)
        ]

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each (text, template) pair to the template start positions implied by its fingerprint hits."""
        ngrams = ngram_hashes(words.hashes(), _NGRAM_SIZE)
        diagonals = defaultdict(set)
        for word_idx in np.flatnonzero(
            self._screen[ngrams >> np.uint64(64 - _PREFILTER_BITS)]
        ).tolist():
            for template_idx, position in self._postings.get(int(ngrams[word_idx]), ()):
                if words.owners[word_idx] == words.owners[word_idx + _NGRAM_SIZE - 1]:
                    diagonals[int(words.owners[word_idx]), template_idx].add(
                        word_idx - position
                    )
        return diagonals

    def _align_around(
        self,
        words: TokenizedTexts,
        text_idx: int,
        template_idx: int,
        diagonals: set[int],
    ) -> Iterator[Alignment]:
        template = self._words[template_idx]
        band = min(self._band, max(len(template) // 4, 1))
        required = set(_folded(self._templates[template_idx].required.encode()).split())
        for low, high in _group_into_ranges(sorted(diagonals), band):
            window_start = max(low - band, int(words.firsts[text_idx]))
            window = words.between(
                window_start,
                min(high + band + len(template), words.firsts[text_idx + 1]),
            )
            window_words = set(window)
            if (
                not required <= window_words
                or sum(w in window_words for w in template) / len(template)
                < self._min_coverage
            ):
                continue
            alignment = align(
                template, window, low - band - window_start, high + band - window_start
            )
            matched_words = [
                word
                for position, word in enumerate(template)
                if alignment.matched >> position & 1
            ]
            if len(matched_words) / len(
                template
            ) >= self._min_coverage and required.issubset(matched_words):
                yield alignment._replace(
                    first=window_start + alignment.first,
                    end=window_start + alignment.end,
                )

    def _best_matches(
        self,
        words: TokenizedTexts,
        text_idx: int,
        text: bytes,
        alignments: list[tuple[int, Alignment]],
    ) -> list[dict]:
        if not alignments:
            return []
        # A code point offset is the byte offset minus the number of preceding UTF-8 continuation bytes.
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        ranked = sorted(
            (-a.score, len(self._words[idx]), self._templates[idx].license, a)
            for idx, a in alignments
        )
        matches, covered_positions = [], set()
        for _, template_length, license_name, alignment in ranked:
            if covered_positions.isdisjoint(
                word_range := range(alignment.first, alignment.end)
            ):
                covered_positions.update(word_range)
                byte_span = (
                    np.array([words.starts[word_range[0]], words.ends[word_range[-1]]])
                    - words.text_starts[text_idx]
                )
                start, end = (
                    byte_span - np.searchsorted(continuation_offsets, byte_span)
                ).tolist()
                num_matched = alignment.matched.bit_count()
                matches.append(
                    dict(
                        license=license_name,
                        coverage=num_matched / template_length,
                        matched_words=num_matched,
                        start=start,
                        end=end,
                    )
                )
        return sorted(matches, key=lambda match: match["start"])


def winnow(hashes: np.ndarray, window_size: int) -> list[int]:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(window_size - 1, len(hashes)) - windows[:, ::-1].argmin(axis=1)
    ).tolist()


def align(
    template: Sequence[bytes], words: Sequence[bytes], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, comparing template word ``n`` to words ``n + low`` to ``n + high``."""
    best = (0, 0, 0, 0)
    prev_row = {}
    empty_cell = (0, 0, 0)
    for row, template_word in enumerate(template):
        curr_row = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            if words[column] == template_word:
                score, start, match_mask = prev_row.get(column - 1, (0, column, 0))
                curr_row[column] = (score + _MATCH_SCORE, start, match_mask | 1 << row)
                best = max(best, (*curr_row[column], column + 1))
            else:
                predecessors = (
                    prev_row.get(column - 1, empty_cell),
                    prev_row.get(column, empty_cell),
                    curr_row.get(column - 1, empty_cell),
                )
                score, start, match_mask = max(predecessors)
                if score > _EDIT_COST:
                    curr_row[column] = (score - _EDIT_COST, start, match_mask)
        prev_row = curr_row
    return Alignment(*best)


def _group_into_ranges(values: list[int], max_width: int) -> list[list[int]]:
    """Group sorted values into ``[min, max]`` ranges no wider than ``max_width``."""
    ranges = []
    for value in values:
        if ranges and value - ranges[-1][0] <= max_width:
            ranges[-1][1] = value
        else:
            ranges.append([value, value])
    return ranges


def _folded(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace punctuation with spaces, preserving byte offsets."""
    for pattern, replacement in _UNICODE_PUNCTUATION_REPLACEMENTS:
        text = pattern.sub(replacement, text)
    return text.translate(_NORMALIZATION_TABLE)
