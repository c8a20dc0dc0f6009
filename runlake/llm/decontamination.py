"""Benchmark contamination detection using a prefix-filtered set similarity join and only DataFrame functions.

A *probe* is a benchmark item, or a sliding window over one, represented as a set of word shingles. It matches a
document span of the same length that contains enough of those shingles. If a match requires ``need`` of ``n``
shingles, it must contain at least one of any ``n - need + 1``. Only that many are joined, choosing the rarest in
the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    lower_ascii,
    anti_join_documents,
)
from runlake.llm.sieve import build_bloom_filter, probe_bloom_filter
from runlake.operators.joins import adaptive_join, null_safe_join
from runlake.session import reliable_checkpoint

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return the rows of ``documents`` with no ``find_contamination`` match, preserving all columns."""
    report = find_contamination(documents, benchmark, **match_options, list_clean=False)
    return anti_join_documents(
        documents, reliable_checkpoint(report.select(*DOCUMENT_KEY))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int | None = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    verbatim: bool = True,
    list_clean: bool = True,
) -> DataFrame:
    """Report the overlap of each document (``doc_id``, ``text``) with the benchmark items (``item_id``, ``text``).

    Probes are sliding windows of ``window_words`` words over each item. The whole item is a single probe if it is
    shorter or ``window_words`` is None. A match must contain at least ``min_containment`` of a probe's shingles and,
    if ``verbatim``, its exact word sequence. Words are extracted with ``WORD_PATTERN``, ignoring ASCII case.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match), the sorted matching
    ``items``, the maximum ``containment``, and ``spans``: contiguous ranges of matched words, from the zero-based
    ``start`` to the exclusive ``end``. There is one row per input row or, if ``list_clean`` is False, one per
    distinct id and text with a match.

    Null and empty texts have no words and never match. Texts of any length are scanned in full. Duplicate rows get
    the same result, and a null ``doc_id`` is processed normally. An item with a null id counts towards matched words
    but is omitted from ``items``. Items that share a window are all listed. Other columns are ignored. Either table
    may be empty.
    """
    windows = reliable_checkpoint(_build_probes(benchmark, window_words, shingle_words))
    probes = (
        windows.drop("item_id")
        .dropDuplicates(["probe"])
        .withColumn("tokens", F.array_distinct("shingles"))
    )
    # Round before ceil so that floating-point error cannot push a product such as 0.7 * 10 above 7.
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("tokens") * min_containment, 9)), F.lit(1)
    )
    probes = reliable_checkpoint(probes.withColumn("need", min_overlap))
    widths, max_shingles = probes.agg(
        F.collect_set("width"), F.max(F.size("shingles"))
    ).first()

    bloom_filter = build_bloom_filter(
        probes.select(F.explode("tokens").alias("shingle")),
        F.xxhash64(F.split("shingle", " ")),
    )
    scanned = reliable_checkpoint(
        _scan(documents, bloom_filter, widths or [shingle_words])
    )
    hits = scanned.filter(F.col("shingle").isNotNull())
    # Each position can start one shingle per width.
    max_hit_distance = max_shingles * len(widths) - 1 if widths else 0
    matches = _verify_candidates(
        _candidates(hits, _rarest_shingle_prefixes(probes, hits), max_hit_distance),
        probes,
    )
    if verbatim:
        matches = matches.filter("is_verbatim")
    probe_items = windows.select("probe", "item_id")
    id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
    matches = adaptive_join(
        matches,
        probe_items,
        ["probe"],
        row_bytes=id_bytes + 16,
        spread_by="doc_id",
        how="inner",
    )
    report = _build_report(matches)
    return (
        _include_clean_documents(report, scanned.filter("is_first"))
        if list_clean
        else report
    )


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce(text_column, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _sliding_windows(words: Column, length: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda start: F.slice(words, start, length),
    )


def _build_probes(
    benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> DataFrame:
    """Return one row per item and probe, with its ``length`` in words and ordered ``shingles`` of ``width`` words."""
    words = F.col("words")
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size(words) > 0
    )
    length = F.least(F.size(words), F.lit(window_words).cast("int"))
    windows = items.select(
        "item_id", F.explode(_sliding_windows(words, length)).alias("words")
    ).distinct()
    width = F.least(F.size(words), F.lit(shingle_words))
    return windows.select(
        "item_id",
        F.xxhash64(words).alias("probe"),
        F.size(words).alias("length"),
        width.alias("width"),
        F.transform(
            _sliding_windows(words, width), lambda shingle: F.array_join(shingle, " ")
        ).alias("shingles"),
    )


def _scan(
    documents: DataFrame, bloom_filter: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each ``shingle`` that passes the benchmark's Bloom filter, with its ``position``.

    This is the only pass over the texts. Every document has one row flagged ``is_first``, with a null shingle if
    necessary, so that its ``n_words`` is retained.
    """
    words = F.col("words")
    offsets = range(max(widths))
    tokenized = select_with_key(documents, _words("text").alias("words")).withColumn(
        "n_words", F.size(words)
    )
    ngrams = F.arrays_zip(
        *(F.slice(words, F.lit(n + 1), "n_words").alias(f"word{n}") for n in offsets)
    )
    positions = (
        tokenized.select(
            *DOCUMENT_KEY,
            "n_words",
            F.posexplode_outer(ngrams).alias("position", "following"),
        )
        .withColumn("position", F.coalesce("position", F.lit(0)))
        .withColumn("width", F.explode(F.lit(sorted(widths))))
    )
    word_columns = [
        F.when(F.col("width") > n, F.col("following")[f"word{n}"]) for n in offsets
    ]
    probed = probe_bloom_filter(
        positions.withColumn("hashed", F.xxhash64(*word_columns)),
        bloom_filter,
        F.col("hashed"),
    )
    is_hit = F.col("passes") & (F.col("position") + F.col("width") <= F.col("n_words"))
    shingle = F.when(is_hit, F.concat_ws(" ", *word_columns)).alias("shingle")
    is_first = (F.col("position") == 0) & (F.col("width") == min(widths))
    filtered = probed.filter(is_hit | is_first)
    return filtered.select(
        *DOCUMENT_KEY, "n_words", "position", shingle, is_first.alias("is_first")
    )


def _rarest_shingle_prefixes(probes: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each probe's prefix: enough of its rarest shingles that any match must contain one.

    Prefix shingles absent from the corpus are dropped, since they cannot join.
    """
    frequencies = reliable_checkpoint(
        hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    prefix_size = (F.size("tokens") - F.col("need") + 1).alias("prefix_size")
    tokens = probes.select(
        "probe",
        "length",
        "width",
        "need",
        prefix_size,
        F.explode("tokens").alias("shingle"),
    )
    tokens = adaptive_join(
        tokens,
        frequencies,
        ["shingle"],
        row_bytes=F.octet_length("shingle") + 8,
        spread_by="probe",
    )
    rank = F.row_number().over(
        Window.partitionBy("probe").orderBy(F.asc_nulls_first("frequency"), "shingle")
    )
    prefixes = tokens.withColumn("rank", rank).filter(
        (F.col("rank") <= F.col("prefix_size")) & (F.col("frequency") > 0)
    )
    return reliable_checkpoint(
        prefixes.select("shingle", "probe", "length", "width", "need")
    )


def _candidates(
    hits: DataFrame, prefixes: DataFrame, max_hit_distance: int
) -> DataFrame:
    """Generate probe-length candidate spans around each prefix shingle, with the hits they contain in ``inside``.

    The length filter requires a document long enough for the minimum overlap. The positional filter requires a
    span to lie within the document and contain that many hits. Hits in the same span are never more than
    ``max_hit_distance`` hits apart.
    """
    sorted_hits = F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias(
        "hits"
    )

    def with_neighbours(hit: Column, index: Column) -> Column:
        return hit.withField(
            "near",
            F.slice(
                "hits",
                F.greatest(index - max_hit_distance, F.lit(0)) + 1,
                2 * max_hit_distance + 1,
            ),
        )

    postings = hits.groupBy(*DOCUMENT_KEY, "n_words").agg(sorted_hits)
    postings = postings.select(
        *DOCUMENT_KEY, "n_words", F.inline_outer(F.transform("hits", with_neighbours))
    )
    row_bytes = F.octet_length("shingle") + 32
    joined = adaptive_join(
        postings,
        prefixes,
        ["shingle"],
        row_bytes=row_bytes,
        spread_by="doc_id",
        how="inner",
    )

    n_words, length, min_overlap, start = map(
        F.col, ("n_words", "length", "need", "start")
    )
    last_offset = length - F.col("width")
    min_start = F.greatest(F.col("position") - last_offset, F.lit(0))
    max_start = F.least(F.col("position"), F.greatest(n_words - length, F.lit(0)))
    return (
        joined.filter(
            (n_words - F.col("width") + 1 >= min_overlap)
            & (F.size("near") >= min_overlap)
        )
        .withColumn("start", F.explode(F.sequence(min_start, max_start)))
        .withColumn(
            "inside",
            F.filter(
                "near", lambda hit: hit["position"].between(start, start + last_offset)
            ),
        )
        .filter(F.size("inside") >= min_overlap)
        .select(
            *DOCUMENT_KEY,
            "n_words",
            "probe",
            "start",
            F.least(start + length, n_words).alias("end"),
            "inside",
        )
    )


def _verify_candidates(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the candidates that meet their probe's minimum overlap, comparing the exact shingle text."""
    probes = probes.select(
        "probe", "shingles", "need", F.size("tokens").alias("n_tokens")
    )
    row_bytes = F.octet_length(F.array_join("shingles", "")) + F.size("shingles") * 16
    joined = adaptive_join(
        candidates,
        probes,
        ["probe"],
        row_bytes=row_bytes,
        spread_by="doc_id",
        how="inner",
    )
    overlap = F.size(F.array_intersect("shingles", "inside.shingle"))
    aligned_hits = F.filter(
        "inside",
        lambda hit: F.get("shingles", hit["position"] - F.col("start"))
        == hit["shingle"],
    )
    return joined.filter(overlap >= F.col("need")).select(
        *DOCUMENT_KEY,
        "n_words",
        "probe",
        F.struct("start", "end").alias("span"),
        (overlap / F.col("n_tokens")).alias("containment"),
        (F.size(aligned_hits) == F.size("shingles")).alias("is_verbatim"),
    )


def _build_report(matches: DataFrame) -> DataFrame:
    covered_positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    per_document = matches.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(covered_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("containment"),
    )
    span_starts = F.filter(
        "hit", lambda position, index: ~F.get("hit", index - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        "hit", lambda position, index: ~F.get("hit", index + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return per_document.select(
        *DOCUMENT_KEY,
        F.col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"),
        "items",
        "containment",
        spans.alias("spans"),
    )


def _include_clean_documents(report: DataFrame, all_documents: DataFrame) -> DataFrame:
    """Left join ``all_documents`` to ``report``, filling in zeros and empty arrays for documents with no match."""
    all_documents = all_documents.select(*DOCUMENT_KEY, F.col("n_words").cast("long"))
    joined = null_safe_join(
        all_documents, report.drop("n_words"), DOCUMENT_KEY, "left"
    ).fillna(0, ["n_hit", "containment"])
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("items", "spans")}
    )
