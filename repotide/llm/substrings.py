"""Deduplicate passages across a corpus with seed-and-extend matching.

A *window* is ``min_words`` consecutive words of a document. A word is removed if it lies in a window that also occurs
earlier: in a document with a smaller id, or at an earlier position in the same document.

1. **Winnow.** Each window selects its n-gram of ``anchor_words`` words with the smallest hash as its *anchor*.
   Equal windows select equal anchors and adjacent windows usually share one, so there are few anchors to shuffle.
2. **Seed.** Each occurrence of an anchor is joined only with the first, so the cost of a common passage is linear in
   its occurrences. In periodic text, a seed points at the previous occurrence instead, so that the whole periodic run
   aligns as one match.
3. **Extend.** The words around the seeds are fetched from the earlier document and compared in both directions.
   Maximal matches of at least ``min_words`` words are repeats.
4. **Resolve open windows.** A window may differ from its anchor's first occurrence and still equal another. The few
   seeded windows not covered by a repeat are matched with each other by fingerprint, which makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from repotide import settings
from repotide.llm.arrays import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    to_string_array,
    balanced_ranges,
    rebatch_by_bytes,
    explode_lists,
    flat,
    numbers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    text_bytes,
)
from repotide.llm.documents import DOCUMENT_KEY, split_by_ids, select_texts, variant
from repotide.llm.words import ngram_fingerprints, split_words
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save, save_and_count, save_and_measure

# Seeds that align with the same earlier document are extended together if they fall in one position bucket of this size.
_STRETCH_WORDS = 1024

_SOURCE = ["source_id", "source_variant"]
_EXCERPT = [*_SOURCE, "low", "high"]


@dataclass(frozen=True)
class _MatchLengths:
    window: int
    anchor: int


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``spans`` for each document that repeats a passage of at least ``min_words`` words.

    A span is a zero-based word range ``[start, end)``; spans are sorted and never overlap or touch. Windows are matched
    against the original input, so every passage keeps its first occurrence. ``anchor_words`` never changes the result.

    A null text has no words. Rows with the same id and text are one document. Different texts with the same id are
    ordered by ``variant``. Rows with a null id and any other columns are ignored. Empty input returns no rows.
    """
    lengths = _MatchLengths(min_words, min(anchor_words, min_words))
    texts = select_texts(docs, variant()).filter("doc_id IS NOT NULL")
    matches = _find_seeds(texts, lengths)
    candidate_texts, _ = split_by_ids(
        texts, matches.select(explode(array("doc_id", "source_id")))
    )
    extended = _extend_seeds(save(candidate_texts), matches, lengths)
    spans = extended.select(*DOCUMENT_KEY, inline("repeats")).unionByName(
        _resolve_open_windows(extended, lengths)
    )
    bounds = spans.groupBy(DOCUMENT_KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    sorted_bounds = bounds.select(
        *DOCUMENT_KEY,
        sort_array("starts").alias("starts"),
        sort_array("ends").alias("ends"),
    )
    # Merge intervals: with both lists sorted, a new span begins wherever a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, index: (index == 0) | (start > get("ends", index - 1))
    )
    ends = F.filter(
        "ends", lambda end, index: coalesce(end < get("starts", index + 1), lit(True))
    )
    return save(
        sorted_bounds.select(
            *DOCUMENT_KEY,
            arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        )
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 8,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all rows and other columns.

    Whitespace after a span is removed with it. ``count_as`` names an optional column for the number of words removed.
    """
    spans = find_repeated_spans(docs, min_words, anchor_words)
    keyed_docs = docs.select("doc_id", variant(), struct("*").alias("row"))
    affected, unaffected = split_by_ids(keyed_docs, spans.select("doc_id"))
    removed_count = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    deduplicated = affected.join(spans, DOCUMENT_KEY, "left").select(
        col("row")
        .withField("text", arrow_udf(_remove_spans, "string")("row.text", "spans"))
        .alias("row"),
        coalesce(removed_count, lit(0)).alias("removed"),
    )
    result = deduplicated.union(unaffected.select("row", lit(0)))
    if count_as is not None:
        result = result.withColumn(
            "row", col("row").withField(count_as, col("removed"))
        )
    return result.select("row.*")


def _winnow(
    word_hashes: np.ndarray, offsets: np.ndarray, lengths: _MatchLengths
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, anchor word index and anchor hash of every window in a batch."""
    ngram_hashes = ngram_fingerprints(word_hashes, lengths.anchor)
    # Pack positions into the low 32 bits so that ties go to the leftmost hash. Each pass doubles the n-grams covered.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = lengths.window - lengths.anchor + 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - lengths.window + 1, 0)
    )
    anchor_starts = minima[window_starts].astype(np.uint32).astype(np.int64)
    return window_starts, anchor_starts, ngram_hashes.view(np.int64)[anchor_starts]


def _select_anchors(lengths: _MatchLengths, batches: Batches) -> Batches:
    """Yield each selected anchor. A non-zero ``period`` means all its windows also occur that many words earlier."""
    for batch in rebatch_by_bytes(batches):
        words = split_words(batch["text"])
        word_hashes, offsets = words.fingerprints(), words.offsets
        window_starts, anchor_starts, anchors = _winnow(word_hashes, offsets, lengths)
        first_windows = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
        anchor_starts, anchors, window_counts = (
            anchor_starts[first_windows],
            anchors[first_windows],
            np.diff(first_windows, append=len(window_starts)),
        )
        rows = parent_indices(offsets)[anchor_starts]
        gaps = np.diff(anchor_starts, prepend=anchor_starts[:1])
        is_periodic = (anchors == np.roll(anchors, 1)) & (
            window_starts[first_windows] - gaps >= offsets[rows]
        )
        span_sizes = window_counts[is_periodic] + lengths.window - 1
        is_periodic[is_periodic] = _matches_earlier(
            word_hashes,
            window_starts[first_windows[is_periodic]],
            span_sizes,
            gaps[is_periodic],
        )
        positions, periods = (
            pa.array(column, pa.int32())
            for column in (anchor_starts - offsets[rows], gaps * is_periodic)
        )
        columns = [
            *batch.select(DOCUMENT_KEY).take(rows).columns,
            positions,
            periods,
            pa.array(anchors),
        ]
        yield pa.record_batch(columns, [*DOCUMENT_KEY, "position", "period", "anchor"])


def _matches_earlier(
    word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Check whether the ``sizes[i]`` words starting at each ``starts[i]`` also occur ``gaps[i]`` words earlier."""
    is_equal = np.ones(len(starts), bool)
    for step in range(sizes.max(initial=0)):
        positions = starts + np.minimum(step, sizes - 1)
        is_equal &= word_hashes[positions] == word_hashes[positions - gaps]
    return is_equal


def _find_seeds(texts: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Find the groups of ``seeds`` in each document that align with source words ``[low, high)`` at offset ``shift``."""
    schema = "doc_id long, variant int, position int, period int, anchor long"
    seeds = _later_occurrences(
        texts.mapInArrow(partial(_select_anchors, lengths), schema), ["anchor"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "position",
        "if(period > 0, doc_id, first.doc_id) AS source_id",
        "if(period > 0, variant, first.variant) AS source_variant",
        "if(period > 0, period, position - first.position) AS shift",
    )
    position_bucket = floor(col("position") / _STRETCH_WORDS).alias("stretch")
    seed_groups = seeds.groupBy(*DOCUMENT_KEY, *_SOURCE, "shift", position_bucket)
    source_position = col("position") - col("shift")
    low = greatest(F.min(source_position) - (lengths.window - lengths.anchor), lit(0))
    high = F.max(source_position) + lengths.window
    return save(
        seed_groups.agg(
            low.alias("low"),
            high.alias("high"),
            collect_list("position").alias("seeds"),
        )
    )


def _later_occurrences(occurrences: DataFrame, key: list[str]) -> DataFrame:
    """Return all but the earliest occurrence of each key, with the location of the earliest in ``first``."""
    location = struct(*DOCUMENT_KEY, "position")
    key_stats = occurrences.groupBy(key).agg(
        F.min(location).alias("first"), count("*").alias("times")
    )
    duplicate_keys, metrics = save_and_measure(
        key_stats.filter("times > 1"), most=F.max("times")
    )
    joined = skew_join(
        occurrences, duplicate_keys.drop("times"), key, at_most=metrics["most"] or 0
    )
    return joined.filter(location != col("first"))


def _extend_seeds(
    texts: DataFrame, matches: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Extend seeds into maximal matches and return each seeded document's ``repeats`` and ``open_windows``."""
    texts = texts.dropDuplicates(DOCUMENT_KEY)
    excerpts = _fetch_excerpts(
        texts.toDF("source_id", "text", "source_variant"),
        matches.select(_EXCERPT).distinct(),
    )
    match = struct((col("low") + col("shift")).alias("start"), "seeds", "excerpt")
    matches_by_doc = (
        skew_join(matches, excerpts, _EXCERPT)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(match).alias("matches"))
    )
    schema = (
        "doc_id long, variant int, repeats array<struct<start: long, end: long>>, "
        "open_windows array<struct<position: long, anchor: long, fingerprint: long>>"
    )
    return save(
        texts.join(matches_by_doc, DOCUMENT_KEY).mapInArrow(
            partial(_compare_excerpts, lengths), schema
        )
    )


def _fetch_excerpts(sources: DataFrame, requested_ranges: DataFrame) -> DataFrame:
    """Add the source text of each requested word range as ``excerpt``.

    Any number of documents may match different parts of one source. To limit skew, the ranges of such a hot source are
    salted into buckets of bounded size, and its text is replicated to each bucket.
    """

    def extract_ranges(
        texts: DataFrame, ranges: DataFrame, key: list[str]
    ) -> DataFrame:
        requests = ranges.groupBy(key).agg(
            collect_list(struct("low", "high")).alias("asked")
        )
        schema = "source_id long, source_variant int, low int, high int, excerpt string"
        return texts.join(requests, key).mapInArrow(_excerpts, schema)

    num_buckets = ceil(
        count("*") / settings.get_hot_key_threshold(requested_ranges.sparkSession)
    ).alias("shares")
    hot_keys, num_hot_keys = save_and_count(
        requested_ranges.groupBy(_SOURCE).agg(num_buckets).filter("shares > 1")
    )
    if not num_hot_keys:
        return extract_ranges(sources, requested_ranges, _SOURCE)
    hot_ranges, cold_ranges = (
        skew_join(requested_ranges, hot_keys, _SOURCE, how, other_at_most=num_hot_keys)
        for how in ("inner", "left_anti")
    )
    salted_ranges = hot_ranges.withColumn(
        "share", pmod(xxhash64("low", "high"), "shares")
    )
    replicated_sources = sources.join(hot_keys, _SOURCE).withColumn(
        "share", explode(expr("sequence(0, shares - 1)"))
    )
    return extract_ranges(sources, cold_ranges, _SOURCE).union(
        extract_ranges(replicated_sources, salted_ranges, [*_SOURCE, "share"])
    )


def _excerpts(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        words = split_words(batch["text"])
        rows, ranges = explode_lists(batch["asked"])
        first_word = words.offsets[rows] + numbers(ranges.field("low"))
        last_word = (
            np.minimum(
                words.offsets[rows] + numbers(ranges.field("high")),
                words.offsets[rows + 1],
            )
            - 1
        )
        starts, ends = words.starts[first_word], words.ends[last_word]
        keys = pa.record_batch(
            [*batch.select(_SOURCE).take(rows).columns, *ranges.flatten()], _EXCERPT
        )
        for chunk in starmap(slice, balanced_ranges(ends - starts, BATCH_BYTES)):
            excerpts = [
                words.data[start:end].tobytes()
                for start, end in zip(starts[chunk], ends[chunk])
            ]
            yield keys[chunk].append_column("excerpt", pa.array(excerpts, pa.string()))


def _compare_excerpts(lengths: _MatchLengths, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        words = split_words(batch["text"])
        word_hashes = words.fingerprints()
        offsets = words.offsets
        rows, matches = explode_lists(batch["matches"])
        starts, sizes = _maximal_matches(
            word_hashes, offsets[rows], offsets[rows + 1], matches, lengths.window
        )

        seeds, seed_offsets = flat(matches.field("seeds"))
        is_seed, is_repeated = np.zeros((2, len(word_hashes)), bool)
        is_seed[seeds + offsets[rows][parent_indices(seed_offsets)]] = True
        is_repeated[concat_ranges(starts, sizes - lengths.window + 1)] = True
        window_starts, anchor_starts, anchors = _winnow(word_hashes, offsets, lengths)
        is_open = is_seed[anchor_starts] & ~is_repeated[window_starts]
        open_starts = window_starts[is_open]

        position = np.arange(len(word_hashes)) - offsets[parent_indices(offsets)]
        fingerprints = ngram_fingerprints(word_hashes, lengths.window).view(np.int64)[
            open_starts
        ]
        repeats = _group_by_text(
            starts, offsets, start=position[starts], end=position[starts] + sizes
        )
        open_windows = _group_by_text(
            open_starts,
            offsets,
            position=position[open_starts],
            anchor=anchors[is_open],
            fingerprint=fingerprints,
        )
        yield batch.select(DOCUMENT_KEY).append_column(
            "repeats", repeats
        ).append_column("open_windows", open_windows)


def _maximal_matches(
    word_hashes: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
    matches: pa.StructArray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and sizes of maximal excerpt-to-document matches of at least ``min_words`` words, sorted by start."""
    excerpts = split_words(matches.field("excerpt"))
    match_ids = parent_indices(excerpts.offsets)
    aligned_positions = concat_ranges(
        doc_starts + numbers(matches.field("start")), np.diff(excerpts.offsets)
    )
    in_bounds = (aligned_positions >= doc_starts[match_ids]) & (
        aligned_positions < doc_ends[match_ids]
    )
    is_equal = in_bounds & (
        word_hashes.take(aligned_positions, mode="clip") == excerpts.fingerprints()
    )
    run_continues = is_equal[:-1] & is_equal[1:] & (match_ids[:-1] == match_ids[1:])
    run_starts = np.flatnonzero(is_equal & ~np.append(False, run_continues))
    sizes = np.flatnonzero(is_equal & ~np.append(run_continues, False)) + 1 - run_starts
    starts = aligned_positions[run_starts[sizes >= min_words]]
    sizes = sizes[sizes >= min_words]
    order = np.argsort(starts)
    return starts[order], sizes[order]


def _group_by_text(
    places: np.ndarray, offsets: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group ``fields`` into one list of structs per text. ``places`` holds their sorted word indices within the batch."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        np.searchsorted(places, offsets),
    )


def _resolve_open_windows(extended: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Return a span for each open window that duplicates an earlier one."""
    duplicates = _later_occurrences(
        extended.select(*DOCUMENT_KEY, inline("open_windows")),
        ["anchor", "fingerprint"],
    )
    return duplicates.select(
        *DOCUMENT_KEY,
        col("position").alias("start"),
        (col("position") + lengths.window).alias("end"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [texts[:0]]
    for batch in rebatch_by_bytes([pa.record_batch({"text": texts, "spans": spans})]):
        words, (data, offsets) = split_words(batch["text"]), text_bytes(batch["text"])
        rows, flat_spans = explode_lists(batch["spans"])
        word_starts = np.append(words.starts, len(data))
        start, end = (
            word_starts[words.offsets[rows] + numbers(flat_spans.field(bound))]
            for bound in ("start", "end")
        )
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(start, np.minimum(end, offsets[rows + 1]) - start)] = (
            False
        )
        cleaned_texts = to_string_array(
            data[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))
        ).cast(texts.type)
        chunks.append(pc.if_else(batch["text"].is_valid(), cleaned_texts, None))
    return pa.concat_arrays(chunks)
