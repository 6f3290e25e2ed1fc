"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

1. Compute each source's *target* word count: its weighted share, capped at a maximum number of epochs.
2. Concatenate each source's documents in random order, repeating for each epoch. Split that stream into fixed-size
   *blocks*, up to the target.
3. Assign the output *slots* to sources. Slot ``i`` maps to the ``i``-th van der Corput point (``i`` with its bits
   reversed) and goes to the source whose range of cumulative block counts contains that point. Every prefix of the
   mix therefore approximates the target proportions, and the full mix matches them exactly.
4. Join each source's ``n``-th slot with its ``n``-th block.

Texts are read once and never shuffled. Neither the sources nor one source's rows are gathered in a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    md5,
    reverse,
    shiftright,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from repotide import settings
from repotide.llm.copies import replicate_rows
from repotide.llm.words import word_count
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save, save_and_count, save_and_measure
from repotide.operators.ordering import with_ranks
from repotide.operators.slices import slice_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_ranks(sources, {"turn": [isnull("source"), "source"]})
        weight = get(
            lit([float(weight) for weight in weights]),
            ((col("turn") - 1) % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("turn")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The result of :func:`mix_sources`. Sources are keyed by ``stream``, and their documents by ``start`` offset."""

    documents: DataFrame
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per segment: ``n_words`` words from a document's ``first_word``, at ``position`` in ``slot``.

        Both offsets, ``slot`` and ``epoch`` (the pass over the source) are zero-based. Slots are ordered but have gaps.
        """
        return self.pieces.select(
            "slot", "position", "doc_id", "epoch", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        return self._taken().select("doc_id", "size", "source_size", "target", "taken")

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows, each repeated as many times as it appears in the mix.

        A document truncated by its source's target is included in full if at least half of it is used.
        """
        epochs = floor(try_divide("taken", "size") + 0.5)
        copy_counts = (
            self._taken()
            .groupBy("identity")
            .agg(F.sum(epochs).alias("copies"))
            .filter("copies > 0")
        )
        copy_counts, stats = save_and_measure(copy_counts, most=F.max("copies"))
        rows = docs.select(
            _document_key().alias("identity"), struct("*").alias("row")
        ).dropDuplicates(["identity"])
        return replicate_rows(
            rows.join(copy_counts, "identity"), "identity", stats["most"] or 0
        ).select("row.*")

    def _taken(self) -> DataFrame:
        join_keys = ["stream", "start", "size"]
        words_used = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(words_used, join_keys, "left").fillna(0, ["taken"])


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of the documents, weighted by ``source`` and totalling ``budget`` times the input word count.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed by weight. A source
    contributes exactly its target, rounded to a whole word, so its last block may be partial. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Null or blank texts (size 0) and sources without a positive weight are never
    sampled. Each row is a separate document, even with a null or duplicate id. Other columns are ignored, and empty
    input produces an empty mix.
    """
    stream = xxhash64(isnull("source"), "source").alias("stream")
    columns = [
        "doc_id",
        "source",
        stream,
        _document_key().alias("identity"),
        word_count("text").alias("size"),
    ]
    doc_sizes, row_count = save_and_count(docs.select(*columns))
    sources = weighting(
        doc_sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    )
    streams, stats = _with_blocks(
        _with_targets(sources.drop("source"), budget, max_epochs), block_words
    )

    num_slices = 16 * settings.get_shuffle_partitions(docs.sparkSession)
    hashed = doc_sizes.drop("source").withColumn(
        "ticket", xxhash64(lit(seed), "identity")
    )
    leading_bits = shiftright("ticket", 64 - num_slices.bit_length())
    offsets = _with_running_total(
        hashed, leading_bits, ["ticket", "identity"], col("size"), "start"
    )
    offsets = skew_join(
        offsets,
        streams,
        ["stream"],
        at_most=row_count,
        other_at_most=stats["streams"],
        like=doc_sizes,
    )
    documents = save(offsets)

    slots = _ranked_slots(streams, stats["streams"], stats["blocks"] or 0, num_slices)
    return MixPlan(
        documents,
        _split_into_blocks(documents, block_words).join(slots, ["stream", "block"]),
    )


def _document_key() -> Column:
    """Return a hash key derived from the row's id, source and text."""
    return unhex(
        md5(to_json(struct("doc_id", "source", xxhash64("text").alias("text"))))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute target word counts by water-filling, so uncapped sources cover the shortfall of capped ones."""
    weight = greatest("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    sources, stats = save_and_measure(sources, words=F.sum("source_size"))
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = scale * weight >= cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "stream", "source_size", least(scale * weight, cap).alias("target")
            )
        scale = max(scale, (budget * stats["words"] - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _with_blocks(sources: DataFrame, block_words: int) -> tuple[DataFrame, dict]:
    """Add each source's word ``quota``, number of ``blocks`` and cumulative block offset (``first_point``)."""
    quota = F.round("target").cast("long")
    block_counts = sources.withColumns(
        {"quota": quota, "blocks": ceil(quota / block_words)}
    )
    sliced = slice_rows(block_counts, ["stream"], weight="blocks")
    streams = sliced.with_columns(first_point=sliced.position() - 1)
    return save_and_measure(streams, streams=count("*"), blocks=F.sum("blocks"))


def _with_running_total(
    df: DataFrame, part: Column, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per ``stream``, ordered by ``part`` and then ``order_by``.

    Each part is processed by a single task.
    """
    df = df.withColumn("part", part)
    keys = ["stream", "part"]
    part_totals = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    part_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("part")
    ) - col("total")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.join(part_totals.select(*keys, part_offset.alias(name)), keys)
    return joined.withColumn(
        name, col(name) + F.sum(amount).over(window) - amount
    ).drop("part")


def _ranked_slots(
    streams: DataFrame, num_streams: int, num_blocks: int, num_slices: int
) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, using its rank within that stream as the ``block`` index.

    Points and ranges are binned into equal-width cells, which turns the range join into a balanced equi-join.
    """
    bits = max(num_blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = streams.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    num_cells = max(num_slices, num_streams)
    width = num_blocks // num_cells + 1
    cell_ids = expr(
        f"sequence(first_point div {width}, (first_point + blocks - 1) div {width})"
    )
    ranges = streams.filter("blocks > 0").select(
        "stream", "first_point", "blocks", explode(cell_ids).alias("cell")
    )
    slots = (
        points.withColumn("cell", expr(f"point div {width}"))
        .join(ranges, "cell")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("stream", "slot")
    )
    return _with_running_total(
        slots,
        expr(f"slot div {(1 << bits) // num_slices + 1}"),
        ["slot"],
        lit(1),
        "block",
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at their stream's ``block`` boundaries, returning one row per segment."""
    segments = (
        documents.filter("size > 0 AND start < quota")
        .withColumn(
            "epoch", explode(expr("sequence(0, (quota - 1 - start) div source_size)"))
        )
        .withColumn("begin", expr("epoch * source_size + start"))
        .withColumn("finish", expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(begin div {block_words}, (finish - 1) div {block_words})"
                )
            ),
        )
    )
    block_start = col("block") * block_words
    start = greatest("begin", block_start)
    end = least("finish", block_start + block_words)
    return segments.withColumns(
        {
            "position": start - block_start,
            "first_word": start - col("begin"),
            "n_words": end - start,
        }
    )
