"""Test that source mixing meets its targets overall and in every prefix of the schedule."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from repotide.llm import queries
from repotide.llm.mixing import mix_sources, named_weights, round_robin_weights
from tests.llm.corpora import documents, generate_words, load_sample_rows, words

SOURCES = ["b"] * 5 + ["a", "Z", "é", None]
ROWS = [
    *(
        (
            doc_id,
            " ".join(generate_words(doc_id, 5 + doc_id * 7 % 90)),
            SOURCES[doc_id % 9],
        )
        for doc_id in range(180)
    ),
    (200, "just three words", "A tiny source"),
    (201, None, "without words"),
    (202, " \n", "b"),
    (203, " ".join(generate_words(1, 3000)), "b"),
]


def compute_expected_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return source_sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(usage_rows, rows):
    source_sizes, targets = compute_expected_targets(rows)
    usage_by_id = {row.doc_id: row for row in usage_rows}
    sampled_words = Counter()
    assert len(usage_rows) == len(rows)
    for doc_id, text, source in rows:
        row = usage_by_id[doc_id]
        assert (row.size, row.source_size) == (len(words(text)), source_sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(strained):
    return mix_sources(
        documents(strained, ROWS), round_robin_weights((5, 2, 1)), block_words=32
    )


def test_meets_targets_after_capping_and_redistribution(mix):
    assert_meets_targets(mix.usage().collect(), ROWS)


def test_blocks_are_full_and_every_prefix_is_proportional(mix):
    source_by_id = {doc_id: source for doc_id, _, source in ROWS}
    slots = defaultdict(list)
    for segment in mix.schedule().orderBy("slot", "position").collect():
        assert segment.position == sum(
            previous.n_words for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
    assert all(
        len({source_by_id[segment.doc_id] for segment in segments}) == 1
        for segments in slots.values()
    )
    slot_sources = [source_by_id[segments[0].doc_id] for segments in slots.values()]
    partial_block_sources = [
        source
        for source, segments in zip(slot_sources, slots.values())
        if sum(segment.n_words for segment in segments) != 32
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for source, num_blocks in Counter(slot_sources).items():
        assert all(
            abs(slot_sources[:end].count(source) - end * num_blocks / len(slot_sources))
            < 4
            for end in range(len(slot_sources))
        )


def test_schedule_is_independent_of_partitioning_and_row_order(spark, mix):
    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1], partitions=2),
        round_robin_weights((5, 2, 1)),
        block_words=32,
    )
    assert sorted(repartitioned_mix.schedule().collect()) == sorted(
        mix.schedule().collect()
    )


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c d", "x"),
        (None, "e f", "x"),
        (2, "g h i j k l m n", "y"),
    ]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, named_weights({"x": 1}))
    assert Counter((row.doc_id, row.taken) for row in mix.usage().collect()) == {
        (1, 4): 3,
        (None, 4): 1,
        (2, 0): 1,
    }
    assert Counter(mix.resample(docs_df).collect()) == Counter(
        docs_df.filter("source = 'x'").collect() * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_has_zero_usage(spark, rows):
    usage_df = mix_sources(
        documents(spark, rows), round_robin_weights((5, 2, 1))
    ).usage()
    assert list(map(tuple, usage_df.collect())) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_report_meets_targets_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(spark, sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
