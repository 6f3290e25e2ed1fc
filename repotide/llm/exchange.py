"""Exchange clustering of words, distributed over shards of the bigram counts.

The aim is the assignment under which a class bigram model gives the corpus the highest likelihood. A shard holds both
neighbourhoods of some of the words. In every round, each shard takes half of its words out of their classes and puts
them where the likelihood gains most, while the classes of all other words are held still. Then the class transitions
are counted afresh. See Martin, Liermann and Ney (1998), and Uszkoreit and Brants (2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from repotide.llm.arrays import Batches, numbers
from repotide.operators.lineage import save

# Words with a smaller number than this are alone in the class of that number, and stay there.
NUM_FIXED_WORDS = 2

# A count's key holds the word, one bit for the side, and the neighbour in this many bits.
_WORD_BITS = 30

# How many bigrams a task gathers before it counts and sends them, and how many tokens make one shard.
_BUFFERED_BIGRAMS = 1_000_000
_SHARD_TOKENS = 2_000_000

# Frequent words move one at a time. Rarer ones hardly affect each other, and move up to this many at once.
_MAX_BATCH_SIZE = 64


def count_bigrams_by_shard(sequences: Iterable[np.ndarray], shards: int) -> Batches:
    """Count the adjacent pairs in sequences of word numbers, as rows of ``shard`` and packed ``counts``."""
    for pairs in _buffer_sequences(sequences):
        keys, counts = np.unique(pairs, return_counts=True)
        before = keys >> _WORD_BITS
        after = keys & (1 << _WORD_BITS) - 1
        for side, (word, neighbour) in enumerate(((before, after), (after, before))):
            place, shard = np.divmod(word, shards)
            keys = (2 * place + side) << _WORD_BITS | neighbour
            order = np.argsort(shard * (keys.max() + 1) + keys)
            parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1)
            packed = [_pack(keys[part], counts[part]) for part in parts]
            yield pa.record_batch(
                {"shard": [shard[part[0]] for part in parts], "counts": packed}
            )


def shard_count(tokens: int, words: int) -> int:
    """How many shards a corpus needs. It does not depend on the cluster, so neither do the classes."""
    return min(4 + tokens // _SHARD_TOKENS, words)


def cluster_words(
    partial_counts: DataFrame, shards: int, words: int, class_count: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word and the counts of class transitions, from the rows of :func:`bigram_shards`.

    Words must be numbered from the most frequent on. One class per word is collected, but no bigram.
    """
    by_shard = partial_counts.repartitionById(shards, col("shard").cast("int"))
    table = save(by_shard.mapInArrow(_merge_shards, partial_counts.schema))

    classes = (
        NUM_FIXED_WORDS + np.arange(words) % (class_count - NUM_FIXED_WORDS)
    ).astype(np.int16)
    classes[:NUM_FIXED_WORDS] = range(NUM_FIXED_WORDS)
    transitions = _count_transitions(table, shards, classes, class_count)
    best = classes, transitions
    for turn in range(rounds):
        exchange = partial(_propose_moves, shards, classes, transitions, turn)
        moves = table.mapInArrow(exchange, "word long, target long").toArrow()
        classes = classes.copy()
        classes[numbers(moves["word"])] = numbers(moves["target"])
        transitions = _count_transitions(table, shards, classes, class_count)
        if log_likelihood(transitions) > log_likelihood(best[1]):
            best = classes, transitions
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def likelihood_gains(
    transitions: np.ndarray,
    own: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """For each word, once it is out of its ``own`` class, the likelihood that putting it into each class adds.

    ``after`` and ``before`` count the classes of its other neighbours, and ``loops`` how often it follows itself.
    """
    word = np.arange(len(own))
    total = np.zeros(after.shape)
    for counts, opposite, lines in (
        (after, before, transitions.T),
        (before, after, transitions),
    ):
        rows, met = np.nonzero(counts)
        added, cells = counts[rows, met], lines[met]
        is_own = met == own[rows]
        cells[is_own] -= opposite[rows[is_own]]
        cells[np.arange(len(rows)), own[rows]] -= added + is_own * loops[rows]
        total += (rows == word[:, None]) @ (
            _x_log_x(cells + added[:, None]) - _x_log_x(cells)
        )

    count = after.sum(axis=1) + loops
    diagonal = np.tile(transitions.diagonal(), (len(own), 1))
    sizes = np.tile(transitions.sum(axis=1), (len(own), 1))
    diagonal[word, own] -= after[word, own] + before[word, own] + loops
    sizes[word, own] -= count
    total += _x_log_x(diagonal + after + before + loops[:, None]) + _x_log_x(diagonal)
    total -= _x_log_x(diagonal + after) + _x_log_x(diagonal + before)
    return total - 2 * (_x_log_x(sizes + count[:, None]) - _x_log_x(sizes))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _buffer_sequences(sequences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for sequence in sequences:
        held.append(sequence[:-1] << _WORD_BITS | sequence[1:])
        size += len(sequence)
        if size >= _BUFFERED_BIGRAMS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys differ little, so their differences compress to a fraction of what rows of bigrams would take."""
    return zstandard.compress(
        np.concatenate((np.diff(keys, prepend=0), counts)).astype("<i8").tobytes(), 1
    )


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.decompress(packed), "<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def _unpack_shards(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for shard, packed in zip(batch["shard"], batch["counts"]):
            yield shard.as_py(), *_unpack(packed.as_buffer())


def _merge_shards(batches: Batches) -> Batches:
    """Add up each shard's partial counts, folding them whenever the new ones outnumber those already merged."""
    for shard, parts in groupby(_unpack_shards(batches), itemgetter(0)):
        held, pending = [], 0
        for _, keys, counts in parts:
            held.append((keys, counts))
            pending += len(keys)
            if pending > max(len(held[0][0]), _BUFFERED_BIGRAMS):
                held, pending = [_sum_by_key(held)], 0
        yield pa.record_batch({"shard": [shard], "counts": [_pack(*_sum_by_key(held))]})


def _sum_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_context_classes(
    keys: np.ndarray,
    counts: np.ndarray,
    words: int,
    classes: np.ndarray,
    class_count: int,
) -> np.ndarray:
    """For each of a shard's words, how often each class comes after it and before it."""
    cells = (keys >> _WORD_BITS) * class_count + classes[keys & (1 << _WORD_BITS) - 1]
    return np.bincount(cells, counts, words * 2 * class_count).reshape(
        words, 2, class_count
    )


def _count_transitions(
    table: DataFrame, shards: int, classes: np.ndarray, class_count: int
) -> np.ndarray:
    def count(batches: Batches) -> Batches:
        total = np.zeros((class_count, class_count))
        for shard, keys, counts in _unpack_shards(batches):
            own = classes[shard::shards]
            np.add.at(
                total,
                own,
                _count_context_classes(keys, counts, len(own), classes, class_count)[
                    :, 0
                ],
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total > 0]}
        )

    cells, counts = (
        table.mapInArrow(count, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    transitions = np.zeros((class_count, class_count))
    transitions.flat[numbers(cells)] = numbers(counts)
    return transitions


def _propose_moves(
    shards: int, classes: np.ndarray, counted: np.ndarray, turn: int, batches: Batches
) -> Batches:
    identity = np.eye(len(counted))
    for shard, keys, counts in _unpack_shards(batches):
        words = np.arange(shard, len(classes), shards)
        transitions = counted.copy()
        is_loop = words[keys >> _WORD_BITS + 1] == keys & (1 << _WORD_BITS) - 1
        loops = (
            np.bincount(keys[is_loop] >> _WORD_BITS + 1, counts[is_loop], len(words))
            / 2
        )
        contexts = _count_context_classes(
            keys, np.where(is_loop, 0, counts), len(words), classes, len(counted)
        )
        due = np.flatnonzero(
            (words >= NUM_FIXED_WORDS) & ((words // shards + shard + turn) % 2 == 0)
        )
        targets, done = np.zeros(len(due), np.int64), 0
        while done < len(due):
            some = due[done : done + min(1 + done // 4, _MAX_BATCH_SIZE)]
            own = classes[words[some]]
            after = contexts[some, 0]
            before = contexts[some, 1]
            best = NUM_FIXED_WORDS + likelihood_gains(
                transitions, own, after, before, loops[some]
            )[:, NUM_FIXED_WORDS:].argmax(axis=1)
            change = identity[best] - identity[own]
            transitions += (
                change.T @ after + before.T @ change + np.diag(loops[some] @ change)
            )
            targets[done : done + len(some)] = best
            done += len(some)
        yield pa.record_batch({"word": words[due], "target": targets})
