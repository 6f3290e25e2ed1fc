"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in parallel across Spark
tasks. The encodings are then merged back up the tree. Only tokens near a split boundary can be wrong, so a window
around it is re-encoded, doubling in size until its ends match the left and right encodings. This is sufficient because
a token sequence is the BPE encoding of its text if every adjacent pair is.

A text that fits in one leaf is encoded in its input partition without a shuffle.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from repotide.llm.arrays import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    balanced_ranges,
    rebatch_by_bytes,
    flat,
    numbers,
    sizes_to_offsets,
)
from repotide.llm.documents import select_texts
from repotide.llm.tokenizing import BatchEncoder, load_tokenizer, read_definition

# Characters on each side of a boundary in the initial window. Longer than any special token or contraction.
_INITIAL_WINDOW_RADIUS = 64

# Minimum number of tokens, next to the replaced ones, that must match between the window and each half.
_MIN_MATCHING_TOKENS = 4

# Duplicate rows share a tree only within one input partition, which bounds the number of copies a task must emit.
_TREE_KEY = ["doc_id", "digest", "origin"]


class EncodedText(NamedTuple):
    """A text and its token ids."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    leaf_chars: int = 1 << 15,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, identical to tokenizing the whole text without added tokens.

    With ``round_trip``, a ``decoded`` column holds the :func:`decode` output, computed in the same pass. Null or empty
    text yields no tokens. Each input row produces one output row, even with a null or duplicate id; other columns are
    ignored. ``leaf_chars`` controls how finely long texts are split and does not affect the result.
    """
    definition = read_definition(tokenizer_file)
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    texts = select_texts(docs)
    is_long = octet_length("text") > leaf_chars
    encoded_short = texts.filter(~is_long).mapInArrow(
        partial(_encode_documents, definition, round_trip), schema
    )

    leaf_schema = "doc_id long, digest string, origin int, place int, text string"
    leaves = (
        texts.filter(is_long)
        .withColumns({"digest": sha2("text", 256), "origin": spark_partition_id()})
        .mapInArrow(partial(_split_documents, leaf_chars), leaf_schema)
        .groupBy(*_TREE_KEY, "place", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(
            partial(_encode_leaves, definition),
            f"{leaf_schema}, copies long, ids array<int>",
        )
    )
    trees = leaves.groupBy(*_TREE_KEY, "copies").agg(
        sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves")
    )
    return encoded_short.unionByName(
        trees.mapInArrow(partial(_merge_leaf_encodings, definition, round_trip), schema)
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``token_ids``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition = read_definition(tokenizer_file)

    def decode_ids(batches: Batches) -> Batches:
        decoder = _make_decoder(load_tokenizer(definition))
        for batch in batches:
            for start, stop in balanced_ranges(
                4 * numbers(batch["ids"].value_lengths()), BATCH_BYTES
            ):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": decoder(chunk["ids"])}
                )

    ids = coalesce(F.filter("token_ids", lambda token: token >= 0), F.array()).cast(
        "array<int>"
    )
    df = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return df.mapInArrow(decode_ids, "doc_id long, decoded string")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text into leaves. Combining marks stay with their base character, since normalisation may merge them."""
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(parts: Sequence[EncodedText], tokenizer: Tokenizer) -> EncodedText:
    """Merge the encodings of consecutive texts into the encoding of their concatenation."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = merge_encodings(parts[:middle], tokenizer)
    right = merge_encodings(parts[middle:], tokenizer)
    radius = _INITIAL_WINDOW_RADIUS
    while (ids := _try_splice(left, right, radius, tokenizer)) is None:
        radius *= 2
    return EncodedText(left.text + right.text, ids)


def _try_splice(
    left: EncodedText, right: EncodedText, radius: int, tokenizer: Tokenizer
) -> np.ndarray | None:
    """Splice two encodings by re-encoding a window around their boundary. Return None unless it matches both sides."""
    before = left.text[-radius:]
    after = right.text[:radius]
    encodings = tokenizer.encode_batch_fast(
        [before, after, before + after], add_special_tokens=False
    )
    tail, head, window = (np.array(encoding.ids, np.int32) for encoding in encodings)
    prefix_length = _common_prefix_length(tail, window)
    suffix_length = _common_prefix_length(head[::-1], window[prefix_length:][::-1])
    stale_left = len(tail) - prefix_length
    stale_right = len(head) - suffix_length
    left_matches = (
        _common_prefix_length(left.ids[::-1], tail[::-1])
        >= stale_left + _MIN_MATCHING_TOKENS
    )
    right_matches = (
        _common_prefix_length(right.ids, head) >= stale_right + _MIN_MATCHING_TOKENS
    )
    if not (
        (left_matches or before == left.text) and (right_matches or after == right.text)
    ):
        return None
    replacement = window[prefix_length : len(window) - suffix_length]
    return np.concatenate(
        (left.ids[: len(left.ids) - stale_left], replacement, right.ids[stale_right:])
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _make_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    encoder = BatchEncoder(
        tokenizer, lambda encoding: array("i", encoding.ids).tobytes()
    )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        packed, piece_indices, offsets = encoder.encode(texts)
        distinct = to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            sizes_to_offsets(list(map(len, packed))) // 4,
        )
        ids, piece_offsets = flat(distinct.take(piece_indices))
        return to_list_array(ids, piece_offsets[offsets])

    return encode_texts


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.Array]:
    """Build a batch decoder. A tokenizer without a decoder joins tokens with spaces, which is much faster in Arrow."""
    if tokenizer.decoder is not None:
        return lambda ids: pa.array(
            tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False),
            pa.string(),
        )
    unknown_id = max(tokenizer.get_vocab().values()) + 1
    vocabulary = pa.array(
        map(tokenizer.id_to_token, range(unknown_id + 1)), pa.string()
    )

    def join_tokens(id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flat(id_lists)
        tokens = vocabulary.take(np.minimum(ids, unknown_id))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(numbers(tokens.is_valid()))[offsets],
            )
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    return join_tokens


def _make_result_builder(
    tokenizer: Tokenizer, round_trip: bool
) -> Callable[[pa.Array, pa.ListArray], pa.RecordBatch]:
    if not round_trip:
        return lambda doc_ids, ids: pa.record_batch(
            {"doc_id": doc_ids, "token_ids": ids}
        )
    decoder = _make_decoder(tokenizer)
    return lambda doc_ids, ids: pa.record_batch(
        {"doc_id": doc_ids, "token_ids": ids, "decoded": decoder(ids)}
    )


def _encode_documents(definition: str, round_trip: bool, batches: Batches) -> Batches:
    tokenizer = load_tokenizer(definition)
    encoder = _make_encoder(tokenizer)
    build_result = _make_result_builder(tokenizer, round_trip)
    for batch in rebatch_by_bytes(batches, size=2 * BATCH_BYTES):
        yield build_result(batch["doc_id"], encoder(batch["text"]))


def _split_documents(leaf_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            keys = batch.select(_TREE_KEY).take([row] * len(leaves))
            positions = pa.array(range(len(leaves)), pa.int32())
            yield keys.append_column("place", positions).append_column(
                "text", pa.array(leaves)
            )


def _encode_leaves(definition: str, batches: Batches) -> Batches:
    encoder = None
    for batch in rebatch_by_bytes(batches, size=2 * BATCH_BYTES):
        encoder = encoder or _make_encoder(load_tokenizer(definition))
        yield batch.append_column("ids", encoder(batch["text"]))


def _merge_leaf_encodings(
    definition: str, round_trip: bool, batches: Batches
) -> Batches:
    tokenizer = build_result = None
    for batch in batches:
        tokenizer = tokenizer or load_tokenizer(definition)
        build_result = build_result or _make_result_builder(tokenizer, round_trip)
        for row, (leaves, copies) in enumerate(
            zip(batch["leaves"], batch["copies"].to_pylist())
        ):
            parts = [
                EncodedText(leaf["text"].as_py(), numbers(leaf["ids"].values))
                for leaf in leaves.values
            ]
            ids = merge_encodings(parts, tokenizer).ids
            yield from [
                build_result(
                    batch["doc_id"][row : row + 1],
                    to_list_array(ids, sizes_to_offsets([len(ids)])),
                )
            ] * copies
