"""Column expressions over a repository's ``topics`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    element_at,
    get,
    lit,
    lower,
    sort_array,
    transform,
    trim,
    try_element_at,
)

from repotide.domain import CATEGORIES, CATEGORY_TOPICS, OTHER_CATEGORY
from repotide.functions.constants import constant

_TOPIC_TO_CATEGORY = {
    topic: label for label, topics in CATEGORY_TOPICS.items() for topic in topics
}


def category_of(topic: Column) -> Column:
    """Look up the category of a single topic. Return null if the topic is unmapped."""
    return try_element_at(constant(_TOPIC_TO_CATEGORY, "map<string, string>"), topic)


def matched_topic() -> Column:
    """Return the first topic in the array that maps to a category. Matching is case- and whitespace-sensitive."""
    return get(F.filter("topics", lambda topic: topic.isin(*_TOPIC_TO_CATEGORY)), 0)


def category(topic: Column | None = None) -> Column:
    """Return the category of ``topic`` (default: :func:`matched_topic`), falling back to ``OTHER_CATEGORY``."""
    return coalesce(
        category_of(matched_topic() if topic is None else topic), lit(OTHER_CATEGORY)
    )


def category_code(name: Column) -> Column:
    """Encode a category name as a fixed-width integer that preserves its sort order."""
    return array_position(constant(sorted(CATEGORIES), "array<string>"), name).cast(
        "int"
    )


def category_name(code: Column) -> Column:
    """Decode a :func:`category_code` to its category name."""
    return element_at(constant(sorted(CATEGORIES), "array<string>"), code)


def topic_set() -> Column:
    """Return the sorted, distinct, non-null topics without normalising them."""
    return sort_array(array_distinct(array_compact("topics")))


def tag_set() -> Column:
    """Return the sorted, distinct, non-empty topics after trimming and lowercasing."""
    tags = transform("topics", lambda topic: lower(trim(topic)))
    return sort_array(array_distinct(F.filter(tags, lambda tag: tag != "")))
