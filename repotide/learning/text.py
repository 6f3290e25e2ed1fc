"""Tokenize repository descriptions and READMEs, and classify repositories by their text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    size,
    split,
    when,
    zip_with,
)

from repotide.domain import OTHER_CATEGORY
from repotide.learning.holdout import is_held_out
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count

_SMOOTHING = 0.3

# Require a tag name right after the bracket, then only attributes with values, so "a < b or c > d" does not match.
_TAG = r"""</?[a-z][a-z0-9]*+(?:\s++[\w:-]++=(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'<>]++))*+\s*+/?>"""

# Link targets and HTML tags are skipped: they name files and hosts, not what a project does.
_LINK_TARGET = r'\]\([^)\s]*+(?: "[^"\n]*+")?\)'
_SEPARATORS = rf"{_LINK_TARGET}|{_TAG}|https?://\S++|[^\p{{L}}\p{{M}}\p{{N}}]"


def words(*columns: str) -> Column:
    """Return the distinct lowercase words in the given columns, by default the description and the README."""
    text = lower(concat_ws(" ", *(columns or ("description", "readme_content"))))
    return array_remove(array_distinct(split(text, _SEPARATORS)), "").alias("words")


def categories_from_text(repos: DataFrame) -> DataFrame:
    """Train a naive Bayes classifier and predict a category for each repository outside the training set.

    Predictions cover ``unlabelled`` repositories, whose topics gave no category, and a ``held_out`` fifth of the
    labelled ones, used to measure accuracy. The model is a table with one row per word and no vocabulary limit.
    Without training data, every repository stays uncategorised with confidence 0.
    """
    role = when(col("category") == OTHER_CATEGORY, "unlabelled").when(
        is_held_out("id"), "held_out"
    )
    docs = repos.select(
        "id", role.alias("role"), col("category").alias("known_category"), words()
    )
    # Missing text is a feature too. A space is a safe placeholder because it can never be a real word.
    docs, num_docs = checkpoint_and_count(
        docs.withColumn("words", expr("if(size(words) = 0, array(' '), words)"))
    )
    training = docs.filter("role IS NULL")
    to_predict = docs.filter("role IS NOT NULL")
    class_totals = sorted(
        training.groupBy("known_category")
        .agg(count("*"), F.sum(size("words")))
        .collect()
    )
    if not class_totals:
        return to_predict.drop("words").withColumns(
            {"predicted_category": lit(OTHER_CATEGORY), "confidence": lit(0.0)}
        )

    categories = [category for category, _, _ in class_totals]
    word = explode("words").alias("word")
    log_counts = (
        log(count_if(col("known_category") == category) + _SMOOTHING)
        for category in categories
    )
    model = (
        training.select("known_category", word)
        .groupBy("word")
        .agg(array(*log_counts).alias("log_uses"))
    )
    model, vocab_size = checkpoint_and_count(model)
    log_likelihoods = (
        F.sum(get("log_uses", index) - math.log(num_words + _SMOOTHING * vocab_size))
        for index, (_, _, num_words) in enumerate(class_totals)
    )
    known_words = skew_join(
        to_predict.select("id", word), model, ["word"], at_most=num_docs
    )
    doc_likelihoods = known_words.groupBy("id").agg(
        array(*log_likelihoods).alias("fits")
    )

    log_priors = lit([math.log(num_examples) for _, num_examples, _ in class_totals])
    scored = to_predict.drop("words").join(doc_likelihoods, "id", "left")
    scored = scored.withColumn(
        "scores", coalesce(zip_with(log_priors, "fits", lambda x, y: x + y), log_priors)
    )
    max_score = array_max("scores")
    label = element_at(
        lit(categories), array_position("scores", max_score).cast("int")
    ).alias("predicted_category")
    confidence = 1 / aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return scored.select(
        "id", "role", "known_category", label, confidence.alias("confidence")
    )
