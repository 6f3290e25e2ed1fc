"""Build the graph's edge list and prepare it for repeated joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from repotide.operators.joins import SaltedRows, salt_hot_keys, skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count


@dataclass(frozen=True)
class Network:
    """The original edge list, plus salted copies for joins on ``repo_id`` and on ``person``."""

    links: DataFrame
    by_repo: SaltedRows
    by_person: SaltedRows


@contextmanager
def network_of(links: DataFrame) -> Iterator[Network]:
    """Checkpoint, salt and cache the edges for iterative joins. Lost cache blocks are rebuilt from the checkpoint."""
    links, count = checkpoint_and_count(links)
    network = Network(
        links,
        *(
            salt_hot_keys(links, [key], at_most=count).cached()
            for key in ("repo_id", "person")
        ),
    )
    try:
        yield network
    finally:
        network.by_repo.rows.unpersist()
        network.by_person.rows.unpersist()


def repo_id_ranges(memberships: DataFrame) -> DataFrame:
    """Return each login's minimum and maximum ``repo_id``. They differ only for logins with multiple repositories."""
    return memberships.groupBy("login").agg(
        F.min("repo_id").alias("first_repo"), F.max("repo_id").alias("last_repo")
    )


def assign_person_ids(memberships: DataFrame) -> DataFrame:
    """Assign a ``person`` ID to each login with multiple repositories. The checkpoint keeps the IDs stable."""
    multi_repo_logins = repo_id_ranges(memberships).filter("first_repo < last_repo")
    return checkpoint(
        multi_repo_logins.select("login", monotonically_increasing_id().alias("person"))
    )


def shared_links(memberships: DataFrame) -> DataFrame:
    """Return the distinct edges of the contributors selected by :func:`assign_person_ids`.

    Most contributors have only one repository and are dropped, since no path passes through them.
    """
    return (
        skew_join(memberships, assign_person_ids(memberships), ["login"])
        .select("repo_id", "person")
        .distinct()
    )
