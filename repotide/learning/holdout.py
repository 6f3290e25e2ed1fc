"""Split repositories into training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col

_FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Return a predicate that deterministically assigns one fifth of the repositories to the holdout set."""
    return col(id_column) % _FOLDS == 0
