"""Convert Python values to Spark literals."""

from __future__ import annotations

import json
from datetime import date
from typing import Any

from pyspark.sql import Column, Row
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def constant(value: list | tuple | dict, data_type: DataType | str) -> Column:
    """Convert a list or dictionary to a typed array or map literal.

    The value is sent as a single JSON string, which Spark constant-folds into a literal. ``F.lit`` would send each
    element separately and cannot infer the type of an empty list.
    """
    return from_json(lit(json.dumps(_to_json_value(value))), data_type)


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _to_json_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_value(item) for item in value]
    return value.isoformat() if isinstance(value, date) else value
