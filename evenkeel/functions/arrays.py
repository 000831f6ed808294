"""Array literals for small lookup tables, which are cheaper per row than a join."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of numbers, strings, booleans or None, avoiding ``lit(list)``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
