"""Small lookup tables embedded as literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (`F.lit` makes one per element)."""
    return F.from_json(F.lit(json.dumps(numbers)), f"array<{element_type}>")
