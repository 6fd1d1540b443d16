"""Name comparison.

Names typed by people and stored in the tables differ in case and trailing
spaces. Two names are the same when they agree after lower-casing and dropping
trailing spaces; leading spaces, inner spaces and accents still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(name: Column | str) -> Column:
    """The comparison form of a name: lower case, trailing spaces removed."""
    column = F.col(name) if isinstance(name, str) else name
    return F.lower(F.rtrim(column))
