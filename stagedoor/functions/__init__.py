"""Column expressions shared by the operators; all built from Spark's own functions."""

from stagedoor.functions.text import fold
from stagedoor.functions.time import age_years, minute_boundaries, reaches_age, under_age

__all__ = ["fold", "age_years", "minute_boundaries", "reaches_age", "under_age"]
