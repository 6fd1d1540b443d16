"""Lookup codes and the names the business rules test.

``code_value`` is a fixed lookup table (one row per code, a few dozen in all),
so the frames built from it here are broadcast to every join that needs them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import fold

# Code names the rules and derived columns test, compared after case and
# trailing-space folding, and the rules' fixed parameters.
SINGER_MUSICIAN_TYPES = ("Musician", "Singer")
MUSICIAN_TYPE = "Musician"
ORCHESTRA_TYPE = "Orchestra"
SECURITY_ROLE = "Security"
MIN_SECURITY_GIGS = 7
PREMIUM_FEES = ("VIP", "VVIP")
BINARY_GENDERS = ("Male", "Female")
ATTENDANCE_LIMIT = 30
INJURY_TYPE = "injury"
INJURY_CUTOFF = dt.date(2010, 1, 1)
PREMIUM_MIN_AGE = 21
MIN_AGE = 18

# Code sets of the lookup table.
PERFORMER_TYPE_SET = "performer_type"
STAFF_ROLE_SET = "staff_role"
FEE_SET = "fee"
GENDER_SET = "gender"
INCIDENT_TYPE_SET = "incident_type"
STAGE_SET = "stage"


def folded(names: Iterable[str]) -> list[str]:
    """Names in the form ``fold`` gives them."""
    return [name.rstrip(" ").lower() for name in names]


def codes_named(code_value: DataFrame, names: Iterable[str], code_set: str | None = None) -> DataFrame:
    """``code_id`` of the codes whose folded name is one of ``names``, optionally within one set."""
    condition = fold("code_name").isin(folded(names))
    if code_set is not None:
        condition = condition & (F.col("code_set") == code_set)
    return F.broadcast(code_value.where(condition).select("code_id").distinct())


def codes_of_set(code_value: DataFrame, code_set: str) -> DataFrame:
    """``code_id`` and stored ``code_name`` of every code in a set."""
    return F.broadcast(code_value.where(F.col("code_set") == code_set).select("code_id", "code_name"))
