"""App-ID rules and text normalisation, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Play ID rule: two or more dot-separated segments, each a letter a-z
# followed by any of a-z, 0-9 and '_'.  It is tested on the lower-cased ID.
# Java's '$' would also match before a final newline, so the end anchor is \z.
PLAY_ID_PATTERN = r"^[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+\z"

# A signed base-10 integer, as accepted for Apple IDs and quoted numbers.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Unicode white space at either end of a line (spaces, tabs, CR, NBSP ...).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def is_valid_play_id(app_id: Column) -> Column:
    """True when the lower-cased ID passes the Play ID rule (NULL stays NULL)."""
    return F.lower(app_id).rlike(PLAY_ID_PATTERN)


def unicode_trim(s: Column) -> Column:
    """Trim leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(s, "(?U)" + _EDGE_SPACE, "")


def parse_int64(s: Column) -> Column:
    """Signed base-10 text -> BIGINT, NULL when malformed or outside int64."""
    unsigned = F.regexp_replace(s, r"^\+", "")
    return F.when(s.rlike(SIGNED_INT_PATTERN), unsigned.try_cast("bigint"))
