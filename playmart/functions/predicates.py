"""Row predicates that define plays, known users and the like."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page value that marks a song play; matched exactly (case and spaces).
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def known_user(col: str = "userId") -> Column:
    """A logged-in user: the ID is neither NULL nor the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def all_present(*cols: str) -> Column:
    """Every column non-NULL (an empty string counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def stripped(col: str) -> Column:
    """The text without white space of any kind (tabs, no-break spaces and so on) at its ends."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")


def is_blank(col: str) -> Column:
    """A string without any character other than white space."""
    return ~F.col(col).rlike(r"(?U)\S")


def normal_form(col: str) -> Column:
    """Trimmed and lower-cased, for spotting spelling variants."""
    return F.lower(stripped(col))
