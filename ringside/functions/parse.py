"""Parsers for the site's display text, as native column expressions.

Malformed text never raises: every parser returns NULL for input it cannot
read, so one bad cell drops or nulls a value instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode-aware \s: also matches no-break and other wide spaces.
_SPACE_RUN = r"(?U)\s+"


def squish(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(c, _SPACE_RUN, " "))


def strip(c: Column) -> Column:
    """Remove Unicode white space around a text, line breaks too, and keep what is inside."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def key_text(c: Column) -> Column:
    """Cleaned, lower-cased text used as a join key (events, bouts, methods)."""
    return F.lower(squish(c))


def strip_label(c: Column) -> Column:
    """Remove newlines, collapse spaces and drop a leading ``Label:``.

    The label must be followed by a space or end the text, so a clock such as
    ``4:20`` keeps its colon.
    """
    s = squish(F.regexp_replace(c, r"[\r\n]", " "))
    return F.trim(F.regexp_replace(s, r"^[^:]+?:(\s|$)", ""))


def clock_seconds(c: Column) -> Column:
    """``m:ss`` to seconds; ``--``, NULL or any other text gives NULL."""
    t = F.trim(c)
    parts = F.split(t, ":")
    secs = F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int")
    return F.when(t.rlike(r"^\d+:\d{1,2}$"), secs)


def number(c: Column) -> Column:
    """A count cell as a double; ``1.0`` reads as 1.0, other text as NULL."""
    return F.trim(c).try_cast("double")


def landed_attempted(c: Column) -> tuple[Column, Column]:
    """``x of y`` to (x, y) doubles; anything but two numeric parts gives NULLs.

    Plain substring functions, not a regex split: this runs on eighteen cells
    of every round row, the largest raw table.
    """
    t = F.trim(c)
    sep = F.lit(" of ")
    before = F.substring_index(t, " of ", 1)
    after = F.substring_index(t, " of ", -1)
    ok = (F.instr(t, " of ") > 0) & (
        F.length(before) + F.length(sep) + F.length(after) == F.length(t))
    return F.when(ok, before.try_cast("double")), F.when(ok, after.try_cast("double"))


def round_number(c: Column) -> Column:
    """``Round 2`` to 2."""
    return F.regexp_extract(F.trim(c), r"^Round\s+(\d+)$", 1).try_cast("int")


def height_inches(c: Column) -> Column:
    """``5' 11"`` to 71.0 inches."""
    t = F.trim(c)
    pat = r"""^(\d+)'\s*(\d+)"$"""
    feet = F.regexp_extract(t, pat, 1).try_cast("double")
    inches = F.regexp_extract(t, pat, 2).try_cast("double")
    return feet * 12 + inches


def reach_inches(c: Column) -> Column:
    """``72"`` to 72.0 inches."""
    return F.regexp_extract(F.trim(c), r"""^(\d+(?:\.\d+)?)"$""", 1).try_cast("double")


def weight_pounds(c: Column) -> Column:
    """``155 lbs.`` to 155.0 pounds."""
    return F.regexp_extract(F.trim(c), r"^(\d+(?:\.\d+)?)\s*lbs\.?$", 1).try_cast("double")


def event_date(c: Column) -> Column:
    """Dates written like ``March 12, 1996`` (full month name)."""
    return F.try_to_date(F.trim(c), "MMMM d, yyyy")


def birth_date(c: Column) -> Column:
    """Dates written like ``Jul 13, 1990`` (short month name)."""
    return F.try_to_date(F.trim(c), "MMM d, yyyy")


def iso_date(c: Column) -> Column:
    return F.try_to_date(F.trim(c), "yyyy-MM-dd")


def differential(a: Column, b: Column) -> Column:
    """Normalised differential (a - b) / (a + b); 0 when the sum is 0."""
    total = a + b
    return F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(a - b, total))


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0 or NULL; a negative zero is returned as 0.0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0)) + F.lit(0.0)


# Weight classes by listed weight: inclusive upper limits in pounds, in order;
# anything heavier is heavyweight.
WEIGHT_CLASS_LIMITS = [
    (125, "flyweight"),
    (135, "bantamweight"),
    (145, "featherweight"),
    (155, "lightweight"),
    (170, "welterweight"),
    (185, "middleweight"),
    (205, "light_heavyweight"),
]


def weight_class(weight: Column) -> Column:
    expr = None
    for limit, name in WEIGHT_CLASS_LIMITS:
        expr = (F.when(weight <= limit, name) if expr is None
                else expr.when(weight <= limit, name))
    return expr.when(weight.isNotNull(), "heavyweight")
