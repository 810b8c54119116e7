"""Column expressions shared by the audit jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A category id is decimal text: optional white space, an optional sign, digits.
CATEGORY_ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_paid_human(channels: Sequence[str], channel: str = "channel", is_bot: str = "is_bot") -> Column:
    """Paid channel (exact text) and a bot flag that is false or unknown."""
    return F.col(channel).isin(list(channels)) & ~F.col(is_bot).eqNullSafe(F.lit(True))


def category_number(category_id: str | Column = "category_id") -> Column:
    """Category id text read as a base-10 integer after trimming white space.

    Anything else (``n/a``, empty text, hex such as ``0x3F2``, decimals,
    out-of-range numbers) gives null. ``try_cast`` follows the strict
    (ANSI) text-to-integer rules whatever the session setting, and is about
    twice as fast as a regular expression on the hot path.
    """
    return col(category_id).try_cast("bigint")


def is_decimal_integer_text(category_id: str | Column = "category_id") -> Column:
    """True when the text is an optional sign and decimal digits, white space around allowed."""
    return col(category_id).rlike(CATEGORY_ID_PATTERN)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col(c), scale)


def money_to_long(c: str | Column) -> Column:
    """Whole currency units: the exact decimal sum rounded half to even."""
    return round_half_even(c, 0).cast("bigint")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null for a null or zero divisor."""
    den = col(denominator).cast("double")
    return F.when(den != 0, col(numerator).cast("double") / den)


def vertical_rank(verticals: Sequence[str], c: str | Column = "vertical") -> Column:
    """Position of a vertical in the configured order (null if unlisted)."""
    expr = None
    for i, v in enumerate(verticals):
        expr = (F.when(col(c) == v, F.lit(i)) if expr is None else expr.when(col(c) == v, F.lit(i)))
    return expr


def grid_of(columns: dict[str, Sequence[str]]) -> Column:
    """Array of structs enumerating every combination of the given values.

    ``F.inline(grid_of(...))`` expands one row into the whole (bounded)
    grid without a cross join.
    """
    combos: list[dict[str, str]] = [{}]
    for name, values in columns.items():
        combos = [{**c, name: v} for c in combos for v in values]
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in c.items()]) for c in combos])


# Ad networks inferred from campaign names (lower case), first rule wins.
GOOGLE_NAME_MARKERS = ("_gg_", "pmax", "dsa", "demandgen", "_google_")
FACEBOOK_NAME_MARKERS = ("_fb_",)
FACEBOOK_NAME_PATTERN = "b2s.surround"
SEARCH_MARKER = "search"
DISPLAY_FACEBOOK_MARKER = "clicklink"


def campaign_network(campaign: str | Column = "campaign", channel: str | Column = "channel") -> Column:
    """Google, Facebook or Other, from the campaign name and channel."""
    name = F.lower(col(campaign))

    def any_of(markers: Sequence[str]) -> Column:
        cond = None
        for m in markers:
            cond = name.contains(m) if cond is None else (cond | name.contains(m))
        return cond

    return (
        F.when(any_of(GOOGLE_NAME_MARKERS), F.lit("Google"))
        .when(any_of(FACEBOOK_NAME_MARKERS) | name.rlike(FACEBOOK_NAME_PATTERN), F.lit("Facebook"))
        .when(name.contains(SEARCH_MARKER), F.lit("Google"))
        .when((col(channel) == "Display") & name.contains(DISPLAY_FACEBOOK_MARKER), F.lit("Facebook"))
        .otherwise(F.lit("Other"))
    )


def utc_year(ts: str | Column, session_time_zone: str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(col(ts), session_time_zone))
