"""Column expressions shared by the parsers and jobs.

All of them are native Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020; a text without one is blank (spaces, tabs and
# control characters only).
_NON_BLANK_CHAR = r"[^\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when every character of the text is at most U+0020.

    Spark's ``trim`` removes spaces only, so a line of tabs would not count as
    blank with it; this test treats tabs and control characters as blank too.
    NULL stays NULL.
    """
    return ~_col(c).rlike(_NON_BLANK_CHAR)


def split_fields(c, sep: str = "\t") -> Column:
    """Cut text at every ``sep`` and drop trailing empty fields.

    Leading and inner empty fields stay.  An empty text gives ``['']`` and a
    text made only of separators gives ``[]``.  ``sep`` is one character that
    is not a regular-expression metacharacter (tab or space).
    """
    if len(sep) != 1 or sep in r".$|()[]{}^?*+\\":
        raise ValueError("sep must be a single plain character")
    text = _col(c)
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when((stripped == "") & (text != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def has_fields(c, n: int, sep: str = "\t") -> Column:
    """True when the text has at least ``n`` fields once trailing empty fields are dropped.

    Same count as ``size(split_fields(c, sep))`` without building the array:
    with trailing separators removed, ``n`` fields need ``n - 1`` separators.
    """
    text = _col(c)
    stripped = F.rtrim(text, F.lit(sep))
    if n <= 0:
        return text.isNotNull()
    if n == 1:
        return (stripped != "") | (text == "")
    return F.octet_length(F.substring_index(stripped, sep, n - 1)) < F.octet_length(stripped)


def field_at(c, i: int, sep: str = "\t") -> Column:
    """Field ``i`` (0-based) of a ``sep``-separated text; meaningful when it has more than ``i`` fields."""
    return F.substring_index(F.substring_index(_col(c), sep, i + 1), sep, -1)


def day_prefix(c, length: int = 10) -> Column:
    """The first ``length`` characters of a time text, NULL when it is shorter.

    The day is not validated: ``15/03/2024 10:00`` gives ``15/03/2024``.
    """
    text = _col(c)
    return F.when(F.length(text) >= length, F.substring(text, 1, length))


def array_top_n(c, n: int = 3) -> Column:
    """The ``n`` largest elements of an array, largest first, duplicates kept."""
    return F.slice(F.sort_array(_col(c), asc=False), 1, n)


def format_tuple(*cols) -> Column:
    """Render values as nested tuple text, as Scala prints tuples.

    Each argument is a column or a tuple of columns; ``format_tuple("day",
    ("pv", "uv"))`` gives ``(2024-03-01,(12,7))``.  Nothing is escaped.
    """
    def render(item) -> Column:
        if isinstance(item, tuple):
            return F.concat(F.lit("("), F.concat_ws(",", *[render(i) for i in item]), F.lit(")"))
        return F.coalesce(_col(item).cast("string"), F.lit("null"))

    return render(tuple(cols))


def encode_utf8(c) -> Column:
    """UTF-8 bytes of a value's text form; numbers are stored as decimal text."""
    return F.encode(_col(c).cast("string"), "UTF-8")


def decode_utf8(c) -> Column:
    """Text from UTF-8 bytes."""
    return F.decode(_col(c), "UTF-8")


def format_rows(template: str, *cols) -> Column:
    """Render each row with a printf-style template, such as ``"%s -> %d"`` or ``"%s : %d"``."""
    return F.format_string(template, *[_col(c) for c in cols])
