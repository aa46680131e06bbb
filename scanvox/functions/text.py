"""Text helpers: white space, integer text and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as white space: ASCII tab to
# carriage return, the four information separators, space, next-line,
# no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

#: An optional sign followed by decimal digits.
INTEGER_TEXT = "^[+-]?[0-9]+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(c, f"^{ws}+|{ws}+$", "")


def split_whitespace(c: Column) -> Column:
    """Tokens of ``c`` split on runs of white space; empty array for blank text."""
    stripped = strip_whitespace(c)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{WHITESPACE_CLASS}+")
    )


def integer_or_null(c: Column) -> Column:
    """The integer value of text such as ``05`` or ``+4``; null for anything else."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """File name without its last extension (``a/b.c.txt`` gives ``b.c``)."""
    name = file_name(path)
    extension = F.substring_index(name, ".", -1)
    return F.when(
        name.contains("."), name.substr(F.lit(1), F.length(name) - F.length(extension) - 1)
    ).otherwise(name)
