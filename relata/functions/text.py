"""Text expressions with a legacy SQL database's comparison rules.

That database compares text ignoring letter case and trailing spaces, measures
lengths without trailing spaces and concatenates NULL as empty text.  Spark's
defaults differ on each point, so these helpers state the rule once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only; other white space stays."""
    return F.rtrim(_col(c))


def text_key(c: Column | str) -> Column:
    """Comparison key: Unicode lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def text_equal(a: Column | str, b: Column | str) -> Column:
    """Equality ignoring case and trailing spaces; NULL never equals."""
    return text_key(a) == text_key(b)


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond the BMP counts 2."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16LE")), 1)


def width_without_trailing_spaces(c: Column | str, utf16: bool = False) -> Column:
    """Declared-width measure: trailing spaces are not counted."""
    trimmed = F.rtrim(_col(c))
    return utf16_units(trimmed) if utf16 else F.length(trimmed)


def starts_with(c: Column | str, prefix: str) -> Column:
    """Whether the text starts with ``prefix``, whatever the letter case."""
    return F.lower(F.substring(_col(c), 1, len(prefix))) == prefix.lower()


def concat_as_empty(*parts: Column | str) -> Column:
    """Concatenate, reading a NULL part as empty text.

    Spaces passed as literal parts stay even when their neighbour is NULL,
    as with the legacy ``CONCAT``.
    """
    return F.concat_ws("", *[_col(p) for p in parts])


def _split_pattern(delimiter: str) -> str:
    if len(delimiter) != 1:
        raise ValueError("the delimiter is one character")
    return "\\Q" + delimiter + "\\E"


def tokens(c: Column | str, delimiter: str) -> Column:
    """The tokens of the legacy split function, as an array.

    With a space delimiter trailing spaces are dropped first and blank
    text has no tokens; with any other delimiter every part is kept,
    so '' has one empty token.  NULL text gives NULL.
    """
    c = _col(c)
    if delimiter == " ":
        s = F.rtrim(c)
        return F.when(s == "", F.array().cast("array<string>")).otherwise(
            F.split(s, _split_pattern(delimiter), -1))
    return F.split(c, _split_pattern(delimiter), -1)


def token_at(c: Column | str, delimiter: str, index: int | None) -> Column:
    """Token at a 0-based index; NULL when there is no such token.

    A NULL index reads as 0.  One short value never fails a whole job.
    """
    return F.get(tokens(c, delimiter), F.lit(0 if index is None else index))


def suffix_after(c: Column | str, delimiter: str, index: int | None) -> Column:
    """Text after the first ``index`` delimiters.

    With L the length of the text without trailing spaces, delimiters count
    within the first L characters only, and the result has L characters at
    most, so some trailing spaces survive.  Fewer delimiters than ``index``,
    or a negative index, give ''; a NULL or zero index gives the first L
    characters.
    """
    c = _col(c)
    length = F.length(F.rtrim(c))
    if not index:
        return c.substr(F.lit(1), length)
    if index < 0:
        return F.when(c.isNotNull(), F.lit(""))
    head = c.substr(F.lit(1), length)
    found = F.length(head) - F.length(F.replace(head, F.lit(delimiter), F.lit("")))
    start = F.length(F.substring_index(head, delimiter, index)) + 2
    return F.when(found >= index, c.substr(start, length)).when(c.isNotNull(), F.lit(""))
