"""Text clean-up expressions.

Two notions of trimming exist in the sales data rules:

* ``strip``: removes leading and trailing Unicode white space, as Python's
  ``str.strip()`` does (tabs, newlines, no-break spaces, the ASCII file
  separators and every Unicode space separator).
* ``space_trim``: removes leading and trailing U+0020 only, as SQL ``TRIM``
  does; tabs, newlines and no-break spaces stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Python's str.isspace() accepts: \t, \n, \x0B, \f, \r, the ASCII
#: file, group, record and unit separators, space, NEL and every Unicode
#: separator (no-break space, en/em spaces, line and paragraph separators,
#: ideographic space, ...).
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
    0x205F, 0x3000]))

# A word boundary for title case: a letter preceded by a non-letter.
# A mark that combines with a letter, as in a lower-cased dotted I, belongs to the word.
_TITLE_SPLIT = r"(?<=[^\p{L}\p{M}])(?=\p{L})"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.trim(col_of(c))


def _capitalise(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter;
    lower-case every other letter (``o'neil`` -> ``O'Neil``).

    The text is split in front of each letter that follows a non-letter, so
    every piece but the first starts with a letter; each piece is then
    capitalised and the pieces are joined again. Unlike ``initcap``, which
    only starts words after white space, apostrophes and hyphens also start
    a word. Text of plain letters alone is one piece and isn't split.
    """
    text = col_of(c)
    pieces = F.transform(F.split(text, _TITLE_SPLIT), _capitalise)
    return F.when(text.rlike("[^A-Za-z]"), F.array_join(pieces, "")).otherwise(_capitalise(text))


def capitalise_status(c: Column | str) -> Column:
    """Strip white space, upper-case the first letter and lower-case the rest
    (``' SHIPPED\\n'`` -> ``'Shipped'``)."""
    return _capitalise(strip(c))


def is_clock_time(c: Column | str) -> Column:
    """True when the text is a valid 24-hour ``HH:mm:ss`` time."""
    return col_of(c).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
