"""Text cleanup and the number parse rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return and space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A number: optional sign, then digits with an optional point and more digits,
# or a point and digits; then an optional exponent.  Anything else is not a
# number (missing tokens, junk words, 4d, 1,234, 1_234, inf, nan).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Parse an already trimmed cell to double, or null if it breaks the rule.

    Overflow to infinity also gives null, so no NaN or infinity survives.
    """
    c = _col(c)
    num = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(num) < F.lit(float("inf")), num)


def parse_cell(c: Column | str) -> Column:
    """Trim, then parse: the full cleaning rule for one raw cell.

    Trimming uses the plain ``trim`` with the white-space characters listed
    (no regular expression), and one anchored pattern validates the rest.
    """
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(num) < F.lit(float("inf")), num)
