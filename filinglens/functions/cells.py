"""Reading cell texts out of a listing row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, NEL,
# no-break space, Ogham space, U+2000 to U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space): the set the listing site's text extraction trims.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def trim_space(text: Column) -> Column:
    """Remove Unicode white space at both ends of a string (no regular expression)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def cell(cells: Column, position: int) -> Column:
    """Text of the 1-based ``position`` of a cell list, trimmed; '' when absent or null."""
    return trim_space(F.coalesce(F.try_element_at(cells, F.lit(position)), F.lit("")))
