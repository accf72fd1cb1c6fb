"""Text normalisation for join keys and categories.

Spark's ``trim`` removes only the ASCII space, while exported names arrive padded with
tabs and no-break spaces. ``strip_unicode`` removes every outer character of the Unicode
``White_Space`` property instead, which is what a data team means by "strip".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: U+0009-U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_SPACES = "".join(
    chr(c)
    for c in (
        *range(0x0009, 0x000E), 0x0020, 0x0085, 0x00A0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner characters are kept.

    ``trim`` with an explicit character set: a plain scan from both ends, no regex.
    """
    return F.trim(_col(col), F.lit(UNICODE_SPACES))


def product_key(col: Column | str) -> Column:
    """Normalised product key: outer white space stripped, lower-cased, spaces deleted.

    Only U+0020 is deleted from the inside, so an inner tab survives. Null stays null.
    """
    return F.replace(F.lower(strip_unicode(col)), F.lit(" "), F.lit(""))


# The source system misspells one sector; this is the literal fix applied to it.
SECTOR_MISSPELLING = "technolgy"
SECTOR_SPELLING = "technology"


def fix_sector(col: Column | str) -> Column:
    """Sector text stripped, lower-cased and with the known misspelling corrected."""
    return F.replace(
        F.lower(strip_unicode(col)), F.lit(SECTOR_MISSPELLING), F.lit(SECTOR_SPELLING)
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
