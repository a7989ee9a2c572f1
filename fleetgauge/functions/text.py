"""Text normalisation for archive lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName

# All characters with the Unicode White_Space property. Spark's ``trim`` only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def mask_numbers(text: ColumnOrName) -> Column:
    """Replace every unsigned integer or decimal number with ``#``."""
    return F.regexp_replace(text, r"[0-9]+(?:\.[0-9]+)?", "#")
