"""Ordering of stream sequence numbers.

Sequence numbers are unbounded decimal strings without leading zeros (they do
not fit in a long or a decimal(38)).  Numeric order is therefore (length, text)
order, which these expressions compute without any conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._cols import as_col


def seq_after(seq: Column | str, position: Column | str) -> Column:
    """True when ``seq`` is numerically greater than ``position``."""
    a, b = as_col(seq), as_col(position)
    return (F.length(a) > F.length(b)) | ((F.length(a) == F.length(b)) & (a > b))


def seq_order_key(seq: Column | str) -> Column:
    """A struct whose natural order is the numeric order of the sequence number."""
    c = as_col(seq)
    return F.struct(F.length(c).alias("digits"), c.alias("seq"))
