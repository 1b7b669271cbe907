"""Payload decoding.

Record payloads arrive as raw bytes.  They are turned into text inside the JVM:
the binary is reinterpreted as a string and every maximal invalid UTF-8 byte
sequence is replaced by one U+FFFD, so Latin-1 or truncated payloads never fail
a batch and pure ASCII payloads come out character for character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._cols import as_col

UTF8 = "UTF-8"


def decode_payload(data: Column | str, charset: str = UTF8) -> Column:
    """Decode a binary payload column to text.

    UTF-8 (the default) never raises: invalid sequences become U+FFFD.  Other
    single-byte charsets such as ISO-8859-1 go through Spark's ``decode``.
    """
    c = as_col(data)
    if charset.replace("_", "-").upper() in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(c.cast("string"))
    return F.decode(c, charset)


def encode_text(text: Column | str, charset: str = UTF8) -> Column:
    """Encode text to payload bytes; null stays null."""
    return F.encode(as_col(text), charset)


def is_blank(text: Column | str) -> Column:
    """True when the text has no non-whitespace character (null counts as blank)."""
    c = as_col(text)
    return c.isNull() | c.rlike(r"^\s*$")
