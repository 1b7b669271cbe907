"""Columns that may leave the landing zone: credentials reduced to their scheme, ids to pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._cols import as_col

# Schemes that stay visible; any other credential text becomes OTHER_SCHEME.
SCHEMES = ("Bearer", "Basic")
OTHER_SCHEME = "other"


def credential_scheme(text: Column | str) -> Column:
    """The scheme of an authorization text, without the credential; null and empty text stay."""
    c = as_col(text)
    scheme = F.when(c.isNull() | (c == ""), c)
    for name in SCHEMES:
        scheme = scheme.when(c.rlike(rf"(?i)\A{name} "), name)
    return scheme.otherwise(OTHER_SCHEME)


def pseudonym(value: Column | str, secret: str) -> Column:
    """The SHA-256 digest of a secret and a value; equal values get equal digests, null stays null.

    Without the secret, ids cannot be found by trying them out, so keep it out of the
    published data and its readers' reach.
    """
    return F.sha2(F.concat(F.lit(secret), as_col(value)), 256)
