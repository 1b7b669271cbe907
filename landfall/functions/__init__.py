"""Column expressions: payload decoding, clock and event-time parts, sequence order."""

from landfall.functions.decode import decode_payload, encode_text, is_blank
from landfall.functions.sequence import seq_after, seq_order_key
from landfall.functions.time import (
    clock_day,
    clock_month,
    clock_year,
    date_parts,
    in_zone,
    parse_time,
)

__all__ = [
    "date_parts",
    "decode_payload",
    "encode_text",
    "in_zone",
    "is_blank",
    "seq_after",
    "seq_order_key",
]
