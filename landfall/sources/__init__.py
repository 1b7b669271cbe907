"""Record sources: delivery archives read as tables or streams, saved shard positions."""

from landfall.sources.positions import after_positions, pending_per_lease, start_positions
from landfall.sources.records import RECORD_SCHEMA, read_records, record_stream, stream_records

__all__ = [
    "RECORD_SCHEMA",
    "after_positions",
    "pending_per_lease",
    "read_records",
    "record_stream",
    "start_positions",
    "stream_records",
]
