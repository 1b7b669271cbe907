"""Date-partitioned file sinks (Parquet, JSON, CSV) and their read-back."""

from landfall.sinks.files import (
    OUTPUT_FORMATS,
    check_writable,
    read_landed,
    writer_options,
    write_partitioned,
)

__all__ = ["OUTPUT_FORMATS", "check_writable", "read_landed", "writer_options", "write_partitioned"]
