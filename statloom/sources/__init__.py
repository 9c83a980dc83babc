"""Readers, parsers and sinks.

* ``tables``: explicit schemas of the input tables and ``read_table``.
* ``transactions``: parser for raw headerless CSV transaction lines, and a CSV file reader
  that uses it.
* ``reviews``: parser for raw JSON review lines, and a JSON-lines file reader.
* ``sinks``: writing result and quarantine tables, and keyed change logs for streams.
"""
from statloom.sources.sinks import (
    append_batch,
    compact_keyed,
    read_batches,
    read_keyed,
    read_last_batch,
    write_table,
)
from statloom.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "append_batch",
    "compact_keyed",
    "read_batches",
    "read_keyed",
    "read_last_batch",
    "read_table",
    "write_table",
]
