"""Column helpers and distributed ordered-scan building blocks."""

from barwise.functions.numeric import round_half_up, nan_to_null, argmax_index
from barwise.functions.scans import (
    SeriesLayout,
    DEFAULT_LAYOUT,
    chunk_of,
    running,
    number_rows,
    block_copies,
    own_rows,
    asof_join,
    ROW,
    PART,
    OWN,
)
from barwise.functions.ewm import add_ewms

__all__ = [
    "round_half_up",
    "nan_to_null",
    "argmax_index",
    "SeriesLayout",
    "DEFAULT_LAYOUT",
    "chunk_of",
    "running",
    "number_rows",
    "block_copies",
    "own_rows",
    "asof_join",
    "add_ewms",
    "ROW",
    "PART",
    "OWN",
]
