"""Column-level building blocks: hashed and sequential keys, safe dates, text patterns."""

from stockroom.functions.dates import period_start, safe_date
from stockroom.functions.keys import natural_key, sequence_key, surrogate_key

__all__ = [
    "natural_key",
    "period_start",
    "safe_date",
    "sequence_key",
    "surrogate_key",
]
