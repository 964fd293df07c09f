"""Column expressions: parsing recorded text, reading codes, and time arithmetic.

All are native Spark expressions (no Python UDF), so they stay inside whole-stage code generation.
Durations are computed as microseconds in ``LongType``; results expose seconds, never INTERVAL columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional '.' fraction (or a bare fraction), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits (leading zeros allowed).
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with outer white space removed (any white space, not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def plain_number(c) -> Column:
    """The number written in a text cell, or null.

    Outer white space is ignored. Only plain decimals count ('1.5', '-2', '3e2'); '1,5', '<0.3', '>200',
    'ERROR', empty text and null give null.
    """
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def whole_number(c) -> Column:
    """The whole number written in a text cell (leading zeros allowed), or null."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def code_int(c) -> Column:
    """A coded value (e.g. a diagnosis code) read as an integer; codes such as 'V45' give null."""
    return whole_number(c)


def micros(ts) -> Column:
    """Microseconds since the epoch of a naive timestamp (independent of the session time zone)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(ts).cast("timestamp_ntz"))


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (``LongType``)."""
    return F.timestamp_diff("SECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))
