"""Parsing the zoneless time texts found in logs and feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_local_time(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or ISO 'YYYY-MM-DDTHH:MM:SS[.ffffff]' as ``timestamp_ntz``.

    Both shapes are accepted by the standard cast; the value is kept as local wall time.
    A text in any other shape raises under ANSI mode rather than turning into null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp_ntz")


def to_second(c: Column | str) -> Column:
    """Cut a timestamp to whole seconds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("second", col).cast("timestamp_ntz")
