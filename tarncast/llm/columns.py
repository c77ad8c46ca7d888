"""Column expressions for text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(column: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column, F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is much faster than `translate`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
