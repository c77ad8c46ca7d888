"""DataFrame-to-DataFrame transformations.

Operators assume that missing values are always null. The readers in `tarncast.sources` guarantee this; pass data
from other sources through `tarncast.sources.schemas.conform_to_schema` first.
"""
