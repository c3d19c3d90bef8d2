"""Square map-grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_cell(c: Column | str, cell_deg: float) -> Column:
    """Index of the cell that starts at or below the coordinate.

    ``floor(value / cell)``: negative coordinates floor downward and a point
    on an edge belongs to the cell it starts.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.floor(value / F.lit(cell_deg)).cast("bigint")
