"""Build small warehouse folders from rows written in the test itself."""

from __future__ import annotations

import os
from datetime import date, datetime

from boxyard.sources.schema import SCHEMAS, nullable_schema

D = date(2015, 1, 1)
T0 = datetime(2017, 1, 2, 0, 0, 0)


def box(box_id, collector="C1", organizer="O1", wearer=None, depth=10, height=10, width=10,
        place="Yard 1", found=D):
    return (box_id, place, found, depth, height, width, collector, organizer, wearer)


def write_folder(spark, folder, **tables):
    """Write every table as parquet under ``folder``; tables not given are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, nullable_schema(name)).coalesce(1).write.parquet(
            os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)
