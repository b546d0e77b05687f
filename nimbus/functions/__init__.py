"""Column expressions: everything here returns a ``pyspark.sql.Column``.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from nimbus.functions.text import (
    DECIMAL_PATTERN,
    is_decimal,
    parse_decimal,
    split_fields,
)
from nimbus.functions.time import (
    calendar_parts,
    parse_utc,
    to_local_time,
    utc_hour,
    utc_wall_clock,
)
from nimbus.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    planar_distance,
    unit_vector,
)

__all__ = [
    "DECIMAL_PATTERN",
    "EARTH_RADIUS_KM",
    "calendar_parts",
    "great_circle_km",
    "is_decimal",
    "parse_decimal",
    "parse_utc",
    "planar_distance",
    "split_fields",
    "to_local_time",
    "unit_vector",
    "utc_hour",
    "utc_wall_clock",
]
