"""Column expressions: lenient parsing, on-time flags and KPI formulas.

Every function returns a ``Column`` built only from Spark's built-in
functions, so it stays inside whole-stage code generation and gives the
same answer whether ``spark.sql.ansi.enabled`` is on or off.
"""

from aerolith.functions.dates import parse_flight_date, utc_date
from aerolith.functions.numbers import to_number
from aerolith.functions.flags import on_time_flag
from aerolith.functions import kpis

__all__ = [
    "parse_flight_date", "utc_date", "to_number", "on_time_flag", "kpis",
]
