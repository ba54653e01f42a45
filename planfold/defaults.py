"""Dates and scenario names of the current planning cycle.

These are only default job arguments. No job derives its date range from the system clock,
so reruns are reproducible.
"""

from datetime import date

PLAN_YEAR = 2026
PLAN_FIRST_MONTH = PLAN_YEAR * 100 + 1
PLAN_LAST_MONTH = PLAN_YEAR * 100 + 12
LAST_CLOSED_MONTH = 202604

PNL_FIRST_DATE = date(2024, 1, 1)
PNL_LAST_DATE = date(2026, 9, 14)
PNL_FIRST_MONTH = 202401

ACTUAL = "ACTUAL"
PLAN = "PLANO"
FORECAST = "FORECAST 4+8"
REVISED_FORECAST = "FORECAST 4+8 VF"
FINAL_FORECAST = "FORECAST 3+9 FINAL"
OUTDATED_FORECAST = "FORECAST 3+9"

# Default seller segments for the volume views.
CORE_SEGMENTS = ("SMB", "LONGTAIL")

# The planners' catch-all category for unlisted values.
OTHER = "OUTROS"
