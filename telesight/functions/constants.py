"""Business constants and defaults shared by the reports.

Values here define the numbers the dashboards show, so they are kept in one
place and passed as parameters where a caller may want another value.
"""

from __future__ import annotations

import datetime as dt

# Average ticket in rupees used to price leads at risk.
TICKET = 77900

# Default reporting date and the fixed ingest clock used when feeds omit dates.
DEFAULT_AS_OF = dt.date(2026, 6, 11)
DEFAULT_INGEST_TS = dt.datetime(2026, 6, 11, 20, 0, 0)

# Seeded settings: key -> default text value (line_no 0 in the stored settings).
DEFAULT_SETTINGS = {
    "revenue_target_mtd": "28000000",
    "current_date": "2026-06-11",
    "month_days": "30",
    "historical_collection_rate": "0.84",
}

# Lead statuses that close a lead; every other non-null status is open.
CLOSED_STATUSES = ("Converted", "Lost")

# Call-age buckets of the open-lead ageing table, in display order, with the
# largest day count each holds (None = everything older, and never called).
AGE_BUCKETS = (("0-1d", 1), ("2-3d", 3), ("4-7d", 7), ("8-15d", 15), ("15+d", None))

# Days covered by the no-contact day map of the ageing table.
DAYWISE_DAYS = 15

# Share of revenue at risk per missed follow-up, by lead temperature.
TEMPERATURE_RISK = {"Hot": 0.184, "Warm": 0.092}
DEFAULT_TEMPERATURE_RISK = 0.031

# Conversion-rate fallbacks used when the realised rate is zero.
LEAKAGE_FALLBACK_CVR = 0.112
FORECAST_FALLBACK_CVR = 0.087

# Call-duration rules: a connected call lasts over 30 seconds; zero is unanswered.
CONNECTED_MIN_SECONDS = 30

# Classification patterns for CRM stage and status texts (case-insensitive, unanchored).
STAGE_INTERESTED = r"follow.?up required|interested|promise.?to.?pay|high intent|sales.?done"
STAGE_HOT = r"promise.?to.?pay|high intent|interested|sales.?done"
STATUS_HOT = r"promise.?to.?pay|high intent|interested"
STAGE_WARM = r"follow.?up required|call back later"

# Column length limits of the stored tables, in characters.
ID_LEN = 50
NAME_LEN = 100
