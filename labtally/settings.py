"""Defaults shared by every job.  Each one is also a function parameter."""

from __future__ import annotations

import datetime as dt

# Date the retention window is measured back from.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Retention: the window runs from the as-of month minus this many months
# through the as-of month, both ends included.
RETENTION_MONTHS = 60
# Patients younger than this (whole years) are left out.
ADULT_AGE = 18
# Setting code of a standard general practice.
STANDARD_PRACTICE = 4
# Published counts below this are suppressed.
SUPPRESS_BELOW = 6
# A suppressed cell is published as this count with this error.
SUPPRESSED_COUNT = 3
SUPPRESSED_ERROR = 2
# Upper bound that means "no upper limit" in reference ranges.
NO_UPPER_LIMIT = 99999.0
# A month is kept when its total is strictly above this share of the lab's
# busiest month (written as text so it stays an exact decimal).
THIN_MONTH_SHARE = "0.05"
# A batch fails the double-load check when its rows in the latest stored
# month reach this share of the rows already stored for that month.
DOUBLE_LOAD_SHARE = "0.2"
# Error-category cells are reported when their share is strictly above this.
ERROR_SHARE = 0.1
# Shift applied to censored results (`<x` and `>x`).
CENSOR_SHIFT = 1e-7

LAB_IDS = ("lab_a", "lab_b", "lab_c", "lab_d", "lab_e")

# Display names of the result categories.
CATEGORY_NAMES = {
    -1: "Under range",
    0: "Within range",
    1: "Over range",
    2: "No ref range",
    3: "Non-numeric result",
    4: "Unknown sex",
    5: "Insufficient data",
    6: "Underage for ref range",
    7: "Invalid ref range",
}

# lab_e renamed some test codes over time; results under an old code are
# recoded to the current code before classification (old code -> current).
LOCAL_TEST_RECODES = {
    "HB2": "HB",
    "KX": "K",
    "ALT3": "ALT",
    "CRP1": "CRP",
    "TSH9": "TSH",
    "GLUF": "GLU",
    "FER2": "FER",
}
