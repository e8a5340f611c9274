"""Release-date parsing: free text to DATE, NULL when no accepted form matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import strip

# Accepted forms, each guarded by a pattern so that only the whole text in that
# shape is parsed.  Month names are English, full or three-letter, any case.
_MONTH = r"[A-Za-z]{3,9}"
RELEASE_DATE_FORMS = [
    (rf"^\d{{1,2}} {_MONTH}, \d{{4}}$", ["d MMM, yyyy", "d MMMM, yyyy"]),
    (rf"^{_MONTH} \d{{1,2}}, \d{{4}}$", ["MMM d, yyyy", "MMMM d, yyyy"]),
    (r"^\d{4}-\d{2}-\d{2}$", ["yyyy-MM-dd"]),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", ["M/d/yyyy"]),
    (rf"^{_MONTH} \d{{4}}$", ["MMM yyyy", "MMMM yyyy"]),
    (r"^\d{4}$", ["yyyy"]),
]


def _title_case_month(text: Column) -> Column:
    """Spark month names parse case-insensitively only in title case, so normalize."""
    return F.initcap(F.lower(text))


def parse_release_date(text: Column) -> Column:
    """DATE from release-date text; impossible dates and other text give NULL."""
    t = _title_case_month(strip(text))
    candidates = []
    for pattern, formats in RELEASE_DATE_FORMS:
        for fmt in formats:
            candidates.append(F.when(t.rlike(pattern), F.try_to_date(t, fmt)))
    return F.coalesce(*candidates)
