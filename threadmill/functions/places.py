"""Extract US state codes from free-text locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, upper, when

from threadmill.functions import ColumnOrName, as_column

# The postal codes of the 50 US states.
US_STATES = (
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

# Fallback labels for a location with no state code and for a null or empty location.
UNKNOWN_STATE = "Unknown"
NO_LOCATION = "Null or Empty"


def extract_us_state(location: ColumnOrName) -> Column:
    """Return the first state code token (case-insensitive), or null. ``Town,TX`` is one token and does not match."""
    code = regexp_extract(upper(location), rf"(?<!\S)({'|'.join(US_STATES)})(?!\S)", 1)
    return nullif(code, lit(""))


def state_label(location: ColumnOrName) -> Column:
    """Return the state code, ``UNKNOWN_STATE`` if none matches, or ``NO_LOCATION`` for null or empty input."""
    location = as_column(location)
    return when(
        location != "", coalesce(extract_us_state(location), lit(UNKNOWN_STATE))
    ).otherwise(NO_LOCATION)
