"""Request URLs for the weather service, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media type the service answers observation and station requests with.
GEOJSON_ACCEPT = "application/geo+json"


def station_url(base: str, station_id: Column | str) -> Column:
    """``<base>/stations/<id>``; the id is inserted verbatim (leading zeros kept)."""
    sid = F.col(station_id) if isinstance(station_id, str) else station_id
    return F.concat(F.lit(base.rstrip("/") + "/stations/"), sid)


def observations_url(base: str, station_id: Column | str,
                     start_text: Column | str) -> Column:
    """``<station url>/observations?start=<percent-encoded start>``."""
    start = F.col(start_text) if isinstance(start_text, str) else start_text
    return F.concat(station_url(base, station_id), F.lit("/observations?start="),
                    F.url_encode(start))
