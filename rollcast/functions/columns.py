"""Column-expression helpers shared by the operators: dates, JSON paths, numbers from text, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes added to UTC app-event times to get the local (India Standard Time) wall clock.
LOCAL_OFFSET_MINUTES = 330


def col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lag_days(event_day, cutoff_day) -> Column:
    """Whole days from the event day to the cutoff day (positive when the event is earlier)."""
    return F.datediff(col(cutoff_day), col(event_day))


def local_date(ts, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Calendar date of a UTC timestamp shifted by a fixed offset."""
    return F.to_date(F.timestamp_add("MINUTE", F.lit(offset_minutes), col(ts)))


def json_str(doc, path: str) -> Column:
    """Text at a JSON path (``$.a.b``); NULL when missing, JSON null or unparsable."""
    return F.get_json_object(col(doc), path)


def json_double(doc, path: str) -> Column:
    """A double from a JSON number or numeric string; NULL when missing or not numeric."""
    return json_str(doc, path).try_cast("double")


def json_int(doc, path: str) -> Column:
    """An integer from a JSON number or numeric string; NULL when missing or not an integer."""
    return json_str(doc, path).try_cast("int")


def phone10(phone) -> Column:
    """Normal form of a phone: remove every '+91' and every space, keep the last 10 characters."""
    cleaned = F.replace(F.replace(col(phone), F.lit("+91"), F.lit("")), F.lit(" "), F.lit(""))
    return F.right(cleaned, F.lit(10))


def bracket_list(text) -> Column:
    """Parse list text such as ``[a, b]`` into a lower-cased, trimmed array; NULL stays NULL."""
    inner = F.regexp_replace(F.trim(col(text)), r"^\[|\]$", "")
    parts = F.transform(F.split(inner, ","), lambda x: F.lower(F.trim(x)))
    return F.when(col(text).isNotNull(), F.array_remove(parts, ""))
