"""Column expressions over recording file names.

A recording is identified by its file name.  The name also carries the
activity (as free text) and the wall-clock start of the recording, so these
expressions derive the stem, the URL-encoded stem that file listings report,
the activity and the start time, all as built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionframe.schema import ACTIVITIES

# Characters that file-path URLs percent-encode in a file name, with their
# UTF-8 hex escapes.  '%' comes first so that escapes are not encoded twice.
URL_ESCAPES = (
    ("%", "%25"),
    (" ", "%20"),
    ('"', "%22"),
    ("#", "%23"),
    ("<", "%3C"),
    (">", "%3E"),
    ("?", "%3F"),
    ("[", "%5B"),
    ("\\", "%5C"),
    ("]", "%5D"),
    ("^", "%5E"),
    ("`", "%60"),
    ("{", "%7B"),
    ("|", "%7C"),
    ("}", "%7D"),
)

# A recording start written into the name: date, then time with dots.
START_PATTERN = r"(\d{4}-\d{2}-\d{2}\d{2}\.\d{2}\.\d{2})"
START_FORMAT = "yyyy-MM-ddHH.mm.ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stem(name="recording") -> Column:
    """The name without its last extension; a name without a dot is kept."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def encoded_stem(name="recording") -> Column:
    """The stem as file-path URLs report it: reserved characters escaped."""
    out = stem(name)
    for char, escape in URL_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escape))
    return out


def decoded(text: Column) -> Column:
    """URL-decode an encoded stem, keeping a literal '+' as it is."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def activity_from_name(name="recording", labels=ACTIVITIES) -> Column:
    """Leftmost case-sensitive occurrence of a label word in the stem, else null."""
    pattern = "(" + "|".join(labels) + ")"
    found = F.regexp_extract(stem(name), pattern, 1)
    return F.when(found != "", found)


def start_time(name="recording") -> Column:
    """First date-time text of the stem read as a UTC timestamp, else null."""
    text = F.regexp_extract(stem(name), START_PATTERN, 1)
    local = F.try_to_timestamp(F.when(text != "", text), F.lit(START_FORMAT))
    # Parsed as wall time of the session zone; re-read that wall time as UTC.
    return F.from_utc_timestamp(local, F.current_timezone())
