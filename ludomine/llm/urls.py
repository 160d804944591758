"""Parse and canonicalise URLs with built-in column expressions that never fail on malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_URL_PARTS = r"\A([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source and never affect the content served.
_TRACKING_PARAM = r"(?i)\A(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host (from the first `://` up to `/`, `?` or `#`) with A-Z lower-cased; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path (from the end of the host up to `?` or `#`); empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it lacks a scheme or a host.

    Scheme and host are lower-cased, an empty path becomes `/`, and query parameters are sorted. User info, default
    ports, tracking parameters and the fragment are dropped.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)),
        r"\A(?:(http://.*):80|(https://.*):443)\z",
        "$1$2",
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM),
    )
    sorted_query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)\A(?=.)", "?"
    )
    return F.when(
        host != "", F.concat(origin, F.regexp_replace(path, r"\A\z", "/"), sorted_query)
    )
