"""Spark column expressions for parsing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Second-level domains used under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"


def _part(url: ColumnOrName, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def url_host(url: ColumnOrName) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if absent.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return _part(url, 2)


def url_query(url: ColumnOrName) -> Column:
    """Extract the query string between ``?`` and ``#``, or an empty string if absent."""
    return _part(url, 3)


def host_suffix(host: ColumnOrName) -> Column:
    """Extract the alphabetic top-level domain without the port, or an empty string if absent."""
    return F.regexp_extract(host, r"\.([a-z]+)(?::\d+)?$", 1)


def host_domain(host: ColumnOrName) -> Column:
    """Extract the registered domain (suffix plus one label), or the host if it has no dots."""
    return F.regexp_extract(
        host, rf"(?:^|\.)([^.]+(?:\.(?:{_SECOND_LEVEL_DOMAINS})\.\w\w|\.[^.]+)?)$", 1
    )
