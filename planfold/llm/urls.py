"""Extract URL components, using the same rules for well-formed and malformed URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName

_URL_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"


def lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased text after the first '://' up to '/', '?' or '#', else ''."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_full_path(url: ColumnOrName) -> Column:
    """Return the path, including the query string and fragment."""
    return _extract_url_part(url, 2)


def extract_path(url: ColumnOrName) -> Column:
    """Return the path, excluding the query string and fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
