"""URL parsing and canonicalisation. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

from periodgrid.llm.columns import let

# Optional scheme and user info, followed by capture groups for host, port, path and query.
URL_REGEX = r"(?s)^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
IP_ADDRESS_REGEX = r"^(\d+\.\d+\.\d+\.\d+|\[.*\])$"


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname without a trailing dot, or null if the URL has no host."""
    return nullif(rtrim(_extract_url_part(url, 1), lit(".")), lit(""))


def to_surt_key(url: Column) -> Column:
    """Return the SURT key, which sorts a domain's pages together: ``com,example,blog)/post?a=1&b=2``.

    Case, scheme, user info, a leading ``www``, ports 80 and 443, query parameter order and the fragment
    are ignored. Whitespace and control characters become ``%20``. A null URL is treated as empty.
    """
    host = regexp_replace(coalesce(extract_host(url), lit("")), r"^www\d*\.", "")
    reversed_host = let(
        host,
        lambda col: when(col.rlike(IP_ADDRESS_REGEX), col).otherwise(
            _reverse_labels(col)
        ),
    )
    port = let(
        _extract_url_part(url, 2),
        lambda col: when(~col.isin("", "80", "443"), concat(lit(":"), col)),
    )
    path = coalesce(nullif(_extract_url_part(url, 3), lit("")), lit("/"))
    sorted_query = array_join(
        sort_array(split(nullif(_extract_url_part(url, 4), lit("")), "&")), "&"
    )
    key = concat_ws(
        "", reversed_host, port, lit(")"), path, concat(lit("?"), sorted_query)
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(lower(trim(coalesce(url, lit("")))), URL_REGEX, group)


def _reverse_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ",")
