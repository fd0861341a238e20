"""URL canonicalization in Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmart.llm.expressions import let

# Query parameters that identify the traffic source and do not affect the response.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?\s*(?:#.*)?$"
_UNRESERVED_ESCAPE = "^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL per RFC 3986, section 6.2. Return null if the scheme or host is missing.

    Lowercases the scheme and host, decodes percent-encoded unreserved characters, and removes userinfo, default ports,
    dot segments, the fragment and tracking parameters. Remaining query parameters are sorted by name. ``http`` and
    ``https`` remain distinct, as do ``/a`` and ``/a/``.
    """
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), authority)), r"\.(?=(:\d*)?$)|:$", ""
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    normalized_url = F.concat(
        origin,
        let(_normalize_percent_encoding(path), _remove_dot_segments),
        _sort_query_params(_normalize_percent_encoding(query)),
    )
    return F.when(scheme != "", normalized_url)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalize_escape(part: Column, idx: Column) -> Column:
        hex_code = F.upper(F.left(part, F.lit(2)))
        suffix = F.substr(part, F.lit(3))
        is_unreserved = hex_code.rlike(_UNRESERVED_ESCAPE)
        normalized = F.when(is_unreserved, F.unhex(hex_code).cast("string")).otherwise(
            F.concat(F.lit("%"), hex_code)
        )
        return F.when(idx == 0, part).otherwise(F.concat(normalized, suffix))

    return F.array_join(
        F.transform(F.split(text, "%(?=[0-9A-Fa-f]{2})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    resolved = F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )
    return F.when((path == "") | path.contains("/."), resolved).otherwise(path)


def _sort_query_params(query: Column) -> Column:
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    keyed_params = F.transform(
        params,
        lambda param, idx: F.struct(
            F.substring_index(param, "=", 1), idx, param.alias("part")
        ),
    )
    return F.regexp_replace(
        F.array_join(F.sort_array(keyed_params)["part"], "&"), "(?s)^(?=.)", "?"
    )
