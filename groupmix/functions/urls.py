"""Column expressions for URLs and download file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupmix.functions.sql import let_sql

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"{_SCHEME}(?://[^/?#]*+)?+"
_DOT_SEGMENT = rf"\A{_ORIGIN}(?:/[^?#]*)?/\.\.?(?:[/?#]|\z)"

# Square brackets in an authority may only enclose an IP address.
_IP_LITERAL = r"(?:[^/?#\[\]]*@)?\[[0-9A-Fa-f:.]+\](?::[0-9]*)?(?:[/?#]|\z)"
_STRAY_BRACKET = rf"\A{_SCHEME}//(?!{_IP_LITERAL})[^/?#\[\]]*+[\[\]]"


def resolve_url(base: str, href: str) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986, preserving case and percent-encoding.

    As in a browser, leading spaces and control characters are stripped, as are all tabs and line
    breaks. An empty ``href`` resolves to ``base``. Returns null if ``href`` is null, if it is
    relative and ``base`` is not absolute, or if the host is malformed.
    """
    cleaned = rf"regexp_replace({href}, r'\A[\x00-\x20]+|[\t\n\r]', '')"
    return F.expr(let_sql("link", cleaned, _resolve_url_sql(base, "link")))


def strip_fragment(url: str) -> Column:
    """Remove the ``#`` fragment, leaving the URL that is actually requested."""
    return F.substring_index(url, "#", 1)


def last_url_segment(url: str) -> Column:
    """Return everything after the last ``/``, query included, or the whole URL if it has none."""
    return F.substring_index(url, "/", -1)


def extract_host(url: str) -> Column:
    """Extract the lowercased authority (host and any user info or port); null without ``://``."""
    return F.expr(
        f"IF(contains({url}, '://'), lower(regexp_extract({url}, '://([^/?#]*)')), NULL)"
    )


def resolve_download_name(url: str, disposition: str, given_name: str) -> Column:
    """Return ``struct<file_name, name_source>`` for a download.

    Uses ``given_name``, falling back to the Content-Disposition header and then the URL. The name
    is not decoded or sanitized, so treat it as data and never as a path.
    """
    header_name = f"""btrim(substring_index({disposition}, 'filename=', -1), '"')"""
    resolved = f"""
        CASE
            WHEN {given_name} IS NOT NULL THEN array({given_name}, 'given')
            WHEN contains({disposition}, 'filename=') THEN array({header_name}, 'header')
            ELSE array(substring_index({url}, '/', -1), 'url')
        END"""
    return F.expr(
        f"struct(({resolved})[0] AS file_name, ({resolved})[1] AS name_source)"
    )


def _resolve_url_sql(base: str, href: str) -> str:
    def base_prefix_sql(pattern: str) -> str:
        return rf"nullif(regexp_extract({base}, r'\A{pattern}', 0), '')"

    base_dir = f"""coalesce(
        {base_prefix_sql(_ORIGIN + "[^?#]*/")},
        {base_prefix_sql(_SCHEME + "//[^/?#]*")} || '/',
        {base_prefix_sql(_SCHEME)})"""
    merged = rf"""
        CASE
            WHEN startswith({href}, '//') THEN {base_prefix_sql(_SCHEME)}
            WHEN startswith({href}, '/') THEN {base_prefix_sql(_ORIGIN)}
            WHEN startswith({href}, '?') THEN {base_prefix_sql(_SCHEME + "[^?#]*")}
            WHEN startswith({href}, '#') THEN {base_prefix_sql(_SCHEME + "[^#]*")}
            WHEN {href} RLIKE r'\A{_SCHEME}' THEN ''
            ELSE {base_dir}
        END || {href}"""
    resolved = f"""
        CASE
            WHEN {href} = '' THEN {base}
            WHEN merged RLIKE r'{_STRAY_BRACKET}' THEN NULL
            WHEN contains(merged, '/.') AND left({href}, 1) NOT IN ('?', '#')
                AND merged RLIKE r'{_DOT_SEGMENT}' THEN {_remove_dot_segments_sql("merged")}
            ELSE merged
        END"""
    return let_sql("merged", merged, resolved)


def _remove_dot_segments_sql(url: str) -> str:
    def component_sql(group: int) -> str:
        return rf"regexp_extract({url}, r'(?s)\A({_ORIGIN})/([^?#]*)(.*)', {group})"

    # A trailing dot segment refers to a directory, so the path must end in a slash.
    path = rf"regexp_replace({component_sql(2)}, r'(?<![^/])\.\.?\z', '$0/')"
    segments = f"""
        aggregate(split({path}, '/'), CAST(array() AS array<string>), (kept, segment) ->
            CASE segment
                WHEN '.' THEN kept
                WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
                ELSE concat(kept, array(segment))
            END)"""
    return f"concat({component_sql(1)}, '/', array_join({segments}, '/'), {component_sql(3)})"
