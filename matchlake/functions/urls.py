"""Column expressions for building site URLs and extracting ids from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    try_element_at,
    when,
)

# The site's base URL, its match tabs, and the image size stored for player portraits.
BASE_URL = "https://league.example"
TAB_QUERY_PREFIX = "?tab="
STATS_TAB = "stats"
LINEUPS_TAB = "lineups"
RECAP_TAB = "recap"
INFO_TAB = "match+info"
PORTRAIT_SIZE = "110x140"

# The tabs used to build a bronze match document.
DOCUMENT_TABS = (STATS_TAB, LINEUPS_TAB, RECAP_TAB)


def image_id(source: Column) -> Column:
    """Extract the player or club id from an image URL: the file name up to its first dot."""
    return substring_index(substring_index(source, "/", -1), ".", 1)


def link_id(link: Column) -> Column:
    """The second-last segment, as the 9 in ``/en/match/9/a-vs-b``."""
    return try_element_at(split(link, "/"), lit(-2))


def resized_image(source: Column, size: str = PORTRAIT_SIZE) -> Column:
    """Replace the size in an image URL (the second-to-last path segment) with ``size``."""
    return regexp_replace(source, r"(?<![^/])[^/]*+(/[^/]*+)\z", f"{size}$1")


def query_parameter(url: Column, name: str) -> Column:
    """The first value of a query parameter, also where ``parse_url`` finds the url invalid."""
    pairs = split(regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&")
    pair = get(F.filter(pairs, lambda pair: pair.startswith(f"{name}=")), 0)
    return substr(pair, lit(len(name) + 2))


def site_url(href: Column) -> Column:
    """Convert a site-relative link to an absolute URL."""
    return concat(lit(BASE_URL), href)


def tab_url(link: Column, tab: Column) -> Column:
    """Build the URL of a match tab."""
    return concat(link, lit(TAB_QUERY_PREFIX), tab)


def tab_name(url: Column) -> Column:
    """Return the tab name in a match URL, or null if it has none."""
    return when(
        url.contains(TAB_QUERY_PREFIX), substring_index(url, TAB_QUERY_PREFIX, -1)
    )


def match_link(url: Column) -> Column:
    """Strip the tab parameter to get the URL shared by all tabs of a match."""
    return left(url, length(url) - length(tab_name(url)) - len(TAB_QUERY_PREFIX))


def club_url(team_id: Column) -> Column:
    """Build the URL of a club's profile."""
    return site_url(format_string("/en/clubs/%s/overview", team_id))


def squad_url(competition_id: Column, season: Column, team_id: Column) -> Column:
    """Build the URL of the first page of a club's squad listing."""
    href = "/en/players?competition=%s&season=%s&team=%s"
    return site_url(format_string(href, competition_id, season, team_id))
