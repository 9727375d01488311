"""Reports built directly from stored pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, inline, lit, try_element_at

from matchlake.extraction import clubs, fixtures, match_tabs, squads
from matchlake.extraction.documents import build_match_reports
from matchlake.extraction.markup import Selector
from matchlake.extraction.match_tabs import (
    BEST_PLAYER,
    DETAILS,
    EVENTS,
    HAS_SCOREBOARD,
    LINEUPS,
    STATISTICS,
    read_sections,
    filter_valid_events,
)
from matchlake.extraction.rejects import classify_pages, get_rejected_pages
from matchlake.extraction.selectors import (
    TAG_NAME,
    Field,
    attribute,
    all_matches,
    extract,
    first,
)
from matchlake.functions.lists import joined
from matchlake.functions.urls import DOCUMENT_TABS, match_link, tab_name
from matchlake.operators.crawl import club_backlog, tab_backlog
from matchlake.operators.page_statistics import referee_records, stat_averages
from matchlake.operators.reshape import flatten_to_columns, union_by_name
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake

# Each page is expected to match at least one of its table's content selectors.
EXPECTED_CONTENT = {
    "fixture_pages": fixtures.CONTENT,
    "match_pages": match_tabs.CONTENT,
    "squad_pages": squads.LISTING_CONTENT_SELECTORS,
    "club_pages": clubs.CONTENT_SELECTORS,
    "player_pages": squads.PROFILE_CONTENT_SELECTORS,
}

PAGE_OUTLINE = {
    "title": first(Selector("title")),
    "lang": first(Selector("html", attributes={"lang": None}), attribute("lang")),
    "heading": first(Selector("h1", inside=Selector("article"))),
    "advert": first(Selector("div", "ad")),
    "pattern_tag": first(Selector(class_pattern=r"\Aa"), TAG_NAME),
    "footer": first(Selector("footer")),
    "badge": first(fixtures.TEAM_BADGE),
    "nav_links": all_matches(
        Selector("a", attributes={"href": None}, inside=Selector("nav")),
        attribute("href"),
    ),
}


def html_selector_extract(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Extract ``fields`` from arbitrary HTML pages, defaulting to an outline of each page."""
    pages = Inputs(spark, data_dir)["pages"].select("page_id", "html")
    if fields:
        return extract(pages, **fields)
    link_columns = {
        "nav_links": joined("nav_links"),
        "link_count": array_size("nav_links"),
    }
    return extract(pages, **PAGE_OUTLINE).withColumns(link_columns)


def match_page_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract goals, assists and cards from every stored stats tab, quarantining unparseable events."""
    tabs = materialize(read_sections(Inputs(spark, data_dir)["match_pages"], EVENTS))
    Lake.within(spark, out_dir).quarantine(
        "match_page_events", match_tabs.get_rejected_events(tabs)
    )
    return match_tabs.explode_events(tabs)


def match_page_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract starters and used substitutes from every stored line-up tab."""
    return match_tabs.explode_lineups(
        read_sections(Inputs(spark, data_dir)["match_pages"], LINEUPS)
    )


def match_page_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the home and away values of each statistic from every stored stats tab."""
    tabs = read_sections(Inputs(spark, data_dir)["match_pages"], STATISTICS)
    return tabs.select("page_id", "match_id", inline(STATISTICS.name))


def match_page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract details such as referee and attendance from every stored match info tab."""
    tabs = read_sections(Inputs(spark, data_dir)["match_pages"], DETAILS)
    details = explode(DETAILS.name).alias("detail_key", "detail_value")
    return tabs.select("page_id", "match_id", details)


def match_page_best_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID and name of the player of the match from every stored recap tab."""
    tabs = read_sections(Inputs(spark, data_dir)["match_pages"], BEST_PLAYER)
    best_player = col(BEST_PLAYER.name)
    return tabs.select(
        "page_id",
        "match_id",
        best_player["id"].alias("motm"),
        best_player["name"].alias("motm_name"),
    )


def match_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per match, with columns such as ``home.stats.Shots`` and ``details.Referee``."""
    return flatten_to_columns(
        materialize(build_match_reports(Inputs(spark, data_dir)["match_pages"]))
    )


def team_match_stat_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average possession, shots and other match statistics per club and season."""
    inputs = Inputs(spark, data_dir)
    parsed_fixtures = fixtures.extract_fixtures_by_team_id(
        fixtures.read_fixture_lists(inputs["fixture_pages"])
    )
    tabs = read_sections(inputs["match_pages"], STATISTICS, latest_only=True)
    link = match_link(col("url")).alias("link")
    return stat_averages(parsed_fixtures.rows, tabs.select(link, STATISTICS.name))


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cards per referee over matches whose info and stats tabs both loaded."""
    match_pages = Inputs(spark, data_dir)["match_pages"]
    card_types = ("yellow_cards", "red_cards")
    tabs = materialize(
        read_sections(
            match_pages, DETAILS, EVENTS, HAS_SCOREBOARD, latest_only=True
        ).select(
            *SEASON_KEY,
            match_link(col("url")).alias("link"),
            try_element_at(DETAILS.name, lit("Referee")).alias("referee"),
            HAS_SCOREBOARD.name,
            *(
                array_size(filter_valid_events(col(EVENTS.name), card_type)).alias(
                    card_type
                )
                for card_type in card_types
            ),
        )
    )
    return referee_records(
        tabs.where(col("referee") != "").select(*SEASON_KEY, "link", "referee"),
        tabs.where(HAS_SCOREBOARD.name).select("link", *card_types),
    )


def page_reject_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine pages that are blank or lack expected content, flagging those fixed by a later fetch."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.within(spark, out_dir)
    classified_dfs = (
        classify_pages(inputs[name], name, *selectors)
        for name, selectors in EXPECTED_CONTENT.items()
    )
    lake.quarantine("pages", get_rejected_pages(union_by_name(classified_dfs)))
    return lake.quarantined("pages").drop("html")


def crawl_url_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page URLs of all requested clubs and flag those that still need to be fetched."""
    inputs = Inputs(spark, data_dir)
    return club_backlog(
        inputs["crawl_requests"], inputs["club_pages"], inputs["squad_pages"]
    )


def match_tab_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tabs of listed matches that the crawler still needs to fetch or refetch."""
    inputs = Inputs(spark, data_dir)
    parsed_fixtures = fixtures.extract_fixtures_by_team_id(
        fixtures.read_fixture_lists(inputs["fixture_pages"])
    )
    tabs = inputs["match_pages"].where(tab_name(col("url")).isin(*DOCUMENT_TABS))
    return tab_backlog(
        parsed_fixtures.rows, classify_pages(tabs, "match_pages", *match_tabs.CONTENT)
    )
