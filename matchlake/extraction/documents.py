"""Join fixtures with their match tabs to build one document per match."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    map_from_arrays,
    struct,
    transform,
)

from matchlake.extraction.fixtures import (
    extract_fixtures_by_short_name,
    extract_fixtures_by_team_id,
    read_fixture_lists,
)
from matchlake.extraction.match_tabs import (
    BEST_PLAYER,
    DETAILS,
    EVENTS,
    LINEUPS,
    STATISTICS,
    merge_sections,
    read_sections,
    filter_valid_events,
    get_rejected_events,
)
from matchlake.extraction.rejects import get_unhealthy_pages
from matchlake.functions.lists import empty_if_null
from matchlake.functions.urls import link_id, match_link
from matchlake.operators.joins import (
    anti_join_groups,
    bloom_prefilter,
    skew_safe_join,
    semi_join_groups,
)
from matchlake.operators.reshape import union_by_name
from matchlake.runtime import materialize, run_concurrently
from matchlake.schemas import EVENT_KINDS, SEASON_KEY, SIDES, WEEK


class MatchDocuments(NamedTuple):
    """Match documents, their rejects by week, and rejects from parsed tabs with no matching fixture."""

    rows: DataFrame
    rejects: DataFrame
    unlisted_rejects: DataFrame


def build_match_documents(
    fixture_pages: DataFrame, match_pages: DataFrame, weeks: DataFrame | None = None
) -> MatchDocuments:
    """Build one bronze match document per fixture card. A missing tab yields empty arrays.

    If ``weeks`` is given, only the fixture lists and match tabs for those weeks are parsed. Parsed pages
    are materialized because both the documents and the rejects reuse them.
    """
    sections = (EVENTS, LINEUPS, BEST_PLAYER)
    url = col("url")

    def read_tabs(pages: DataFrame) -> DataFrame:
        return materialize(read_sections(pages, *sections, latest_only=True))

    if weeks is None:
        fixture_lists, tabs = run_concurrently(
            fixture_pages.sparkSession,
            [
                lambda: materialize(read_fixture_lists(fixture_pages)),
                lambda: read_tabs(match_pages),
            ],
        )
    else:
        urls = semi_join_groups(fixture_pages.select(*WEEK, "url"), weeks).select("url")
        fixture_lists = materialize(
            semi_join_groups(
                read_fixture_lists(bloom_prefilter(fixture_pages, url, urls)), weeks
            )
        )
        links = extract_fixtures_by_team_id(fixture_lists).rows.select("link")
        tabs = read_tabs(bloom_prefilter(match_pages, match_link(url), links))
    fixtures = extract_fixtures_by_team_id(fixture_lists)

    def get_events(kind: str) -> Column:
        valid_events = empty_if_null(filter_valid_events(col("events"), kind))
        return transform(
            valid_events, lambda event: event.dropFields("kind", "side", "text")
        )

    documents = skew_safe_join(
        fixtures.rows, merge_sections(tabs, *sections), ["link"], "left"
    ).select(
        *fixtures.rows.drop("link").columns,
        *(get_events(kind).alias(kind) for kind in EVENT_KINDS),
        empty_if_null("lineups.starting.id").alias("startings"),
        empty_if_null("lineups.subs.id").alias("subs"),
        col("best_player.id").alias("motm"),
    )
    fixture_weeks = fixtures.rows.select("link", *WEEK).distinct()
    tab_rejects = union_by_name(
        [get_unhealthy_pages(tabs, "match_pages"), get_rejected_events(tabs)]
    )
    tab_rejects = tab_rejects.withColumn("link", match_link(url))
    weekly_rejects = [
        fixtures.rejects.join(fixture_lists.select("page_id", "week"), "page_id"),
        tab_rejects.drop(*SEASON_KEY).join(fixture_weeks, "link").drop("link"),
    ]
    unlisted_rejects = anti_join_groups(tab_rejects, fixture_weeks.select("link")).drop(
        "link"
    )
    return MatchDocuments(documents, union_by_name(weekly_rejects), unlisted_rejects)


def build_documents_by_side(
    fixture_pages: DataFrame, match_pages: DataFrame
) -> DataFrame:
    """Build one document per fixture card from all four tabs, with separate home and away structs."""
    fixtures = extract_fixtures_by_short_name(read_fixture_lists(fixture_pages))
    side_structs = (
        struct(col(side).alias("name"), *_side_columns(side)).alias(side)
        for side in SIDES
    )
    return skew_safe_join(
        fixtures, _read_all_tabs(match_pages), ["link"], "left"
    ).select(
        *SEASON_KEY,
        col("id").alias("match_id"),
        *side_structs,
        coalesce("details", create_map()).alias("details"),
        col("best_player.id").alias("motm"),
    )


def build_match_reports(match_pages: DataFrame) -> DataFrame:
    """Build a document with home and away structs for each match with a stored tab, even without a fixture."""
    return _read_all_tabs(match_pages).select(
        "scope.*",
        link_id(col("link")).alias("match_id"),
        "link",
        col("best_player.id").alias("motm"),
        col("best_player.name").alias("motm_name"),
        *(struct(*_side_columns(side)).alias(side) for side in SIDES),
        "details",
    )


def _read_all_tabs(match_pages: DataFrame) -> DataFrame:
    sections = (EVENTS, STATISTICS, LINEUPS, BEST_PLAYER, DETAILS)
    return merge_sections(
        read_sections(match_pages, *sections, latest_only=True), *sections
    )


def _side_columns(side: str) -> list[Column]:
    """Return the event text, player and statistics columns for one side of the merged tabs."""

    def get_event_texts(kind: str) -> Column:
        side_events = F.filter(
            "events", lambda event: (event.side == side) & (event.kind == kind)
        )
        return empty_if_null(side_events.text).alias(kind)

    def get_players(role: str) -> Column:
        side_players = F.filter(
            empty_if_null(f"lineups.{role}"), lambda player: player.side == side
        )
        return transform(side_players, lambda player: player.dropFields("side")).alias(
            role
        )

    statistics = empty_if_null("statistics")
    stats_map = map_from_arrays(statistics["stat"], statistics[f"{side}_value"]).alias(
        "stats"
    )
    return [
        *map(get_event_texts, EVENT_KINDS),
        get_players("starting"),
        get_players("subs"),
        stats_map,
    ]
