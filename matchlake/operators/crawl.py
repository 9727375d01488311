"""Crawl monitoring: fetch backlogs, readiness and health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    window,
    zeroifnull,
)

from matchlake.functions.text import listed_items
from matchlake.functions.urls import (
    DOCUMENT_TABS,
    club_url,
    match_link,
    squad_url,
    tab_name,
    tab_url,
)
from matchlake.operators.reshape import union_by_name
from matchlake.schemas import SEASON_KEY, WEEK


def club_backlog(
    requests: DataFrame, club_pages: DataFrame, squad_pages: DataFrame
) -> DataFrame:
    """Return the profile and squad URLs of every requested club, flagging those not yet fetched."""
    requested_team_id = explode(listed_items(col("team_ids"))).alias("team_id")
    team_key = [*SEASON_KEY, "team_id"]
    urls = {"club": club_url(col("team_id")), "squad": squad_url(*map(col, team_key))}
    requested_clubs = (
        requests.select(*SEASON_KEY, requested_team_id).distinct().withColumns(urls)
    )
    pages = union_by_name(
        table.select(lit(kind).alias("kind"), "url", "fetched_at")
        for kind, table in {"club": club_pages, "squad": squad_pages}.items()
    )
    fetch_stats = pages.groupBy("kind", "url").agg(
        count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        requested_clubs.unpivot(team_key, list(urls), "kind", "url")
        .join(fetch_stats, ["kind", "url"], "left")
        .select(
            *team_key,
            "kind",
            "url",
            zeroifnull("fetches").alias("fetches"),
            "last_fetched_at",
            col("fetches").isNull().alias("pending"),
        )
    )


def tab_backlog(fixtures: DataFrame, classified_tabs: DataFrame) -> DataFrame:
    """Return each fixture's tabs that were never fetched or whose latest fetch was rejected."""
    fetch = struct("fetched_at", "page_id", col("reason").isNotNull().alias("rejected"))
    fetch_stats = classified_tabs.select("url", fetch.alias("fetch")).groupBy("url")
    fetch_stats = fetch_stats.agg(
        count("*").alias("fetches"), F.max("fetch").alias("latest")
    )
    return (
        fixtures.select(*WEEK, col("id").alias("match_id"), "link")
        .distinct()
        .withColumn("tab", explode(lit(list(DOCUMENT_TABS))))
        .withColumn("url", tab_url(col("link"), col("tab")))
        .join(fetch_stats, "url", "left")
        .where(coalesce("latest.rejected", lit(True)))
        .select(*WEEK, "match_id", "tab", "url", zeroifnull("fetches").alias("fetches"))
    )


def hourly_health(match_pages: DataFrame) -> DataFrame:
    """Aggregate fetches, empty responses and bytes per hour and tab. Supports batch and streaming."""
    size_bytes = zeroifnull(octet_length("html")).cast("bigint")
    tab = coalesce(tab_name(col("url")), lit("none")).alias("tab")
    hourly_stats = match_pages.groupBy(window("fetched_at", "1 hour"), tab).agg(
        count("*").alias("fetches"),
        count_if(_is_empty_answer()).alias("empty_pages"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("max_bytes"),
    )
    return hourly_stats.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def tab_readiness(match_pages: DataFrame) -> DataFrame:
    """Return each match's latest non-empty tabs and the time it became ready for extraction.

    State per match is bounded to three page ids and their timestamps, regardless of fetch count.
    ``fetches`` increases with every update, so it orders a match's rows. Supports batch and streaming.
    """
    url = col("url")

    def when_tab(tab: str, value: Column) -> Column:
        return when(tab_name(url) == tab, value)

    fetch = struct("fetched_at", "page_id")
    first_seen = [F.min(when_tab(tab, col("fetched_at"))) for tab in DOCUMENT_TABS]
    is_complete = array_size(array_compact(array(*first_seen))) == len(DOCUMENT_TABS)
    return (
        match_pages.where(tab_name(url).isin(*DOCUMENT_TABS) & (col("html") != ""))
        .groupBy(match_link(url).alias("link"))
        .agg(
            *(
                F.max(when_tab(tab, fetch)).page_id.alias(f"{tab}_page_id")
                for tab in DOCUMENT_TABS
            ),
            is_complete.alias("complete"),
            when(is_complete, greatest(*first_seen)).alias("ready_at"),
            count("*").alias("fetches"),
        )
    )


def _is_empty_answer() -> Column:
    return ~coalesce("html", lit("")).rlike(r"[^ \t\n\r]")
