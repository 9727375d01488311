"""The four tabs of a match: stats, line-ups, recap and match info.

A ``Part`` is one thing that a tab shows: what to take from the page, and the native expression that
turns it into a clean column. ``read_parts`` reads any choice of parts in a single pass.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    col,
    concat,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from matchlake.extraction.markup import Selector
from matchlake.extraction.rejects import as_rejects, page_health
from matchlake.extraction.selectors import (
    IMAGE_SOURCE,
    LEADING_TEXT,
    TEXT,
    Field,
    all_matches,
    extract,
    first,
    has_match,
    by_test_id,
    record,
)
from matchlake.functions.labels import assist_label_parts, event_label_parts
from matchlake.functions.lists import deduplicate_by_key, zip_shortest, zip_to_map
from matchlake.functions.names import full_name
from matchlake.functions.urls import (
    INFO_TAB,
    LINEUPS_TAB,
    RECAP_TAB,
    STATS_TAB,
    image_id,
    link_id,
    match_link,
    tab_name,
)
from matchlake.operators.reshape import explode_arrays
from matchlake.operators.versions import latest_pages
from matchlake.schemas import EVENT_KINDS, SEASON_KEY, SIDES

# The site's markup of the four tabs.
GOAL_LIST = {
    "home": by_test_id("ul", "homeTeamGoals"),
    "away": by_test_id("ul", "awayTeamGoals"),
}
YELLOW_CARD_LIST = {
    "home": by_test_id("ul", "homeTeamYellowCards"),
    "away": by_test_id("ul", "awayTeamYellowCards"),
}
RED_CARD_LIST = {
    "home": by_test_id("ul", "homeTeamRedCards"),
    "away": by_test_id("ul", "awayTeamRedCards"),
}
SCORER = ("span", "scoreboardEventScorer")
ASSIST = ("span", "scoreboardEventAssists")
BOOKING = ("li", "scoreboardCardEvent")
STAT_LABEL = Selector(
    "div", attributes={"class": "match-stats__table-cell match-stats__stat-name"}
)
HOME_VALUE = Selector(
    "div", class_pattern="match-stats__table-cell.*--home.*stat-value"
)
AWAY_VALUE = Selector(
    "div", class_pattern="match-stats__table-cell.*--away.*stat-value"
)

FORMATION = by_test_id("div", "lineupsTeamFormation")
STARTER = Selector("div", "lineups-player__headshot")
BENCH = by_test_id("ul", "squadList")
BENCH_ENTRY = Selector("a", "squad-list__item-link")
SUB_ON_BADGE = by_test_id("div", "lineupsPlayerSubOnBadge")

HEADSHOT = by_test_id("div", "playerHeadshot")
FIRST_NAME = Selector("span", "motm__player-name--first-name")
LAST_NAME = Selector("span", "motm__player-name--last-name")

DETAIL = by_test_id("div", "matchDetailsEntry")
DETAIL_KEY = Selector("span", "match-details__key")
DETAIL_VALUE = Selector("span", "match-details__value")

CONTENT = (*GOAL_LIST.values(), FORMATION, HEADSHOT, DETAIL)


@dataclass(frozen=True)
class TabSection:
    """The column ``name``, taken from pages of one ``tab`` as ``field`` and then cleaned."""

    name: str
    tab: str
    field: Field
    clean: Callable[[Column], Column] = lambda found: found


def _event_lists_field(side: str) -> Field:
    scorer = record(text=TEXT, name=LEADING_TEXT, minute=first(Selector("span")))
    return record(
        goals=all_matches(by_test_id(*SCORER, inside=GOAL_LIST[side]), scorer),
        assists=all_matches(by_test_id(*ASSIST, inside=GOAL_LIST[side])),
        yellow_cards=all_matches(by_test_id(*BOOKING, inside=YELLOW_CARD_LIST[side])),
        red_cards=all_matches(by_test_id(*BOOKING, inside=RED_CARD_LIST[side])),
    )


def _parse_events(lists: Column) -> Column:
    def listed(kind: str, side: str) -> Column:
        def event(entry: Column) -> Column:
            if kind == "goals":
                text = entry["text"]
                name = entry["name"]
                minute = entry["minute"]
            else:
                split = assist_label_parts if kind == "assists" else event_label_parts
                text, name, minute = entry, *split(entry)
            return struct(
                lit(kind).alias("kind"),
                lit(side).alias("side"),
                text.alias("text"),
                name.alias("name"),
                minute.alias("minute"),
            )

        return transform(lists[side][kind], event)

    return concat(*(listed(kind, side) for kind in EVENT_KINDS for side in SIDES))


def _parse_lineups(found: Column) -> Column:
    def side_players(images: Column, block: Column) -> Column:
        side = when(block == 0, "home").otherwise("away").alias("side")
        return transform(
            array_compact(images),
            lambda image: struct(side, image_id(image).alias("id"), image.alias("img")),
        )

    used = transform(
        found.benches, lambda bench: F.filter(bench, lambda sub: sub.used).image
    )
    return struct(
        flatten(transform(found.formations, side_players)).alias("starting"),
        flatten(transform(used, side_players)).alias("subs"),
    )


def _parse_statistics(found: Column) -> Column:
    triples = zip_shortest(
        stat=found.labels, home_value=found.home, away_value=found.away
    )
    return deduplicate_by_key(triples, "stat")


def _parse_details(entries: Column) -> Column:
    complete = F.filter(
        entries, lambda entry: entry.key.isNotNull() & entry.value.isNotNull()
    )
    return zip_to_map(complete.key, complete.value)


def _parse_best_player(found: Column) -> Column:
    name = full_name(found.first_name, found.last_name)
    return struct(image_id(found.image).alias("id"), name.alias("name"))


# A list of (kind, side, text, name, minute), home before away within each kind.
EVENTS = TabSection(
    "events",
    STATS_TAB,
    record(**{side: _event_lists_field(side) for side in SIDES}),
    _parse_events,
)
# A list of (stat, home_value, away_value) with each label once.
STATISTICS = TabSection(
    "statistics",
    STATS_TAB,
    record(
        labels=all_matches(STAT_LABEL),
        home=all_matches(HOME_VALUE),
        away=all_matches(AWAY_VALUE),
    ),
    _parse_statistics,
)
# Whether the scoreboard was rendered, which tells a match without events from a broken page.
HAS_SCOREBOARD = TabSection("has_scoreboard", STATS_TAB, has_match(GOAL_LIST["home"]))
# The lists ``starting`` and ``subs`` of (side, id, img); only substitutes who came on are listed.
LINEUPS = TabSection(
    "lineups",
    LINEUPS_TAB,
    record(
        formations=all_matches(FORMATION, all_matches(STARTER, IMAGE_SOURCE)),
        benches=all_matches(
            BENCH,
            all_matches(
                BENCH_ENTRY, record(image=IMAGE_SOURCE, used=has_match(SUB_ON_BADGE))
            ),
        ),
    ),
    _parse_lineups,
)
# The (id, name) of the player of the match.
BEST_PLAYER = TabSection(
    "best_player",
    RECAP_TAB,
    record(
        image=first(HEADSHOT, IMAGE_SOURCE),
        first_name=first(FIRST_NAME),
        last_name=first(LAST_NAME),
    ),
    _parse_best_player,
)
# A map of details such as the referee and the attendance.
DETAILS = TabSection(
    "details",
    INFO_TAB,
    all_matches(DETAIL, record(key=first(DETAIL_KEY), value=first(DETAIL_VALUE))),
    _parse_details,
)


def read_sections(
    match_pages: DataFrame, *parts: TabSection, latest_only: bool = False
) -> DataFrame:
    """The pages of the parts' tabs, with ``match_id``, ``tab``, ``health`` and a column per part."""
    url = col("url")
    pages = match_pages.where(tab_name(url).isin(sorted({part.tab for part in parts})))
    read = extract(
        pages,
        only_where={part.name: tab_name(url) == part.tab for part in parts},
        health=page_health(*CONTENT),
        **{part.name: part.field for part in parts},
    )
    read = (latest_pages(read) if latest_only else read).withColumn(
        "tab", tab_name(url)
    )
    cleaned = (
        when(col("tab") == part.tab, part.clean(col(part.name))).alias(part.name)
        for part in parts
    )
    match_id = link_id(url).alias("match_id")
    return read.select(
        "page_id", *SEASON_KEY, "url", match_id, "tab", "health", *cleaned
    )


def merge_sections(tabs: DataFrame, *parts: TabSection) -> DataFrame:
    """One row per match ``link`` from its latest tabs. The parts of a missing tab are null."""
    return tabs.groupBy(match_link(col("url")).alias("link")).agg(
        F.min(struct(*SEASON_KEY)).alias("scope"),
        *(any_value(part.name, True).alias(part.name) for part in parts),
    )


def is_valid_event(event: Column) -> Column:
    """Whether both the name and the minute of an event could be made out."""
    return event["name"].isNotNull() & event["minute"].isNotNull()


def filter_valid_events(events: Column, kind: str) -> Column:
    """The readable events of one kind from an ``EVENTS`` column."""
    return F.filter(events, lambda event: (event.kind == kind) & is_valid_event(event))


def explode_events(tabs: DataFrame) -> DataFrame:
    """One row per readable event, numbered within its page and kind."""
    lists = {kind: filter_valid_events(col(EVENTS.name), kind) for kind in EVENT_KINDS}
    entries = explode_arrays(tabs, ["page_id", "match_id"], "kind", lists)
    return entries.select(
        "page_id", "match_id", "kind", "seq", "entry.side", "entry.name", "entry.minute"
    )


def get_rejected_events(tabs: DataFrame) -> DataFrame:
    """The unreadable events as rejects, each with its kind and its text."""
    skipped = F.filter(EVENTS.name, lambda event: ~is_valid_event(event))
    events = tabs.select("page_id", *SEASON_KEY, "url", inline(skipped))
    reason = concat(lit("unreadable entry in "), "kind")
    return as_rejects(events, "match_pages", reason, col("text"))


def explode_lineups(tabs: DataFrame) -> DataFrame:
    """One row per starter and used substitute, numbered within their page and role."""
    lineups = col(LINEUPS.name)
    lists = {"starting": lineups.starting, "sub": lineups.subs}
    player = ("entry.side", col("entry.id").alias("player_id"), "entry.img")
    entries = explode_arrays(tabs, ["page_id", "match_id"], "role", lists)
    return entries.select("page_id", "match_id", "role", "seq", *player)
