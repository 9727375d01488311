"""Extract fixtures from weekly fixture lists, where match cards are grouped under day headings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, inline, lit, nullif, when

from matchlake.extraction.markup import Selector
from matchlake.extraction.rejects import (
    ExtractionResult,
    as_rejects,
    page_health,
    get_unhealthy_pages,
)
from matchlake.extraction.selectors import (
    IMAGE_SOURCE,
    attribute,
    all_matches,
    extract,
    first,
    by_test_id,
    record,
)
from matchlake.functions.urls import image_id, link_id, site_url
from matchlake.operators.versions import latest_pages
from matchlake.schemas import WEEK

# Selectors for fixture list pages.
DAY_BLOCK = Selector("div", "match-list__day-matches")
DAY_HEADING = Selector("span", "match-list__day-date")
MATCH_CARD = by_test_id("a", "matchCard")
TEAM_BADGE = by_test_id("span", "matchCardTeamBadge")
SHORT_NAME = Selector("span", "match-card__team-name--short")
SCORE_LABEL = Selector("span", "match-card__score-label")

CONTENT = (MATCH_CARD,)

_CARD_FIELD = record(
    href=attribute("href"),
    score=first(SCORE_LABEL),
    badges=all_matches(TEAM_BADGE, IMAGE_SOURCE),
    short_names=all_matches(SHORT_NAME),
)
_DAYS_FIELD = all_matches(
    DAY_BLOCK,
    record(date=first(DAY_HEADING), cards=all_matches(MATCH_CARD, _CARD_FIELD)),
)


def read_fixture_lists(fixture_pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each fixture list, replacing its HTML with the extracted day blocks."""
    return latest_pages(
        extract(fixture_pages, days=_DAYS_FIELD, health=page_health(*CONTENT))
    )


def extract_fixtures_by_team_id(fixture_lists: DataFrame) -> ExtractionResult:
    """Extract one row per valid match card, with team IDs parsed from the badge URLs."""
    cards = _explode_match_cards(fixture_lists)
    has_both_badges = array_size("badges") >= 2
    home_id, away_id = (
        when(has_both_badges, image_id(get("badges", index))) for index in (0, 1)
    )
    valid_df = cards.where(col("defect").isNull()).select(
        *WEEK,
        "id",
        "date",
        home_id.alias("home"),
        away_id.alias("away"),
        "score",
        "link"
    )
    rejected_df = as_rejects(cards, "fixture_pages", col("defect"), col("href"))
    return ExtractionResult(
        valid_df,
        rejected_df.unionByName(get_unhealthy_pages(fixture_lists, "fixture_pages")),
    )


def extract_fixtures_by_short_name(fixture_lists: DataFrame) -> DataFrame:
    """Extract one row per valid match card that has both clubs' short names. Empty strings become null."""
    cards = _explode_match_cards(fixture_lists).where(
        col("defect").isNull() & (array_size("short_names") >= 2)
    )
    cards = cards.withColumns(
        {"home": get("short_names", 0), "away": get("short_names", 1)}
    )
    string_columns = ("id", "date", "home", "away", "score", "link")
    return cards.select(
        *WEEK, *(nullif(name, lit("")).alias(name) for name in string_columns)
    )


def _explode_match_cards(fixture_lists: DataFrame) -> DataFrame:
    page_columns = ("page_id", *WEEK, "url")
    href = col("href")
    reject_reason = when(col("score").isNull(), "card without score label")
    reject_reason = reject_reason.when(link_id(href).isNull(), "card without match id")
    return (
        fixture_lists.select(*page_columns, inline("days"))
        .select(*page_columns, "date", inline("cards"))
        .withColumns(
            {"id": link_id(href), "link": site_url(href), "defect": reject_reason}
        )
    )
