"""Extract clubs from club profile pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from matchlake.extraction.markup import Selector
from matchlake.extraction.rejects import ExtractionResult, as_rejects
from matchlake.extraction.selectors import attribute, all_matches, extract, first
from matchlake.functions.urls import link_id
from matchlake.operators.versions import latest_pages
from matchlake.schemas import SEASON_KEY

# Selectors for club profile pages.
CLUB_NAME = Selector("h1", "club-profile-header__title")
SITE_LINK = Selector("a", inside=Selector("div", "analytics-link"))
BIO_VALUE = Selector("p", "club-profile-bio__metadata-value")

CONTENT_SELECTORS = (CLUB_NAME,)


def read_club_profiles(club_pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each club profile, replacing its HTML with the extracted fields."""
    link = first(SITE_LINK, attribute("href"))
    return latest_pages(
        extract(
            club_pages, name=first(CLUB_NAME), link=link, bio=all_matches(BIO_VALUE)
        )
    )


def clubs(profiles: DataFrame) -> ExtractionResult:
    """Build club rows with founding year and stadium, rejecting profiles that lack a name or site link."""
    team_id = link_id(col("url"))
    reject_reason = when(col("name").isNull(), "page without club name")
    reject_reason = reject_reason.when(col("link").isNull(), "page without site link")
    valid_df = profiles.where(reject_reason.isNull()).select(
        *SEASON_KEY,
        team_id.alias("team_id"),
        "name",
        "link",
        get("bio", 0).alias("est"),
        get("bio", 1).alias("stadium"),
    )
    return ExtractionResult(
        valid_df, as_rejects(profiles, "club_pages", reject_reason, team_id)
    )
