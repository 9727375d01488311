"""Extract players from squad listings and the player profiles they link to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    inline,
    struct,
    to_json,
    when,
)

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
    record,
)
from matchlake.functions.urls import image_id, query_parameter, resized_image, site_url
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.versions import latest_pages
from matchlake.schemas import SEASON_KEY

# Selectors for squad listing and player profile pages.
LISTING_ROW = Selector("tr", "player-listings-row")
PROFILE_LINK = Selector("a", "player-listings-row__player")
LISTING_CELLS = {
    "name": Selector("p", "player-listings-row__player-name"),
    "club": Selector("td", "player-listings-row__data--club"),
    "position": Selector("td", "player-listings-row__data--position"),
    "nation": Selector("td", "player-listings-row__data--nationality"),
}
SHIRT_NUMBER = Selector("p", "player-profile-header__shirt-number")
BIO_VALUE = Selector("p", "player-profile-bio__item-value")

LISTING_CONTENT_SELECTORS = (LISTING_ROW,)
PROFILE_CONTENT_SELECTORS = (SHIRT_NUMBER, BIO_VALUE)

_ENTRY_FIELD = record(
    image=IMAGE_SOURCE,
    href=first(PROFILE_LINK, attribute("href")),
    **{column: first(selector) for column, selector in LISTING_CELLS.items()},
)


def read_squad_listings(squad_pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each listing page, replacing its HTML with the extracted entries."""
    entries = all_matches(LISTING_ROW, _ENTRY_FIELD)
    return latest_pages(
        extract(
            squad_pages, entries=entries, health=page_health(*LISTING_CONTENT_SELECTORS)
        )
    )


def extract_squad_entries(listings: DataFrame) -> ExtractionResult:
    """Extract one row per valid listing entry, with the player table's columns plus ``profile_url``."""
    entries = listings.select("page_id", *SEASON_KEY, "url", inline("entries"))
    image = col("image")
    reject_reason = coalesce(
        *(
            when(col(column).isNull(), f"row without {column}")
            for column in LISTING_CELLS
        ),
        when(image.isNull(), "row without image"),
        when(~image.contains("/"), "image address without size"),
    )
    valid_df = entries.where(reject_reason.isNull()).select(
        *SEASON_KEY,
        query_parameter(col("url"), "team").alias("team_id"),
        image_id(image).alias("player_id"),
        *LISTING_CELLS,
        resized_image(image).alias("img_url"),
        site_url(col("href")).alias("profile_url"),
    )
    rejected_df = as_rejects(
        entries, "squad_pages", reject_reason, to_json(struct(*LISTING_CELLS, "image"))
    )
    return ExtractionResult(
        valid_df, rejected_df.unionByName(get_unhealthy_pages(listings, "squad_pages"))
    )


def read_player_profiles(player_pages: DataFrame) -> DataFrame:
    """Extract birth date, preferred foot and shirt number from the latest fetch of each profile.

    Bio values are unlabeled, so a single value is ambiguous and is ignored.
    """
    parsed_df = latest_pages(
        extract(player_pages, number=first(SHIRT_NUMBER), bio=all_matches(BIO_VALUE))
    )
    bio = when(array_size("bio") >= 2, col("bio"))
    return parsed_df.select(
        col("url").alias("profile_url"),
        get(bio, 1).alias("dob"),
        get(bio, 0).alias("preferred_foot"),
        "number",
    )


def join_profiles(
    entries: DataFrame, profiles: DataFrame, how: str = "left"
) -> DataFrame:
    """Join squad entries to player profiles. ``how="inner"`` drops entries without a profile."""
    return skew_safe_join(entries, profiles, ["profile_url"], how).drop("profile_url")
