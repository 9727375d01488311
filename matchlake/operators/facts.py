"""Bronze-to-silver transformations: flatten match documents into facts and clean the dimensions.

Nothing is deduplicated here. Duplicate documents, entries and dimension rows are all preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchlake.functions.dates import match_date, season_start_date, week_and_day
from matchlake.functions.labels import is_final_score, score_parts
from matchlake.functions.names import first_name, last_name
from matchlake.operators.joins import Lookup
from matchlake.operators.reshape import unpivot_sides, explode_arrays
from matchlake.operators.seasons import SeasonPartitioner
from matchlake.operators.versions import latest_matches
from matchlake.runtime import spread
from matchlake.schemas import EVENT_KINDS, SEASON_KEY, WEEK


def events(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per goal, assist and card, with its ``kind``, ``seq``, ``name`` and ``minute``."""
    array_cols = {kind: kind for kind in EVENT_KINDS}
    entries = explode_arrays(
        documents, [*_match_key(), *extra_cols], "kind", array_cols
    )
    return entries.select("*", "entry.name", "entry.minute").drop("entry")


def goals_and_assists(documents: DataFrame) -> DataFrame:
    """Return one row per goal (``cate`` 1) and assist (``cate`` 0)."""
    return _event_facts(documents, {1: "goals", 0: "assists"}, "goal_minute")


def cards(documents: DataFrame) -> DataFrame:
    """Return one row per yellow card (``cate`` 1) and red card (``cate`` 0)."""
    return _event_facts(documents, {1: "yellow_cards", 0: "red_cards"}, "card_minute")


def appearances(documents: DataFrame, players: DataFrame) -> DataFrame:
    """Join each starter (``flag`` 1) and used substitute (``flag`` 0) to the season's matching squad rows."""
    entries = explode_arrays(
        spread(documents), _match_key(), "flag", {1: "startings", 0: "subs"}
    )
    entries = entries.select(*WEEK, col("entry").alias("player_id"), "match_id", "flag")
    player_cols = ("team_id", "name", "club", "position", "nation", "img_url")
    squads = players.select(*SEASON_KEY, "player_id", *player_cols)
    return (
        SeasonPartitioner(entries)
        .attach(squads, "player_id")
        .select(*entries.columns, *player_cols)
    )


def match_scores(
    documents: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return each match with parsed scores, both team names and the player of the match."""
    home_score, away_score = score_parts(col("score"))
    scores = {"home_score": home_score, "away_score": away_score}
    matches = documents.withColumns(scores).select(
        *_match_key(), "home", "away", "motm", *scores
    )

    team_lookup = Lookup(
        teams.select(*SEASON_KEY, "team_id", "name"), [*SEASON_KEY, "team_id"]
    )
    for side in ("home", "away"):
        joined = team_lookup.attach(matches.withColumnRenamed(side, "team_id"))
        matches = joined.withColumnRenamed("name", f"{side}_name").drop("team_id")

    player_cols = ("name", "club", "nation", "position")
    squads = players.select(*SEASON_KEY, col("player_id").alias("motm"), *player_cols)
    matches = Lookup(squads, [*SEASON_KEY, "motm"]).attach(matches)
    return matches.select(
        *WEEK, "match_id", "home_name", "away_name", *scores, *player_cols
    )


def player_info(players: DataFrame) -> DataFrame:
    """Return squad rows with the name split into ``first_name`` and ``last_name``."""
    name = col("name")
    return players.withColumns(
        {"first_name": first_name(name), "last_name": last_name(name)}
    )


def team_info(teams: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Inner join clubs to stadiums. Team ids are strings in crawled pages but numeric in the stadium database."""
    typed_teams = teams.withColumn("team_id", col("team_id").try_cast("bigint"))
    team_cols = ("name", "link", "est")
    return typed_teams.join(stadiums, "team_id").select(
        *SEASON_KEY, *stadiums.columns, *team_cols
    )


def with_stadium_by_name(clubs: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Left join clubs to stadiums on stadium name, including stadium rows that belong to other clubs."""
    stadium_cols = (col("team_id").alias("stadium_team_id"), "capacity", "location")
    stadium_lookup = stadiums.select("stadium", *stadium_cols)
    joined = Lookup(stadium_lookup, ["stadium"]).attach(clubs)
    return joined.select(*clubs.columns, *stadium_lookup.drop("stadium").columns)


def calendar_weeks(documents: DataFrame) -> DataFrame:
    """Return each document's match date, with its calendar week and day offset within the season."""
    season = col("season")
    match_dates = documents.select(
        *WEEK, "id", match_date(col("date"), season).alias("match_date")
    )
    week, day = week_and_day(col("match_date"), season_start_date(season))
    return match_dates.withColumns({"calendar_week": week, "day_offset": day})


def filter_completed_matches(matches: DataFrame) -> DataFrame:
    """Keep completed matches between two different teams, adding ``home_score`` and ``away_score``."""
    score = col("score")
    home_score, away_score = score_parts(score)
    completed = matches.where((col("home") != col("away")) & is_final_score(score))
    return completed.withColumns({"home_score": home_score, "away_score": away_score})


def results(documents: DataFrame) -> DataFrame:
    """Return the matches that are completed as of their latest crawl."""
    return filter_completed_matches(latest_matches(documents))


def team_results(
    matches: DataFrame, **column_pairs: tuple[Column | str, Column | str]
) -> DataFrame:
    """Unpivot each completed match into one row per team, including any extra (home, away) ``column_pairs``."""
    return unpivot_sides(
        matches,
        [*WEEK, "id"],
        team_id=("home", "away"),
        scored=("home_score", "away_score"),
        conceded=("away_score", "home_score"),
        **column_pairs,
    )


def _match_key() -> list[Column | str]:
    return [*WEEK, col("id").alias("match_id")]


def _event_facts(
    documents: DataFrame, array_cols: dict[int, str], minute_col: str
) -> DataFrame:
    entries = explode_arrays(documents, _match_key(), "cate", array_cols)
    fields = (
        col("entry.minute").alias(minute_col),
        col("entry.name").alias("last_name"),
    )
    return entries.select(*WEEK, "match_id", *fields, "cate")
