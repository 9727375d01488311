"""Shared key columns and schemas for all input and lake tables."""

# Identifies one league season, with its own clubs and squads. All lookups are scoped to this key.
SEASON_KEY = ("competition_id", "season")
WEEK = (*SEASON_KEY, "week")

SIDES = ("home", "away")
EVENT_KINDS = ("goals", "assists", "yellow_cards", "red_cards")

# IDs are derived from image names, so players without a photo and teams without a badge share these.
PLACEHOLDER_PLAYER = "placeholder"
PLACEHOLDER_TEAM = "default"


def string_columns_ddl(*names: str) -> str:
    """Return DDL that declares each name as a STRING column."""
    return ", ".join(f"`{name}` STRING" for name in names)


SEASON_KEY_DDL = "competition_id BIGINT, season INT"
WEEK_KEY_DDL = f"{SEASON_KEY_DDL}, week INT"
EVENT_ARRAY_TYPE = "ARRAY<STRUCT<minute: STRING, name: STRING>>"

MATCHES = f"""{WEEK_KEY_DDL}, id STRING, date STRING, home STRING, away STRING, score STRING,
    goals {EVENT_ARRAY_TYPE}, assists {EVENT_ARRAY_TYPE}, yellow_cards {EVENT_ARRAY_TYPE}, red_cards {EVENT_ARRAY_TYPE},
    startings ARRAY<STRING>, subs ARRAY<STRING>, motm STRING"""
CRAWLED_MATCHES = f"{MATCHES}, crawled_at TIMESTAMP_NTZ"

_PLAYER_DETAILS_DDL = string_columns_ddl("club", "position", "nation", "img_url")
PLAYERS = f"{SEASON_KEY_DDL}, team_id STRING, player_id STRING, name STRING, {_PLAYER_DETAILS_DDL}"
TEAMS = f"{SEASON_KEY_DDL}, team_id STRING, name STRING, link STRING, est STRING"
STADIUMS = """team_id BIGINT, stadium STRING, capacity DECIMAL(6,3), image_link STRING,
    location STRING"""

PAGES = f"page_id BIGINT, {SEASON_KEY_DDL}, url STRING, fetched_at TIMESTAMP_NTZ, html STRING"
FIXTURE_PAGES = f"{PAGES}, week INT"
SAVED_FILES = f"file_id BIGINT, {SEASON_KEY_DDL}, file_name STRING, body STRING"

INPUT_TABLES = {
    "match_docs": CRAWLED_MATCHES,
    "match_recrawls": CRAWLED_MATCHES,
    "players": PLAYERS,
    "teams": TEAMS,
    "stadiums": STADIUMS,
    "fixture_pages": FIXTURE_PAGES,
    "match_pages": PAGES,
    "squad_pages": PAGES,
    "club_pages": PAGES,
    "player_pages": PAGES,
    "crawl_requests": f"request_id BIGINT, {SEASON_KEY_DDL}, team_ids STRING",
    "export_files": SAVED_FILES,
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

_SIDE_TYPE = """STRUCT<name: STRING, goals: ARRAY<STRING>, assists: ARRAY<STRING>,
    yellow_cards: ARRAY<STRING>, red_cards: ARRAY<STRING>,
    starting: ARRAY<STRUCT<id: STRING, img: STRING>>, subs: ARRAY<STRUCT<id: STRING, img: STRING>>,
    stats: MAP<STRING, STRING>>"""
MATCHES_BY_SIDE = f"""match_id STRING, home {_SIDE_TYPE}, away {_SIDE_TYPE}, details MAP<STRING, STRING>,
    motm STRING"""

APPEARANCE = f"""{WEEK_KEY_DDL}, player_id STRING, match_id STRING, flag INT, team_id STRING,
    name STRING, {_PLAYER_DETAILS_DDL}"""
PLAYER_INFO = f"{PLAYERS}, first_name STRING, last_name STRING"
MATCH_SCORE = f"""{WEEK_KEY_DDL}, match_id STRING, home_name STRING, away_name STRING,
    home_score INT, away_score INT, name STRING, club STRING, nation STRING, position STRING"""
TEAM_INFO = f"{SEASON_KEY_DDL}, {STADIUMS}, name STRING, link STRING, est STRING"


def _event_facts_schema(minute_col: str) -> str:
    return f"{WEEK_KEY_DDL}, match_id STRING, {minute_col} STRING, last_name STRING, cate INT"


def _attributed_events_schema(minute_col: str) -> str:
    return f"""{WEEK_KEY_DDL}, player_id STRING, first_name STRING, player_last_name STRING,
        {_PLAYER_DETAILS_DDL}, match_id STRING, {minute_col} STRING, category INT"""


LAKE_TABLES = {
    "bronze": {
        "matches": MATCHES,
        "crawled_matches": CRAWLED_MATCHES,
        "players": PLAYERS,
        "teams": TEAMS,
        "stadiums": STADIUMS,
        "saved_fixtures": f"""file_id BIGINT, {SEASON_KEY_DDL}, id BIGINT, date STRING,
            home STRING, away STRING, score STRING, link STRING""",
    },
    "silver": {
        "goals_assists": _event_facts_schema("goal_minute"),
        "cards": _event_facts_schema("card_minute"),
        "appearance": APPEARANCE,
        "match_score": MATCH_SCORE,
        "player_info": PLAYER_INFO,
        "team_info": TEAM_INFO,
    },
    "gold": {
        "goals_assists": _attributed_events_schema("goal_minute"),
        "cards": _attributed_events_schema("minute"),
        "appearance": APPEARANCE,
        "match_score": MATCH_SCORE,
        "player_info": PLAYER_INFO,
        "team_info": TEAM_INFO,
    },
    "quarantine": {
        "matches": f"source STRING, page_id BIGINT, {WEEK_KEY_DDL}, url STRING, reason STRING, item STRING",
    },
}
