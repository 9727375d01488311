"""CSV and JSON import and export jobs for exchanging data with analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, pmod, size

from matchlake.extraction.clubs import clubs, read_club_profiles
from matchlake.extraction.documents import build_documents_by_side
from matchlake.extraction.fixtures import (
    extract_fixtures_by_short_name,
    read_fixture_lists,
)
from matchlake.extraction.squads import (
    read_player_profiles,
    read_squad_listings,
    extract_squad_entries,
    join_profiles,
)
from matchlake.functions.lists import joined
from matchlake.functions.text import parse_digits
from matchlake.operators.club_names import resolve_short_names
from matchlake.operators.facts import with_stadium_by_name
from matchlake.operators.reshape import flatten_to_paths
from matchlake.runtime import materialize, output_folder
from matchlake.schemas import (
    EVENT_KINDS,
    MATCHES_BY_SIDE,
    SEASON_KEY,
    SEASON_KEY_DDL,
    SIDES,
)
from matchlake.sources.files import read_csv, read_json, write_csv, write_json
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.saved_files import read_saved_csv, read_saved_json

FIXTURE_FIELDS = ("id", "date", "home", "away", "score", "link")
SQUAD_FIELDS = (
    "team_id",
    "player_id",
    "name",
    "club",
    "position",
    "nation",
    "img_url",
    "dob",
    "preferred_foot",
    "number",
)


def fixture_list_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fixture list, with short club names and full links, as CSV."""
    fixtures = extract_fixtures_by_short_name(
        read_fixture_lists(Inputs(spark, data_dir)["fixture_pages"])
    )
    path = _export_path(spark, out_dir, "fixtures")
    write_csv(fixtures, path)
    return read_csv(spark, path, fixtures.schema)


def club_stadium_name_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export club profiles as CSV, then look up the exported clubs' stadiums by name."""
    inputs = Inputs(spark, data_dir)
    profiles = clubs(read_club_profiles(inputs["club_pages"])).rows
    path = _export_path(spark, out_dir, "clubs")
    write_csv(profiles, path)
    return with_stadium_by_name(
        read_csv(spark, path, profiles.schema), inputs["stadiums"]
    )


def player_profiles_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Join profiles to the squads and export the players with a shirt number as CSV.

    Rows are appended in batches, with each club in a single batch. Returns all squad rows, exported or not.
    """
    inputs = Inputs(spark, data_dir)
    squad_entries = extract_squad_entries(
        read_squad_listings(inputs["squad_pages"])
    ).rows
    players = join_profiles(squad_entries, read_player_profiles(inputs["player_pages"]))
    players = materialize(players.withColumn("exported", col("number").isNotNull()))
    path = _export_path(spark, out_dir, "players")
    club_batch = pmod(F.hash("team_id"), lit(batches))
    for batch in range(batches):
        batch_players = players.where(col("exported") & (club_batch == batch))
        write_csv(batch_players.drop("exported"), path, append=batch > 0)
    return players


def match_sides_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a nested JSON document per match, then read the export back and summarise each side."""
    inputs = Inputs(spark, data_dir)
    path = _export_path(spark, out_dir, "matches")
    write_json(
        build_documents_by_side(inputs["fixture_pages"], inputs["match_pages"]), path
    )
    documents = read_json(spark, path, f"{SEASON_KEY_DDL}, {MATCHES_BY_SIDE}")
    teams_by_side = create_map(*(part for side in SIDES for part in (lit(side), side)))
    team = col("team")
    return documents.select("*", explode(teams_by_side).alias("side", "team")).select(
        *SEASON_KEY,
        "match_id",
        "side",
        team["name"].alias("name"),
        *(joined(team[kind]).alias(kind) for kind in EVENT_KINDS),
        *(joined(team[role]["id"]).alias(role) for role in ("starting", "subs")),
        size(team["stats"]).alias("stat_count"),
        size("details").alias("detail_count"),
        "motm",
    )


def fixture_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load saved fixture files into a typed lake table, quarantining malformed lines."""
    lake = Lake.within(spark, out_dir)
    files = Inputs(spark, data_dir)["export_files"]
    records, malformed = read_saved_csv(files, "matches.csv", FIXTURE_FIELDS)
    lake.quarantine("saved_fixtures", malformed)
    lake.store(
        "bronze", "saved_fixtures", records.withColumn("id", parse_digits(col("id")))
    )
    return lake.read("bronze", "saved_fixtures")


def squad_csv_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union saved player files with different schemas by column name, quarantining malformed lines."""
    files = Inputs(spark, data_dir)["export_files"]
    records, malformed = read_saved_csv(files, "players.csv", SQUAD_FIELDS)
    Lake.within(spark, out_dir).quarantine("saved_squads", malformed)
    return records


def match_json_import_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten saved JSON match documents to dotted paths, quarantining corrupt files."""
    files = Inputs(spark, data_dir)["export_files"]
    documents, corrupt_files = read_saved_json(files, "matches.json", MATCHES_BY_SIDE)
    Lake.within(spark, out_dir).quarantine("saved_matches", corrupt_files)
    return flatten_to_paths(documents.drop(*SEASON_KEY), ["file_id", "doc_no"])


def short_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the short club names in saved fixture files to the ids in saved team files."""
    files = Inputs(spark, data_dir)["export_files"]
    fixtures, _ = read_saved_csv(files, "matches.csv", SIDES)
    teams, _ = read_saved_csv(files, "teams.csv", ("team_id", "name"))
    return resolve_short_names(fixtures, teams)


def _export_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{output_folder(spark, out_dir)}/exports/{name}"
