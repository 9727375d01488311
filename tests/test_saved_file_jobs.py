"""Test the saved-file import jobs against the standard library's CSV and JSON readers."""

import csv
import json
from collections import defaultdict

import pyarrow.parquet as pq

from matchlake.plans import exchange
from matchlake.schemas import EVENT_KINDS, MATCHES_BY_SIDE, SIDES
from matchlake.sources.lake import Lake
from matchlake.sources.saved_files import read_saved_json
from tests.helpers import assert_same_rows, table


def read_export_files(data_dir, file_name):
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        if file["file_name"] == file_name:
            body = (file["body"] or "").removeprefix("\N{BYTE ORDER MARK}")
            yield (file["file_id"], file["competition_id"], file["season"]), body


def parse_csv_records(data_dir, file_name):
    records, malformed = [], []
    for file_key, body in read_export_files(data_dir, file_name):
        lines = [line for line in body.replace("\r\n", "\n").split("\n") if line]
        for line in lines:
            header, fields = (next(csv.reader([text])) for text in (lines[0], line))
            if len(fields) != len(header):
                malformed.append((file_key[0], line))
            elif line != lines[0]:
                records.append(
                    (
                        file_key,
                        {
                            column: value
                            for column, value in zip(header, fields)
                            if value
                        },
                    )
                )
    return records, malformed


def quarantined(spark, output_dir, name):
    return Lake.within(spark, str(output_dir)).quarantined(name)


def test_fixture_import(spark, data_dir, tmp_path):
    def parse_long(text):
        return (
            int(text)
            if text.isascii() and text.isdigit() and int(text) < 2**63
            else None
        )

    records, malformed = parse_csv_records(data_dir, "matches.csv")
    expected = [
        (
            *file_key,
            parse_long(record.get("id", "")),
            *map(record.get, exchange.FIXTURE_FIELDS[1:]),
        )
        for file_key, record in records
    ]
    assert_same_rows(
        exchange.fixture_csv_import(spark, data_dir, str(tmp_path)), expected
    )
    rejected_df = quarantined(spark, tmp_path, "saved_fixtures")
    assert_same_rows(rejected_df.select("file_id", "line"), malformed)


def test_squad_union(spark, data_dir, tmp_path):
    records, malformed = parse_csv_records(data_dir, "players.csv")
    expected = [
        (*file_key, *map(record.get, exchange.SQUAD_FIELDS))
        for file_key, record in records
    ]
    assert_same_rows(exchange.squad_csv_union(spark, data_dir, str(tmp_path)), expected)
    rejected_df = quarantined(spark, tmp_path, "saved_squads")
    assert_same_rows(rejected_df.select("file_id", "line"), malformed)


def leaves(document):
    flattened = {"match_id": document.get("match_id"), "motm": document.get("motm")}
    flattened |= {
        f"details.{key}": value
        for key, value in (document.get("details") or {}).items()
    }
    for side in SIDES:
        team = document.get(side) or {}
        for field in ("name", *EVENT_KINDS, "starting", "subs"):
            flattened[f"{side}.{field}"] = team.get(field)
        flattened |= {
            f"{side}.stats.{key}": value
            for key, value in (team.get("stats") or {}).items()
        }
    for path, value in flattened.items():
        if isinstance(value, list):
            items = [
                item.get("id") if isinstance(item, dict) else item for item in value
            ]
            yield path, "|".join(item for item in items if item is not None), len(value)
        elif value is not None:
            yield path, value, None


def test_json_import(spark, data_dir, tmp_path):
    expected, malformed = [], []
    for (file_id, *_), body in read_export_files(data_dir, "matches.json"):
        try:
            documents = enumerate(json.loads(body) + [], 1)
            expected += [
                (file_id, position, *leaf)
                for position, document in documents
                for leaf in leaves(document)
            ]
        except (ValueError, TypeError, AttributeError):
            malformed.append((file_id,))
    assert_same_rows(
        exchange.match_json_import_flatten(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        quarantined(spark, tmp_path, "saved_matches").select("file_id"), malformed
    )


def test_json_body_must_be_single_array_with_string_leaf_values(spark):
    # Synthetic, deliberately malformed JSON bodies.
    invalid_bodies = [
        '[{"match_id": {"a": 1}, "motm": 5}]',
        '[{"match_id": "1"}]], "closed": true} junk',
        '[{"match_id": "1"}]], "seal": ""} junk',
        '[{"home": {"goals": ["a", true]}}]',
        '[{"home": {"subs": [{"id": 7}]}}]',
        '[{}, {"details": {"k": []}}]',
    ]
    valid_bodies = [
        '[{"motm": "5 \\" : \\\\", "details" : {"k:" : null, "é": "{}"}, "unknown": [1, {}]}]'
    ]
    rows = [{"file_name": "m", "body": body} for body in invalid_bodies + valid_bodies]
    documents_df, malformed_df = read_saved_json(
        table(spark, "export_files", rows), "m", MATCHES_BY_SIDE
    )
    assert_same_rows(malformed_df.select("body"), zip(invalid_bodies))
    assert_same_rows(documents_df.select("motm"), [('5 " : \\',)])


def test_short_name_resolution(spark, data_dir):
    def tokenize(name):
        return [token for token in name.lower().split(" ") if token]

    clubs_by_season = defaultdict(list)
    for file_key, record in parse_csv_records(data_dir, "teams.csv")[0]:
        if "team_id" in record and "name" in record:
            clubs_by_season[file_key[1:]].append(
                (record["team_id"], tokenize(record["name"]))
            )
    fixtures = parse_csv_records(data_dir, "matches.csv")[0]
    expected = []
    for season_key, name in {
        (f[1:], r[side]) for f, r in fixtures for side in SIDES if side in r
    }:
        short_tokens = tokenize(name)
        exact_matches = {
            team
            for team, tokens in clubs_by_season[season_key]
            if short_tokens and tokens == short_tokens
        }
        prefix_matches = {
            team
            for team, tokens in clubs_by_season[season_key]
            if 0 < len(short_tokens) <= len(tokens)
            and all(map(str.startswith, tokens, short_tokens))
        }
        method = "exact" if exact_matches else "prefix" if prefix_matches else "none"
        candidates = exact_matches or prefix_matches
        expected.append(
            (
                *season_key,
                name,
                method,
                len(candidates),
                min(candidates) if len(candidates) == 1 else None,
            )
        )
    assert {row[3] for row in expected} == {"exact", "prefix", "none"}
    assert_same_rows(exchange.short_name_resolution(spark, data_dir), expected)
