"""Test the HTML extraction jobs against reference implementations that parse each page into a DOM tree."""

import json
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.extraction.markup import Selector
from matchlake.extraction.selectors import all_matches
from matchlake.plans import exchange, loads, pages
from matchlake.schemas import EVENT_KINDS, SIDES
from matchlake.sources.files import read_csv
from matchlake.sources.lake import Lake
from matchlake.statements import render_statement
from tests.dom import parse
from tests.helpers import assert_same_rows
from tests.odd_tables import MATCH_URL, BASE_URL

TAB_CONTENT_SELECTORS = [
    "ul@homeTeamGoals",
    "ul@awayTeamGoals",
    "div@lineupsTeamFormation",
    "div@playerHeadshot",
    "div@matchDetailsEntry",
]
EVENT_SELECTORS = {
    "goals": "ul@{}TeamGoals span@scoreboardEventScorer",
    "assists": "ul@{}TeamGoals span@scoreboardEventAssists",
    "yellow_cards": "ul@{}TeamYellowCards li@scoreboardCardEvent",
    "red_cards": "ul@{}TeamRedCards li@scoreboardCardEvent",
}


@cache
def stored(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [{**row, "dom": parse(row.get("html"))} for row in rows]


@cache
def latest(data_dir, table):
    fetches = sorted(
        stored(data_dir, table), key=lambda row: (row["fetched_at"], row["page_id"])
    )
    return {row["url"]: row for row in fetches}


def tab(data_dir, match_url, tab_name):
    return latest(data_dir, "match_pages").get(
        f"{match_url}?tab={tab_name}", {"dom": parse("")}
    )["dom"]


def iter_match_tab_pages(data_dir, tab_name):
    for row in stored(data_dir, "match_pages"):
        if row["url"].endswith(f"?tab={tab_name}"):
            yield (row["page_id"], extract_link_id(row["url"])), row["dom"]


def scope(row):
    return row["competition_id"], row["season"]


def extract_link_id(link):
    return link.split("/")[-2] if link and "/" in link else None


def extract_image_id(src):
    return None if src is None else src.split("/")[-1].split(".")[0]


def events(dom, kind):
    for side in SIDES:
        for node in dom.all(EVENT_SELECTORS[kind].format(side)):
            if kind == "goals":
                if (
                    node.children
                    and isinstance(node.children[0], str)
                    and node.one("span")
                ):
                    yield side, node.children[0].strip(), node.text_of("span")
                continue
            text = (
                node.text.replace("(Assist)", "") if kind == "assists" else node.text
            ).strip()
            if " " in text:
                yield side, *text.rsplit(" ", 1)


def parse_lineup(dom, role):
    blocks = dom.all(
        "div@lineupsTeamFormation" if role == "starting" else "ul@squadList"
    )
    for index, block in enumerate(blocks):
        entries = block.all("div.lineups-player__headshot")
        if role != "starting":
            bench = block.all("a.squad-list__item-link")
            entries = [
                entry for entry in bench if entry.one("div@lineupsPlayerSubOnBadge")
            ]
        for entry in entries:
            if entry.src is not None:
                yield SIDES[index > 0], extract_image_id(entry.src), entry.src


def statistics(dom):
    def get_cell_texts(pattern):
        return [
            div.text
            for div in dom.all("div")
            if re.search(pattern, div.attrs.get("class", ""))
        ]

    labels = get_cell_texts(r"\Amatch-stats__table-cell match-stats__stat-name\Z")
    values = (
        get_cell_texts(f"match-stats__table-cell.*--{side}.*stat-value")
        for side in SIDES
    )
    return dict(zip(labels, zip(*values)))


def details(dom):
    pairs = (
        (
            entry.text_of("span.match-details__key"),
            entry.text_of("span.match-details__value"),
        )
        for entry in dom.all("div@matchDetailsEntry")
    )
    return dict(pair for pair in pairs if None not in pair)


def best_player(dom):
    headshot = dom.one("div@playerHeadshot")
    return headshot and extract_image_id(headshot.src)


def cards(data_dir):
    for row in latest(data_dir, "fixture_pages").values():
        for day in row["dom"].all("div.match-list__day-matches"):
            for card in day.all("a@matchCard"):
                team_ids = [
                    extract_image_id(badge.src)
                    for badge in card.all("span@matchCardTeamBadge")
                ]
                record = {
                    "week": (*scope(row), row["week"]),
                    "id": extract_link_id(card.attrs.get("href")),
                    "date": day.text_of("span.match-list__day-date"),
                    "teams": tuple(team_ids[:2]) if len(team_ids) > 1 else (None, None),
                    "names": card.texts("span.match-card__team-name--short")[:2],
                    "score": card.text_of("span.match-card__score-label"),
                    "link": BASE_URL + card.attrs.get("href", ""),
                }
                if record["id"] is not None and record["score"] is not None:
                    yield record


def documents(data_dir):
    for card in cards(data_dir):
        stats, lineups = (
            tab(data_dir, card["link"], tab_name) for tab_name in ("stats", "lineups")
        )
        yield {
            **dict(zip(("competition_id", "season", "week"), card["week"])),
            "id": card["id"],
            "date": card["date"],
            **dict(zip(SIDES, card["teams"])),
            "score": card["score"],
            **{
                kind: [
                    {"name": name, "minute": minute}
                    for _, name, minute in events(stats, kind)
                ]
                for kind in EVENT_KINDS
            },
            "startings": [
                player_id for _, player_id, _ in parse_lineup(lineups, "starting")
            ],
            "subs": [player_id for _, player_id, _ in parse_lineup(lineups, "sub")],
            "motm": best_player(tab(data_dir, card["link"], "recap")),
        }


def parse_squad_rows(data_dir):
    selectors = {
        "name": "p.player-listings-row__player-name",
        "club": "td.player-listings-row__data--club",
        "position": "td.player-listings-row__data--position",
        "nation": "td.player-listings-row__data--nationality",
    }
    for url, row in latest(data_dir, "squad_pages").items():
        for entry in row["dom"].all("tr.player-listings-row"):
            fields = {
                column: entry.text_of(selector)
                for column, selector in selectors.items()
            }
            if None in fields.values() or "/" not in (entry.src or ""):
                continue
            segments = entry.src.split("/")
            link = entry.one("a.player-listings-row__player")
            yield link and link.attrs.get("href"), {
                "competition_id": row["competition_id"],
                "season": row["season"],
                "team_id": parse_qs(urlsplit(url).query).get("team", [None])[0],
                "player_id": extract_image_id(entry.src),
                **fields,
                "img_url": "/".join([*segments[:-2], "110x140", segments[-1]]),
            }


def clubs(data_dir):
    for url, row in latest(data_dir, "club_pages").items():
        name = row["dom"].text_of("h1.club-profile-header__title")
        link = row["dom"].one("div.analytics-link a")
        bio = [*row["dom"].texts("p.club-profile-bio__metadata-value"), None, None]
        if name is not None and link and "href" in link.attrs:
            yield *scope(row), extract_link_id(url), name, link.attrs["href"], *bio[:2]


@pytest.fixture(scope="module")
def extracted(data_dir):
    """Return a DuckDB connection with input tables extracted from the pages."""
    team_columns = ("competition_id", "season", "team_id", "name", "link", "est")
    tables = {
        "match_docs": list(documents(data_dir)),
        "players": [row for _, row in parse_squad_rows(data_dir)],
        "teams": [dict(zip(team_columns, club)) for club in clubs(data_dir)],
        "stadiums": stored(data_dir, "stadiums"),
    }
    connection = duckdb.connect()
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        connection.register(name, pa.Table.from_pylist(rows, schema))
    return connection


@pytest.mark.parametrize(
    "job, mart",
    [
        (loads.pages_to_league_table, "league_table_mart"),
        (loads.pages_to_player_statistics, "player_statistics_mart"),
    ],
)
def test_pages_to_mart_is_idempotent(spark, data_dir, extracted, tmp_path, job, mart):
    expected = extracted.sql(render_statement(mart)).fetchall()
    assert expected
    for _ in range(2):
        assert_same_rows(job(spark, data_dir, str(tmp_path)), expected)


def test_extracts_events(spark, data_dir):
    expected = [
        (*key, kind, seq, *event)
        for key, dom in iter_match_tab_pages(data_dir, "stats")
        for kind in EVENT_KINDS
        for seq, event in enumerate(events(dom, kind), 1)
    ]
    assert_same_rows(pages.match_page_events(spark, data_dir), expected)


def test_extracts_lineups(spark, data_dir):
    expected = [
        (*key, role, seq, *entry)
        for key, dom in iter_match_tab_pages(data_dir, "lineups")
        for role in ("starting", "sub")
        for seq, entry in enumerate(parse_lineup(dom, role), 1)
    ]
    assert_same_rows(pages.match_page_lineups(spark, data_dir), expected)


def test_extracts_statistics(spark, data_dir):
    expected = [
        (*key, stat, *values)
        for key, dom in iter_match_tab_pages(data_dir, "stats")
        for stat, values in statistics(dom).items()
    ]
    assert_same_rows(pages.match_page_statistics(spark, data_dir), expected)


def test_extracts_details(spark, data_dir):
    fetches = iter_match_tab_pages(data_dir, "match+info")
    expected = [
        (*key, *detail) for key, dom in fetches for detail in details(dom).items()
    ]
    assert_same_rows(pages.match_page_details(spark, data_dir), expected)


def test_extracts_best_player(spark, data_dir):
    expected = []
    for key, dom in iter_match_tab_pages(data_dir, "recap"):
        names = [
            dom.text_of(f"span.motm__player-name--{part}-name")
            for part in ("first", "last")
        ]
        expected.append(
            (*key, best_player(dom), None if None in names else " ".join(names))
        )
    assert_same_rows(pages.match_page_best_player(spark, data_dir), expected)


def test_stat_averages(spark, data_dir):
    stat_values = defaultdict(list)
    for season_key, match_url, teams in {
        (c["week"][:2], c["link"], c["teams"]) for c in cards(data_dir)
    }:
        for stat, values in statistics(tab(data_dir, match_url, "stats")).items():
            for team, value in zip(teams, values):
                if team is not None and (
                    numeric_prefix := re.match(r"[0-9]+(\.[0-9]+)?", value)
                ):
                    stat_values[*season_key, team, stat.lower()].append(
                        float(numeric_prefix[0])
                    )
    expected = [
        (*key, len(v), sum(v) / len(v), max(v)) for key, v in stat_values.items()
    ]
    assert_same_rows(pages.team_match_stat_averages(spark, data_dir), expected)


def test_referee_discipline(spark, data_dir):
    card_counts = defaultdict(list)
    for url, row in latest(data_dir, "match_pages").items():
        match_url, _, tab_name = url.rpartition("?tab=")
        referee, stats = details(row["dom"]).get("Referee"), tab(
            data_dir, match_url, "stats"
        )
        if tab_name == "match+info" and referee and stats.one("ul@homeTeamGoals"):
            card_counts[*scope(row), referee].append(
                [len([*events(stats, kind)]) for kind in EVENT_KINDS[2:]]
            )
    expected = [
        (
            *key,
            len(counts),
            *map(sum, zip(*counts)),
            sum(map(sum, counts)) / len(counts),
        )
        for key, counts in card_counts.items()
    ]
    assert_same_rows(pages.referee_discipline(spark, data_dir), expected)


def test_rejected_pages_are_reported_and_quarantined(spark, data_dir, tmp_path):
    content_selectors = {
        "fixture_pages": ["a@matchCard"],
        "match_pages": TAB_CONTENT_SELECTORS,
        "squad_pages": ["tr.player-listings-row"],
        "club_pages": ["h1.club-profile-header__title"],
        "player_pages": [
            "p.player-profile-header__shirt-number",
            "p.player-profile-bio__item-value",
        ],
    }
    expected = []
    for source, selectors in content_selectors.items():
        valid_urls = set()
        fetches = sorted(
            stored(data_dir, source), key=lambda r: (r["fetched_at"], r["page_id"])
        )
        for row in reversed(fetches):
            if row["dom"].text and any(map(row["dom"].one, selectors)):
                valid_urls.add(row["url"])
                continue
            reason = "no_content" if row["dom"].text else "blank"
            fetch_key = (source, row["page_id"], row["url"])
            expected.append((*fetch_key, reason, row["url"] in valid_urls, row["html"]))
    report_df = pages.page_reject_report(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, [row[:-1] for row in expected])
    assert_same_rows(Lake.within(spark, str(tmp_path)).quarantined("pages"), expected)


def test_tab_backlog(spark, data_dir):
    fetch_counts = Counter(row["url"] for row in stored(data_dir, "match_pages"))
    expected = set()
    for card in cards(data_dir):
        for tab_name in ("stats", "lineups", "recap"):
            url = f"{card['link']}?tab={tab_name}"
            dom = tab(data_dir, card["link"], tab_name)
            if not (dom.text and any(map(dom.one, TAB_CONTENT_SELECTORS))):
                expected.add(
                    (*card["week"], card["id"], tab_name, url, fetch_counts[url])
                )
    assert expected
    assert_same_rows(pages.match_tab_backlog(spark, data_dir), expected)


def test_html_extraction_with_default_selectors(spark, data_dir):
    expected = []
    for row in stored(data_dir, "pages"):
        dom = row["dom"]
        links = [a.attrs["href"] for a in dom.all("nav a") if "href" in a.attrs]
        languages = (
            node.attrs["lang"] for node in dom.all("html") if "lang" in node.attrs
        )
        tags = (
            n.tag for n in dom.descendants() if n.attrs.get("class", "").startswith("a")
        )
        expected.append(
            (row["page_id"], dom.text_of("title"), next(languages, None))
            + (dom.text_of("article h1"), dom.text_of("div.ad"), next(tags, None))
            + (dom.text_of("footer"), dom.text_of("span@matchCardTeamBadge"))
            + ("|".join(links), len(links))
        )
    assert_same_rows(pages.html_selector_extract(spark, data_dir), expected)


def test_html_extraction_with_custom_selectors(spark, data_dir):
    actual_df = pages.html_selector_extract(
        spark, data_dir, {"paragraphs": all_matches(Selector("p"))}
    )
    expected = [
        (row["page_id"], row["dom"].texts("p")) for row in stored(data_dir, "pages")
    ]
    assert_same_rows(actual_df, expected)


def test_wide_report(spark, data_dir):
    report = {
        row.link: row.asDict()
        for row in pages.match_report_wide(spark, data_dir).collect()
    }
    urls = [url for url in latest(data_dir, "match_pages") if "?tab=" in url]
    assert set(report) == {url.rpartition("?tab=")[0] for url in urls}
    for match_url, row in report.items():
        expected = {
            f"{side}.stats.{stat}": value
            for stat, values in statistics(tab(data_dir, match_url, "stats")).items()
            for side, value in zip(SIDES, values)
        }
        info = details(tab(data_dir, match_url, "match+info"))
        expected |= {f"details.{key}": value for key, value in info.items()}
        non_null_columns = (
            name
            for name in row
            if re.search(r"stats\.|details\.", name) and row[name] is not None
        )
        assert {
            name.partition("~")[0]: row[name] for name in non_null_columns
        } == expected
        assert row["motm"] == best_player(tab(data_dir, match_url, "recap"))
    edge_case = {
        name.partition("~")[0]: value for name, value in report[MATCH_URL].items()
    }
    assert (
        edge_case["home.stats.Shots"],
        edge_case["details.Referee"],
        edge_case["away.subs"],
    ) == ("-", "Last", "s2")


def test_fixture_export_overwrites_previous_export(spark, data_dir, tmp_path):
    expected = [
        (
            *c["week"],
            *(text or None for text in (c["id"], c["date"], *c["names"], c["score"])),
            c["link"],
        )
        for c in cards(data_dir)
        if len(c["names"]) == 2
    ]
    for _ in range(2):
        assert_same_rows(
            exchange.fixture_list_csv_export(spark, data_dir, str(tmp_path)), expected
        )


def test_stadium_lookup_by_name(spark, data_dir):
    expected = []
    for club in clubs(data_dir):
        club = [value or None for value in club]
        stadiums = [
            (row["team_id"], row["capacity"], row["location"])
            for row in stored(data_dir, "stadiums")
            if row["stadium"] == club[-1]
        ]
        expected += [(*club, *stadium) for stadium in stadiums or [(None, None, None)]]
    assert_same_rows(exchange.club_stadium_name_lookup(spark, data_dir), expected)


def test_profile_export(spark, data_dir, tmp_path):
    expected = []
    for href, row in parse_squad_rows(data_dir):
        profile = latest(data_dir, "player_pages").get(
            f"{BASE_URL}{href}", {"dom": parse("")}
        )["dom"]
        shirt_number = profile.text_of("p.player-profile-header__shirt-number")
        bio = profile.texts("p.player-profile-bio__item-value")
        preferred_foot, birth_date = bio[:2] if len(bio) > 1 else (None, None)
        expected.append(
            (
                *row.values(),
                birth_date,
                preferred_foot,
                shirt_number,
                shirt_number is not None,
            )
        )
    players_df = exchange.player_profiles_export(spark, data_dir, str(tmp_path))
    assert_same_rows(players_df, expected)
    exported_df = read_csv(
        spark, f"{tmp_path}/exports/players", players_df.drop("exported").schema
    )
    assert_same_rows(
        exported_df, [[v or None for v in row[:-1]] for row in expected if row[-1]]
    )


def test_json_export(spark, data_dir, tmp_path):
    expected = []
    for card in cards(data_dir):
        stats, lineups, recap, info = (
            tab(data_dir, card["link"], tab_name)
            for tab_name in ("stats", "lineups", "recap", "match+info")
        )
        for side, team_name in zip(
            SIDES, card["names"] if len(card["names"]) == 2 else ()
        ):
            arrays = [
                stats.texts(selector.format(side))
                for selector in EVENT_SELECTORS.values()
            ]
            for role in ("starting", "sub"):
                arrays.append(
                    [
                        player_id
                        for player_side, player_id, _ in parse_lineup(lineups, role)
                        if player_side == side
                    ]
                )
            counts = (len(statistics(stats)), len(details(info)))
            fixture = (*card["week"][:2], card["id"], side, team_name)
            expected.append(
                (*fixture, *map("|".join, arrays), *counts, best_player(recap))
            )
    assert_same_rows(
        exchange.match_sides_json_export(spark, data_dir, str(tmp_path)), expected
    )

    files = Path(tmp_path, "exports", "matches").glob("*.json")
    lines = (line for file in files for line in file.read_bytes().splitlines())
    exported_docs = {
        document["match_id"]: document for document in map(json.loads, lines)
    }
    assert exported_docs["o1"]["home"]["subs"] == [{"id": "s1", "img": "/s/s1.png"}]
    assert exported_docs["o1"]["details"] == {
        "Referee": "Last",
        "referee": "",
        "": "Unnamed",
    }
    assert (exported_docs["o2"]["motm"], exported_docs["o2"]["away"]["goals"]) == (
        None,
        [],
    )
