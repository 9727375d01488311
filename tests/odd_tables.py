"""Edge-case rows appended to a copy of the input tables.

All data here is synthetic, including the chat turns and the malformed pages and files.
"""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.schemas import INPUT_TABLES
from tests.helpers import at, events, match, page, player, team

BASE_URL = "https://league.example"
STARTING_ELEVEN = [f"h{number}" for number in range(11)]
AWAY_PLAYER_IDS = [f"a{number}" for number in range(8)] + ["placeholder", None, "a0"]

MATCH_DOCS = [
    match(
        "x1",
        score="2 - 1",
        date="Thu 15 Aug",
        startings=STARTING_ELEVEN + AWAY_PLAYER_IDS,
        subs=["h0", None],
        goals=events("Kato@50'", "Silva@90+4'", "van Berg@3'"),
        motm="placeholder",
        assists=[*events("Kato@90+4'", "Silva@3'", "Kato@3'"), None],
        yellow_cards=events(
            "Silva@1234'", "Roe@80'(Touchline)", "@7'", "NUNEZ@0'", "K. Katto@HT"
        ),
    ),
    match(
        "x2",
        "2",
        "1",
        "0 - 0",
        week=2,
        date="29-2-2023",
        startings=AWAY_PLAYER_IDS + STARTING_ELEVEN[::-1],
    ),
    match(
        "x2",
        "2",
        "1",
        "0 - 0",
        week=2,
        date="29-2-2023",
        startings=AWAY_PLAYER_IDS + STARTING_ELEVEN[::-1],
    ),
    match(
        "x3",
        "1",
        "1",
        "1 - 1\n",
        week=41,
        date="Sat 16 Aug\n",
        goals=[None, {"name": None}],
    ),
    match(
        "x4",
        "3",
        None,
        " +2 - 1.0",
        date="1-1-2025",
        red_cards=events("Doe@9'", " @9'"),
    ),
    match(
        "x5",
        "3",
        "9",
        "99999999999 - -3",
        date="Xyz 29 Feb",
        goals=events("Doe@1'"),
        motm="h1",
    ),
    match(
        "x6", "4", "5", "15:00", date="sat 3 aug", goals=[], assists=events("Kato@1'")
    ),
    match("x7", "1", "6", "007 - 1000", week=3, startings=[None] * 22),
    match(
        "x8", "6", "2", "0 - 1", week=3, startings=[None] * 22, goals=events("Ünal@91'")
    ),
    match("x9", "6", "1", "3 - 0", competition_id=8, week=4),
]

MATCH_RECRAWLS = [
    match("x1", score="1 - 2", goals=[]),
    match("x8", "6", "2", "P - P", week=5, crawled_at=at(9), startings=[None] * 22),
    match("x8", "6", "2", "5 - 5", week=3, crawled_at=at(-9)),
    match("x9", "6", "1", "3 - 0", competition_id=9, week=4, crawled_at=at(2)),
    match(None, week=41, crawled_at=at(5), goals=events("Ghost@1'")),
    match(None, week=60, crawled_at=at(6)),
    match("y1", "2", "6", "2 - 2", week=2, crawled_at=at(1)),
    match("y1", "2", "6", "2 - 2", week=2, crawled_at=at(1)),
]

PLAYERS = [
    player("h0", "Kato", club="Alder"),
    player("h0", "Kato", club="Alder"),
    player("h1", "Ana Silva", club="Alder", nation="Ardel"),
    player("h1", "Ana Silva", "2", club=None, position="p" * 51),
    player("a1", "Rui Silva", "2"),
    player("a2", "Jan van Berg", "2", club="c" * 101),
    player("a3", "Ivo Núñez", "2"),
    player("a4", "Trailing ", "2"),
    player("a5", None, "2"),
    player("a6", "", "2", nation="Ardel"),
    player("a7", "A  B", "2"),
    player("placeholder", "Jo Doe"),
    player("placeholder", "Jo Roe"),
    player("placeholder", "Al Doe", "2"),
    player("z1", " ANA\N{NO-BREAK SPACE} silva", season=2022, nation="Ardel"),
    player("z1", "Ana S", "3", season=2021, nation="Ardel"),
    player("b0", "ana s", "3", season=2019, nation="Ardel"),
    player("b0", "ana s", "3", season=2017, nation=""),
    *(player("w1", "Wandering Star", team_id, season=2022) for team_id in "1234"),
    *(player("w1", "Wandering Star", team_id, season=2023) for team_id in "456"),
    player("w1", "Wandering Star", "1"),
    player("w1", "Wandering Star", "6", season=2021),
]

TEAMS = [
    team("1", "Alder"),
    team("2", "Birch"),
    team("2", "Birch"),
    team("3", None),
    team("4", "Ébène"),
    team("5", "Zeder"),
    team(" 0900001 ", "Alder", est="c. 1890"),
    team("+900002", "Alder"),
    team("900001.0", "Decimal"),
    team("9" * 25, "Huge"),
]

STADIUMS = [
    {
        "team_id": 900001,
        "stadium": "",
        "location": ' "North",\r\nend\\ ' + "é" * 40_000,
    },
    {"team_id": 900002, "stadium": 'The "Den", East', "image_link": ""},
    {"team_id": -5, "stadium": 'The "Den", East'},
]


def card(
    href, score='<span class="match-card__score-label">1 - 0</span>', badges=("1", "2")
):
    href_attr = f' href="{href}"' if href is not None else ""
    teams_html = "".join(
        f'<span data-testid="matchCardTeamBadge"><img{badge and f" src=/b/{badge}.svg"}></span>'
        f'<span class="x match-card__team-name--short">"{badge}",\\ line\nbreak</span>'
        for badge in badges
    )
    return f"<A DATA-TESTID='matchCard'{href_attr}>{score}{teams_html}</a>"


FIXTURE_PAGES = [
    page(
        -1,
        f"{BASE_URL}/f?1",
        week=1,
        html=(
            card("/en/match/outside/a")
            + '<div class="match-list__day-matches"></span>'
            + card("/en/match/o1/a&amp;b") * 2
            + card(
                " /en/match/o2/x ",
                '<span class="match-card__score-label"> </span>',
                ("", "2"),
            )
            + card("/en/match/o3/x", badges=("1",))
            + card("/en/match/o4/x", score="")
            + card("no-slash")
            + card(None)
        ),
    ),
    page(
        -3,
        f"{BASE_URL}/f?2",
        week=2,
        html='<div class="match-list__day-matches">' + card("/m/old/x"),
    ),
    page(-2, f"{BASE_URL}/f?2", week=2, html=None),
]


def stat(side, text):
    return f'<div class="match-stats__table-cell x--{side} stat-value">{text}</div>'


def label(text, extra_classes=""):
    return f'<div class="match-stats__table-cell match-stats__stat-name{extra_classes}">{text}</div>'


def build_match_detail_html(key, value):
    parts = (
        f'<span class="match-details__{part}">{text}</span>'
        for part, text in (("key", key), ("value", value))
        if text is not None
    )
    return f'<div data-testid="matchDetailsEntry">{"".join(parts)}</div>'


MATCH_URL = f"{BASE_URL}/en/match/o1/a&b"
SCORER_TAG = '<span data-testid="scoreboardEventScorer">'
ASSIST_TAG = '<span data-testid="scoreboardEventAssists">'
CARD_EVENT_TAG = '<li data-testid="scoreboardCardEvent">'
STARTER_TAG = '<div class="lineups-player__headshot">'
USED_SUB_HTML = (
    '<a class="squad-list__item-link"><div data-testid="lineupsPlayerSubOnBadge"></div>'
)

MATCH_PAGES = [
    page(
        -1,
        f"{MATCH_URL}?tab=stats",
        (
            f'<ul data-testid="awayTeamGoals">{SCORER_TAG}&nbsp;Doe\n<span>9<b>0</b></span></span>'
            f"{SCORER_TAG} <span></span></span>{SCORER_TAG}<b>Bold</b><span>1'</span></span>{SCORER_TAG}Alone</span>"
            f"{ASSIST_TAG}(Assist)van  Berg  45+2'&nbsp;(Assist)</span>{ASSIST_TAG}Kato (Assist)</span></ul>"
            f"<ul data-testid=homeTeamGoals>{SCORER_TAG}Kato <span>3'</span></ul>"
            f"<script>'<ul data-testid=\"homeTeamRedCards\">{CARD_EVENT_TAG}Fake 1</li></ul>'</script>"
            f'<ul data-testid="awayTeamRedCards">{CARD_EVENT_TAG}No&nbsp;space</li>{CARD_EVENT_TAG}Doe 5\'</li></ul>'
            + label("Shots")
            + label("SHOTS")
            + label("Other", " x")
            + label("Shots")
            + label("a.`b")
            + "".join(stat("home", text) for text in ("1", "2.50%", "-", ".5", "9"))
            + "".join(stat("away", text) for text in ("", "3.", "7 (1%)", "1e3"))
        ),
    ),
    page(
        -2,
        f"{MATCH_URL}?tab=lineups",
        hours=0.99,
        html=(
            f'<div data-testid="lineupsTeamFormation"></div><div data-testid="lineupsTeamFormation">'
            f'{STARTER_TAG}<img><img src="/second.png"></div>{STARTER_TAG}<img src="p1.png?v=1.2"/></div></div>'
            f'<div data-testid="lineupsTeamFormation">{STARTER_TAG}<img src=""></div></div>'
            f'<ul data-testid="squadList">{USED_SUB_HTML}<img src="/s/s1.png"></a>{USED_SUB_HTML}</a>'
            f'<a class="squad-list__item-link"><img src="/s/unused.png"></a></ul>'
            f'<ul data-testid="squadList">{USED_SUB_HTML}<img src="/s/s2.png">'
        ),
    ),
    page(
        -3,
        f"{MATCH_URL}?tab=recap",
        hours=1,
        html=(
            '<div data-testid="playerHeadshot"></div><div data-testid="playerHeadshot"><img src="/9.png">'
            '</div><span class="motm__player-name--first-name"></span>'
            '<span class="motm__player-name--last-name">Ünal'
        ),
    ),
    page(-4, f"{MATCH_URL}?tab=recap", " \t\r\n", hours=1),
    page(
        -5,
        f"{MATCH_URL}?tab=match+info",
        (
            build_match_detail_html("Referee", "First")
            + build_match_detail_html("referee", "")
            + build_match_detail_html("Referee", "Last")
            + build_match_detail_html("Referee", None)
            + build_match_detail_html(None, "Lost")
            + build_match_detail_html("", "Unnamed")
        ),
    ),
    page(-6, "stats?tab=recap?tab=stats", "\N{NO-BREAK SPACE}"),
    page(-7, "no-tab", ""),
    page(-8, "bare?tab=recap", None),
]


def build_player_row_html(
    name, image='<img src="/i/40x40/p.png">', href=' href="/p/1"', cells=3
):
    columns = ("club", "position", "nationality")[:cells]
    return (
        f'<tr class="player-listings-row"><a class="player-listings-row__player"{href}>{image}'
        f'<p class="player-listings-row__player-name">{name}</p></a>'
        + "".join(
            f'<td class="player-listings-row__data--{column}"></td>'
            for column in columns
        )
        + "</tr>"
    )


SQUAD_PAGES = [
    page(
        -1,
        f"{BASE_URL}/en/players?steam=0&a=b c&team=1&team=2#x",
        (
            build_player_row_html("Jo Doe") * 2
            + build_player_row_html("Kato", '<img src="40x40/k.png">', ' href="/p/2"')
            + build_player_row_html("", '<img src="/e.png">', "")
            + build_player_row_html("No Slash", '<img src="n.png">')
            + build_player_row_html("No Image", "")
            + build_player_row_html("No Nation", cells=2)
        ),
    ),
    page(
        -2,
        f"{BASE_URL}/en/players",
        build_player_row_html('Al "Ace", Doe', href=' href="/p/3"'),
    ),
]

PLAYER_BIO_TAG = '<p class="player-profile-bio__item-value">'
PLAYER_PAGES = [
    page(
        -1,
        f"{BASE_URL}/p/1",
        f'<p class="player-profile-header__shirt-number"></p>{PLAYER_BIO_TAG}Left</p>',
    ),
    page(
        -2, f"{BASE_URL}/p/2", f"{PLAYER_BIO_TAG}Right</p>{PLAYER_BIO_TAG}1/2/2003</p>"
    ),
    page(-3, f"{BASE_URL}/p/2", "<title>Busy</title>", hours=-1),
]

CLUB_TITLE_TAG = '<h1 class="club-profile-header__title">'
CLUB_BIO_TAG = '<p class="club-profile-bio__metadata-value">'
CLUB_PAGES = [
    page(
        -1,
        f"{BASE_URL}/en/clubs/1/overview",
        (
            f'{CLUB_TITLE_TAG}</h1><div class="analytics-link"></div><div class="analytics-link">'
            f'<a href=" ?a=1&amp;b=\r\n2\r"></a></div>{CLUB_BIO_TAG}</p>{CLUB_BIO_TAG}The "Den", East</p>'
        ),
    ),
    page(
        -2,
        f"{BASE_URL}/en/clubs/2/overview",
        f'{CLUB_TITLE_TAG}B</h1><div class="analytics-link"><a></a><a href=x>',
    ),
    page(
        -3, "nowhere", f'{CLUB_TITLE_TAG}#C</h1><div class="analytics-link"><a href="">'
    ),
]

JSON_MATCH_DOC = {
    "match_id": "j1",
    "home": {
        "name": "",
        "goals": ["a", None, ""],
        "subs": [{"img": "x"}, None, {"id": "7"}],
    },
    "away": {
        "name": None,
        "red_cards": [],
        "stats": {"A.b ": "1", "a.b ": None},
        "other": 3,
    },
    "details": None,
}
EXPORT_FILE_BODIES = {
    "matches.csv": [
        '\N{BYTE ORDER MARK}score,id,home,away\r\n\r\n"1,""0""",007, Old  TOWN ,\r\nscore,id,home,away\n'
        '"",+1,o t,Old\n,99999999999999999999, ,Oldcastlington Rov\n1,2,3\n1,2,3,4,\n \n',
        "id",
        None,
    ],
    "teams.csv": [
        "team_id,name\n1,Old Town\n1,Old Town FC\n2,Olden Times\n,Old\n3,\n4,Oldcastlingtonia Rovers\n"
    ],
    "players.csv": ['extra,name,Name\nx,"O""Neil, Jr",y\nx,in"side\\,y\nx,y', ""],
    "matches.json": [
        json.dumps([JSON_MATCH_DOC, {}, JSON_MATCH_DOC], indent=1),
        '[{"motm": "1", "motm": "2", "details": {"k": "1", "n": "1", "k": "2", "n": null}}]',
        json.dumps(JSON_MATCH_DOC),
        json.dumps([JSON_MATCH_DOC])[:-1],
        json.dumps([JSON_MATCH_DOC]) + " trailing",
        json.dumps([JSON_MATCH_DOC]) + ", []",
        json.dumps([JSON_MATCH_DOC]) + "]}",
        json.dumps([JSON_MATCH_DOC, {"home": "flat"}]),
        json.dumps([JSON_MATCH_DOC, "text"]),
        json.dumps([JSON_MATCH_DOC, None]),
        "[{'match_id': 'quotes'}]",
        " [] ",
        "null",
        "",
    ],
}
EXPORT_FILES = [
    {
        "file_id": -number,
        "competition_id": 7,
        "season": 2025,
        "file_name": name,
        "body": body,
    }
    for number, (name, body) in enumerate(
        (
            (name, body)
            for name, bodies in EXPORT_FILE_BODIES.items()
            for body in bodies
        ),
        1,
    )
]

EDGE_CASE_ROWS = {
    "match_docs": MATCH_DOCS,
    "match_recrawls": MATCH_RECRAWLS,
    "players": PLAYERS,
    "teams": TEAMS,
    "stadiums": STADIUMS,
    "fixture_pages": FIXTURE_PAGES,
    "match_pages": MATCH_PAGES,
    "squad_pages": SQUAD_PAGES,
    "club_pages": CLUB_PAGES,
    "player_pages": PLAYER_PAGES,
    "export_files": EXPORT_FILES,
    "crawl_requests": [
        {
            "request_id": -number,
            "competition_id": 7,
            "season": 2025,
            "team_ids": team_ids,
        }
        for number, team_ids in enumerate([" 1 ,,1,\t2, ,%s", "", None], 1)
    ],
    "pages": [
        {"page_id": -1, "html": None},
        {
            "page_id": -2,
            "html": "<html><HTML LANG=><nav><nav><a href=''>1 < 2</a></nav><a><a href=b>",
        },
        {
            "page_id": -3,
            "html": "<h1>no</h1><Article CLASS='a b'><h1>x<!-- <b> --> y</p><br> z",
        },
        {
            "page_id": -4,
            "html": "<div class='bad' title='>'>a</div><div class='x\tad'>&lt;b&gt;<footer/>c",
        },
    ],
    "conversations": [
        dict(zip(("conv_id", "turn", "role", "text"), message))
        for message in [
            (-1, 1, "user", "b\nc"),
            (-1, 1, "user", "b\nc"),
            (-1, 1, "user", ""),
            (-1, 1, "assistant", "z"),
            (-1, 1, "viewer", "a"),
            (-1, 2, "user", None),
            (-1, None, "user", "lost"),
            (-1, 3, "User", "not a question"),
            (-2, 1, "assistant", "nobody asked"),
        ]
    ],
}


def write_edge_case_tables(source_dir, output_dir) -> None:
    for name in INPUT_TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            EDGE_CASE_ROWS[name], source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            f"{output_dir}/{name}.parquet",
        )
