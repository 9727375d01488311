from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, split, struct

from matchlake.functions import dates, labels, lists, names, text, urls
from matchlake.session import settings


def wrap_in_struct(function):
    return lambda value: struct(*function(value))


def calendar_position(label):
    season = lit(2025)
    return dates.week_and_day(
        dates.match_date(label, season), dates.season_start_date(season)
    )


CASES = {
    "name parts": (
        wrap_in_struct(lambda name: (names.first_name(name), names.last_name(name))),
        {
            "Kato": ("", "Kato"),
            "Ana Silva": ("Ana", "Silva"),
            "Jan van Berg": ("Jan", "van Berg"),
            "Luis de la Rosa": ("Luis", "la Rosa"),
            "A  B": ("A", " B"),
            " A": ("", "A"),
            "A\N{NO-BREAK SPACE}B": ("", "A\N{NO-BREAK SPACE}B"),
            "": ("", ""),
            None: ("", None),
        },
    ),
    "full name": (
        lambda last_name: names.full_name(lit("Ana"), last_name),
        {"": "Ana ", None: None},
    ),
    "name core": (
        names.name_core,
        {"I. NÚÑEZ ": "nunez", "Søn": "søn", " ": None, None: None},
    ),
    "score": (
        wrap_in_struct(labels.score_parts),
        {
            "4 - 2": (4, 2),
            "3": (3, None),
            "1 -  0": (1, 0),
            "1 - 1 (4 - 3)": (1, None),
            "1.5 - 2.0": (None, None),
            "4-2": (None, None),
            "15:00": (None, None),
            "2147483648 - ٣": (None, None),
            None: (None, None),
        },
    ),
    "final score": (
        labels.is_final_score,
        {
            "10 - 0": True,
            "1 - 0\n": False,
            "1000 - 0": False,
            "P - P": False,
            None: False,
        },
    ),
    "base minute": (
        labels.base_minute,
        {"45+2'": 45, "120": 120, "1200'": None, "HT": None},
    ),
    "assist label": (
        wrap_in_struct(labels.assist_label_parts),
        {
            "van Berg 45+2' (Assist)": ("van Berg", "45+2'"),
            "\tA  1'\n": ("A ", "1'"),
            "Kato": (None, None),
        },
    ),
    "image id": (
        urls.image_id,
        {"https://example.com/40x40/p12.png?v=1.2": "p12", None: None},
    ),
    "link id": (urls.link_id, {"/en/match/9/a-vs-b": "9", "/a": "", "a": None}),
    "resized image": (
        urls.resized_image,
        {
            "/c/40x40/p.png": "/c/110x140/p.png",
            "a/b": "110x140/b",
            "a//b": "a/110x140/b",
            None: None,
        },
    ),
    "query parameter": (
        lambda url: urls.query_parameter(url, "team"),
        {
            "/p?steam=1&team=2&team=3": "2",
            "/p q?team=#x": "",
            "/p#?team=1": None,
            "/team=1": None,
        },
    ),
    "match link": (
        urls.match_link,
        {"/m?tab=a?tab=match+info": "/m?tab=a", "/m": None},
    ),
    "listed items": (
        text.listed_items,
        {"54, 3,,7 ": ["54", "3", "7"], "": [], None: None},
    ),
    "leading number": (
        text.leading_number,
        {"54.2%": 54.2, "412 (83%)": 412.0, "-": None},
    ),
    "match date": (
        lambda label: dates.match_date(label, lit(2023)),
        {
            "Sat 1 Jul": date(2023, 7, 1),
            "Thu 29 Feb": date(2024, 2, 29),
            "4-8-2021": date(2021, 8, 4),
            "Sun 31 Feb": None,
            "Sat 1 JUL": None,
            "TBC": None,
        },
    ),
    "calendar": (
        wrap_in_struct(calendar_position),
        {
            "16-08-2025": (1, 0),
            "13-09-2025": (5, 0),
            "15-08-2025": (0, 6),
            None: (None, None),
        },
    ),
    "zipped map": (
        lambda keys: lists.zip_to_map(split(keys, ","), lit([1, 2, 3])),
        {"a,b,a,c": {"a": 3, "b": 2}, "a": {"a": 1}},
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(session, case):
    function, expected = CASES[case]
    input_df = session.range(1).select(explode(lit(list(expected))).alias("value"))
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected
