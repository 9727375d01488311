"""Test data builders and row comparison helpers."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from matchlake.schemas import INPUT_TABLES

START = datetime(2024, 8, 20)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def events(*labels: str) -> list[dict]:
    """Build event records from labels such as ``Kato@10'``."""
    return [dict(zip(("name", "minute"), label.split("@"))) for label in labels]


def match(match_id, home="1", away="2", score="1 - 0", **fields) -> dict:
    defaults = {"competition_id": 7, "season": 2024, "week": 1, "crawled_at": START}
    return {
        **defaults,
        "id": match_id,
        "home": home,
        "away": away,
        "score": score,
        **fields,
    }


def player(player_id, name, team_id="1", **fields) -> dict:
    defaults = {"competition_id": 7, "season": 2024}
    return {
        **defaults,
        "team_id": team_id,
        "player_id": player_id,
        "name": name,
        **fields,
    }


def team(team_id, name, **fields) -> dict:
    return {
        "competition_id": 7,
        "season": 2024,
        "team_id": team_id,
        "name": name,
        **fields,
    }


def page(page_id, url, html, hours=0.0, **fields) -> dict:
    defaults = {"competition_id": 7, "season": 2025, "fetched_at": at(hours)}
    return {**defaults, "page_id": page_id, "url": url, "html": html, **fields}


def table(spark, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing columns are null."""
    return spark.createDataFrame(records, INPUT_TABLES[name])


def write_tables(spark, out_dir, **tables: list[dict]) -> str:
    for name, records in tables.items():
        df = table(spark, name, records).coalesce(1)
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    return str(out_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else [tuple(row) for row in rows]
        )
        for rows in (actual, expected)
    )

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"

    def extract_floats(rows: list[tuple]) -> list[float]:
        return [
            v
            for row in sorted(rows, key=non_float_key)
            for v in row
            if isinstance(v, float)
        ]

    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-9
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
