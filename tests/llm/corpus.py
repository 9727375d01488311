"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "col1",
    "document",
    "draw",
    "group",
    "others",
    "pos",
    "row_key",
    "size",
    "text_key",
    "a.b c",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "an be co da er fi gu ho in ja ké lo mu ne or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random words replaced, dropped or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"new{rng.randrange(50)}"], [], [words[i]] * 2])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "oNE"),
    (9006, "É é\xa0É \U0001f600 \0 一二三"),
    (9007, generate_text(1, 40)),
    (9007, generate_text(1, 40)),
    (9007, generate_text(2, 40)),
    (None, generate_text(2, 40)),
    (None, None),
    (9008, generate_text(3, 60_000)),
]


def documents(spark, rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame of IDs and texts, adding columns that collide with the operators' internal names."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components
