"""Declaring what to take from pages, and taking it from a whole table of them.

links = every(Selector("a", inside=Selector("nav")), attribute("href"))
extract(pages, title=first(Selector("title")), links=links)
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from matchlake.extraction import markup
from matchlake.extraction.markup import WHOLE_PAGE, Page, Selector
from matchlake.runtime import spread
from matchlake.session import set_default_arrow_batch_size

PAGE_BATCH_BYTES = 2**20

# Send the helper along with each task, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(markup)


@dataclass(frozen=True)
class Field:
    """A value to read from an element, or from the page as a whole, and its column type."""

    data_type: DataType
    read: Callable[[Page, int], Any]


TEXT = Field(StringType(), Page.text)
LEADING_TEXT = Field(StringType(), Page.leading_text)
TAG_NAME = Field(StringType(), Page.tag)
IS_BLANK = Field(BooleanType(), lambda page, _: page.is_blank())


def by_test_id(tag: str, test_id: str, inside: Selector | None = None) -> Selector:
    """Elements by their ``data-testid``, the most stable handle that the site offers."""
    return Selector(tag, attributes={"data-testid": test_id}, inside=inside)


def attribute(name: str) -> Field:
    """An attribute's value, null if the element lacks it."""
    return Field(StringType(), lambda page, at: page.attributes(at).get(name))


def first(selector: Selector, take: Field = TEXT) -> Field:
    """``take`` from the first match in page order, null without a match."""
    read = take.read

    def read_first(page: Page, at: int) -> Any:
        found = page.find(selector, at)
        return read(page, found[0]) if found else None

    return Field(take.data_type, read_first)


def all_matches(selector: Selector, take: Field = TEXT) -> Field:
    """``take`` from all matches, as a list in page order."""
    read = take.read
    return Field(
        ArrayType(take.data_type),
        lambda page, at: [read(page, found) for found in page.find(selector, at)],
    )


def has_match(*selectors: Selector) -> Field:
    """Whether any of the selectors has a match."""
    return Field(
        BooleanType(), lambda page, at: any(page.find(one, at) for one in selectors)
    )


def record(**fields: Field) -> Field:
    """Several fields of the same element, as a struct."""
    readers = [field.read for field in fields.values()]
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        lambda page, at: tuple([read(page, at) for read in readers]),
    )


IMAGE_SOURCE = first(Selector("img"), attribute("src"))


def extract(
    pages: DataFrame,
    *,
    keep_html: bool = False,
    only_where: Mapping[str, Column] | None = None,
    **fields: Field,
) -> DataFrame:
    """Add a column per field, read from ``html`` in one pass. Null html is an empty page.

    A field named in ``only_where`` is looked for only in the pages that meet its condition, and is null
    for the others. A worker hands on what it has found after each megabyte of pages, however large the
    session's Arrow batches are.
    """
    found = record(**fields).data_type
    readers = [field.read for field in fields.values()]
    arrow_type = to_arrow_type(found)
    kept = [field for field in pages.schema if keep_html or field.name != "html"]
    kept_names = [field.name for field in kept]
    names = [*kept_names, *fields]

    def read_page(html: str | None, wanted: list[bool]) -> tuple:
        page = Page(html)
        return tuple(
            [
                read(page, WHOLE_PAGE) if here else None
                for read, here in zip(readers, wanted)
            ]
        )

    def in_portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        portion = (
            np.cumsum(np.asarray(pc.binary_length(batch["html"]).fill_null(0)))
            // PAGE_BATCH_BYTES
        )
        starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_portions, batches)):
            choices = batch["_wanted"].to_pylist()
            values = [
                read_page(html.as_py(), wanted)
                for html, wanted in zip(batch["html"], choices)
            ]
            columns = (
                batch.select(kept_names).columns
                + pa.array(values, arrow_type).flatten()
            )
            yield pa.RecordBatch.from_arrays(columns, names)

    set_default_arrow_batch_size(pages.sparkSession)
    conditions = array(*((only_where or {}).get(name, lit(True)) for name in fields))
    pages = spread(pages).withColumns(
        {"html": make_valid_utf8("html"), "_wanted": conditions}
    )
    return pages.mapInArrow(read_batches, StructType([*kept, *found]))
