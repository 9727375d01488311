"""PII detection using regex patterns and a semi-Markov conditional random field.

Each text is scanned in full for cues: digits, symbols such as ``@`` and ``=``, titles, and consecutive
capitalised words. In a window around each cue, the model scores all segments and jointly predicts their
boundaries and types. It detects PII that the patterns cannot: names, street addresses, birth dates,
identity and account numbers, credentials, local phone numbers and obfuscated email addresses.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    concat_ws,
    length,
    lit,
    transform,
    xxhash64,
)

from matchlake.llm import semi_crf
from matchlake.llm.arrays import RaggedArray, list_offsets, sizes_to_offsets
from matchlake.llm.frames import map_text_batches, batched_text_udf, sanitize_text
from matchlake.llm.pii_examples import (
    WORD_LISTS,
    generate_synthetic_examples,
    weakly_marked,
)
from matchlake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from matchlake.llm.semi_crf import TokenizedPassages, SemiCrf

PII_KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "id_number",
    "bank_account",
    "secret",
)
CUE_WINDOW = 24
MAX_EXAMPLE_CHARACTERS = 200

_WORD_CLASSES = {word: name for name, words in WORD_LISTS.items() for word in words}
_WORD_CLASSES |= {
    case_fn(w): "credential"
    for w in WORD_LISTS["credential"]
    for case_fn in (str.title, str.upper)
}
_WORD_CLASSES |= {"at": "at", "dot": "dot"}
_TITLES = "|".join(WORD_LISTS["title"])
_CUE_PATTERN = rf"[0-9@=:]+|[ (\[]dot[ )\]]|[(\[]at[)\]]|\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|(?:{_TITLES})\. |AKIA"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def make_examples(
    documents: DataFrame,
    max_documents: int = 2000,
    num_synthetic: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """Build labelled passages (``text``, ``spans``) from at most ``max_documents`` texts, sampled by hash.

    Each text contributes up to one cue window, weakly labelled by the patterns, and context words for
    the ``num_synthetic`` synthetic passages.
    """
    texts = documents.select(sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text", lit(seed))
    )
    sampled = texts.join(
        broadcast(texts.select("draw").distinct().sort("draw").limit(max_documents)),
        "draw",
    )

    def extract_excerpts(batch: pa.RecordBatch) -> list:
        cue_passages = [""] * len(batch)
        for row, _, line in _iter_candidate_lines(batch["text"]):
            for start, end in _find_cue_windows(line):
                if end - start <= MAX_EXAMPLE_CHARACTERS:
                    cue_passages[row] = line[start:end]
        return [
            batch["draw"],
            cue_passages,
            pc.utf8_slice_codeunits(batch["text"], 0, MAX_EXAMPLE_CHARACTERS),
        ]

    rows = sorted(
        map_text_batches(
            sampled, extract_excerpts, "draw long, cued string, opening string"
        )
        .distinct()
        .collect()
    )
    examples = [weakly_marked(row.cued) for row in rows if row.cued]
    examples += generate_synthetic_examples(
        [row.opening for row in rows], num_synthetic, seed
    )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return documents.sparkSession.createDataFrame(examples, schema)


def train(examples: DataFrame, max_examples: int = 20_000, epochs: int = 3) -> SemiCrf:
    """Fit the model to at most ``max_examples`` short passages (``text``, ``spans``), sampled by hash.

    Null texts, passages longer than ``MAX_EXAMPLE_CHARACTERS`` and spans of unknown kinds are skipped.
    """
    short_examples = examples.where(length("text") <= MAX_EXAMPLE_CHARACTERS).select(
        "text", "spans"
    )
    rows = (
        short_examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    gold_segments = [
        (passage_idx, PII_KINDS.index(span.kind), span.start, span.end)
        for passage_idx, row in enumerate(rows)
        for span in row.spans or ()
        if span and span.kind in PII_KINDS and None not in span
    ]
    return semi_crf.fit(
        TokenizedPassages([row.text for row in rows], _WORD_CLASSES),
        gold_segments,
        len(PII_KINDS),
        epochs,
    )


def find(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``spans`` column of detected PII, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then in
    ``PII_KINDS`` order. Pattern spans are always kept and may overlap each other. Model spans never
    overlap another span or cross a line break. A null or empty text has no spans.
    """
    find_spans_udf = batched_text_udf(
        lambda texts: find_spans(texts, model),
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>",
    )
    return documents.withColumn("spans", find_spans_udf(sanitize_text()))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def find_spans(texts: pa.Array, model: SemiCrf) -> pa.Array:
    """Return the PII spans that the patterns and the model detect in each text."""
    spans = [[] for _ in range(len(texts))]
    passages = []
    origins = []
    for row, offset, line in _iter_candidate_lines(texts):
        pattern_mask = bytearray(len(line))
        for kind, start, end in find_pattern_spans(line):
            spans[row].append((kind, offset + start, offset + end, True))
            pattern_mask[start:end] = b"x" * (end - start)
        for start, end in _find_cue_windows(line):
            passages.append(line[start:end])
            origins.append((row, offset + start, pattern_mask[start:end]))
    for passage_idx, kind, start, end in model.best_segments(
        TokenizedPassages(passages, _WORD_CLASSES)
    ):
        row, offset, pattern_mask = origins[passage_idx]
        if not any(pattern_mask[start:end]):
            spans[row].append((PII_KINDS[kind], offset + start, offset + end, False))
    sorted_spans = [
        sorted(row_spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
        for row_spans in spans
    ]
    return pa.array(sorted_spans, pa.list_(_SPAN_TYPE))


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Iterate over (row, offset in text, line) for lines with a cue. Every pattern match contains a cue."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    starts = RaggedArray(
        sizes_to_offsets(np.asarray(pc.utf8_length(lines)) + 1)[:-1],
        list_offsets(lines_by_text),
    )
    candidate_indices = np.flatnonzero(
        np.asarray(pc.match_substring_regex(lines, _CUE_PATTERN))
    )
    rows = starts.owners[candidate_indices]
    offsets = starts.values[candidate_indices] - starts.values[starts.offsets[rows]]
    return zip(
        rows.tolist(), offsets.tolist(), lines.take(candidate_indices).to_pylist()
    )


def _find_cue_windows(line: str) -> list[list[int]]:
    """Return the windows around a line's cues, expanded to whole words and merged if adjacent or overlapping."""
    windows = []
    for cue in regex.finditer(_CUE_PATTERN, line):
        prev_end = windows[-1][1] if windows else 0
        if prev_end < min(cue.end() + CUE_WINDOW, len(line)):
            start = line.rfind(" ", prev_end, max(0, cue.start() - CUE_WINDOW)) + 1
            end = line.find(" ", cue.end() + CUE_WINDOW)
            if windows and start <= prev_end + 1:
                start = windows.pop()[0]
            windows.append([start, end if end >= 0 else len(line)])
    return windows
