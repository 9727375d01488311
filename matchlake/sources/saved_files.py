"""Parsers for CSV and JSON files saved by analysts and stored as one table row per file.

Each file has its own header and may be malformed, which Spark's file readers cannot handle for
text stored in a column. Parsing uses only native expressions and requires no shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    forall,
    format_string,
    from_json,
    get,
    inline_outer,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from matchlake.schemas import SEASON_KEY

_FILE_KEY = ("file_id", *SEASON_KEY)

# Match a field and its leading comma. Inside quotes, commas are literal and "" is an escaped quote.
_CSV_QUOTED_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_PATTERN = f',((?:"{_CSV_QUOTED_PATTERN}"?)?[^,]*+)'

# Capture either a JSON key and its colon, or the quotes around a string value.
_JSON_STRING_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_JSON_KEY_OR_QUOTES_PATTERN = (
    rf'("{_JSON_STRING_PATTERN}"\s*+:)|("){_JSON_STRING_PATTERN}("?)'
)


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        text = regexp_replace(field, rf'\A"({_CSV_QUOTED_PATTERN})"?', "$1")
        text = replace(text, lit('""'), lit('"'))
        return when(field.startswith('"'), text).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def read_saved_csv(
    files_df: DataFrame, file_name: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse all CSV files named ``file_name`` and return (valid records, malformed lines).

    ``columns`` are read as strings and resolved against each file's header, so layouts may differ.
    Empty fields and missing columns become null. Empty lines and repeated headers are skipped.
    """
    lines = array_remove(split(_body_without_bom(), r"\r?\n"), "")
    records_df = (
        files_df.where(col("file_name") == file_name)
        .select(*_FILE_KEY, lines.alias("lines"))
        .withColumn("header", parse_csv_line(get("lines", 0)))
        .select(*_FILE_KEY, "header", explode("lines").alias("line"))
        .withColumn("fields", parse_csv_line(col("line")))
    )
    is_well_formed = array_size("fields") == array_size("header")

    def extract_field(name: str) -> Column:
        position = array_position("header", name).cast("int")
        return nullif(get("fields", position - 1), lit("")).alias(name)

    valid_df = records_df.where(is_well_formed & (col("fields") != col("header")))
    reason = format_string(
        "%s fields, not %s", array_size("fields"), array_size("header")
    )
    return (
        valid_df.select(*_FILE_KEY, *map(extract_field, columns)),
        records_df.where(~is_well_formed).select(
            *_FILE_KEY, "line", reason.alias("reason")
        ),
    )


def read_saved_json(
    files_df: DataFrame, file_name: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Parse all JSON files named ``file_name`` and return (documents with ``doc_no``, rejected files).

    A valid file is one complete array of documents whose declared string fields hold JSON strings.
    ``from_json`` alone would accept a bare object and ignore trailing text, so the body is parsed inside
    an envelope. The envelope ends with the body's checksum, so the body cannot spoof that ending.
    """
    checksum = sha2("body", 256)

    def parse_with_envelope(body: Column, document_type: str) -> Column:
        envelope = from_json(
            concat(lit('{"arrays": ['), body, lit('], "seal": "'), checksum, lit('"}')),
            f"arrays ARRAY<ARRAY<{document_type}>>, seal STRING, damaged STRING",
            {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"},
        )
        return array(envelope)

    declared_schema = StructType.fromDDL(schema).simpleString()
    # Type check: any JSON value parses as STRING, but only strings parse as BINARY, and empty ones always do.
    binary_schema = re.sub(
        r"(?<!map<)(?<=[:<,])string(?=[,>])", "binary", declared_schema
    )
    blanked_body = regexp_replace(
        _body_without_bom(), _JSON_KEY_OR_QUOTES_PATTERN, "$1$2$3"
    )
    # Generators prevent per-field schema pruning, which would miss corruption in other fields.
    parsed_df = (
        files_df.where(col("file_name") == file_name)
        .select(
            *_FILE_KEY,
            "body",
            inline_outer(parse_with_envelope(_body_without_bom(), declared_schema)),
        )
        .withColumn(
            "typed", explode_outer(parse_with_envelope(blanked_body, binary_schema))
        )
    )
    documents = get("arrays", 0)
    is_valid = (
        (col("seal") == checksum)
        & coalesce("damaged", "typed.damaged").isNull()
        & (array_size("arrays") == 1)
        & forall(documents, lambda document: document.isNotNull())
    ).eqNullSafe(True)
    valid_df = parsed_df.where(is_valid).select(
        *_FILE_KEY, posexplode(documents).alias("at", "item")
    )
    reason = lit("not a complete array of documents").alias("reason")
    return (
        valid_df.select(*_FILE_KEY, (col("at") + 1).alias("doc_no"), "item.*"),
        parsed_df.where(~is_valid).select(*_FILE_KEY, "body", reason),
    )


def _body_without_bom() -> Column:
    return regexp_replace("body", "\\A\N{BYTE ORDER MARK}", "")
