"""Read and parse the collectors' CSV log files.

Spark's CSV source is unsuitable: it applies one column order to all files, rewrites CRLF inside
quoted payloads (whose length is audited), and reads each file in a single task in multiline mode.
The files are therefore read as text and parsed with Spark expressions.

Each line is one record, unless it has an odd number of quotes and ends inside a quoted field. In
that case the record continues through the next line with an odd number of quotes. A quote in the
middle of a field does not start a quoted field. If the field is never closed, each line from the
opening one onward becomes a separate record flagged as ``unclosed``. Empty records are skipped, and
the first non-empty record is the header. These rules apply regardless of file size.

By default, record length is limited only by Spark's maximum value size. If two distant stray quotes
are more likely than a huge payload, lower ``max_record_bytes`` to also flag the lines between them
as ``unclosed``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.parsing import parse_as
from vigilog.relational.columns import compute_once, create_values_df
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import LOG_COLUMN_TYPES, LOG_HEADERS, STRING
from vigilog.session import derive_session
from vigilog.sources import quoted_lines
from vigilog.workspace import get_num_partitions

# Strings that collectors use to represent null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")
MAX_WHOLE_FILE_BYTES = 32 * 2**20
# Just under the JVM's maximum array size, which also limits the size of a row.
MAX_RECORD_BYTES = 2**31 - 2**20

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|zstd|lz4|snappy|deflate)\z"
_ASSUMED_COMPRESSION_RATIO = 16

# Possessive quantifiers avoid backtracking, so long fields cannot overflow the stack.
_QUOTED_PATTERN = r'"[^"\n]*+"'
_EVEN_QUOTES_LINE_PATTERN = rf'[^"\n]*+(?:{_QUOTED_PATTERN}[^"\n]*+)*+'
_ODD_QUOTES_LINE_PATTERN = rf'{_EVEN_QUOTES_LINE_PATTERN}"[^"\n]*+'
_OPENING_LINE_PATTERN = rf'(?={_ODD_QUOTES_LINE_PATTERN})(?:(?:{_QUOTED_PATTERN})*+(?!")[^,\n]*+,)*+(?:{_QUOTED_PATTERN})*+"[^"\n]*+'
_UNCLOSED_RECORD_PATTERN = (
    rf"\A{_OPENING_LINE_PATTERN}(?:\n{_EVEN_QUOTES_LINE_PATTERN})*+\z"
)
_RECORD_PATTERN = (
    rf"{_OPENING_LINE_PATTERN}(?:\n{_EVEN_QUOTES_LINE_PATTERN})*+[^\n]*+|[^\n]++"
)
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_header_names(first_record: Column) -> Column:
    return F.transform(_split_fields(first_record), _unquote)


def _with_header_layout(rows: DataFrame, first_record: Column) -> DataFrame:
    """Add the header's ``n_fields`` and the ``positions`` of the log columns (-1 if missing)."""
    header = F.col("_header")
    expected_headers = F.lit(list(LOG_HEADERS.values()))
    positions = F.transform(
        expected_headers, lambda name: F.array_position(header, name).cast("int") - 1
    )
    return (
        rows.withColumn("_header", _parse_header_names(first_record))
        .withColumns({"n_fields": F.array_size(header), "positions": positions})
        .drop("_header")
    )


def split_into_records(
    contents_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Explode file ``content`` into one row per ``record``, with ``unclosed`` and the header layout.

    A file without records produces one row with a null record.
    """

    def match_to_records(match: Column, position: Column) -> Column:
        def build_record(text: Column, unclosed: bool) -> Column:
            record = _strip_carriage_return(text)
            return F.struct(record.alias("record"), F.lit(unclosed).alias("unclosed"))

        too_long = (F.octet_length(match) > max_record_bytes) & match.contains("\n")
        lines = F.transform(F.split(match, "\n"), lambda line: build_record(line, True))
        is_last = position == F.size("_matches") - 1
        unclosed = too_long | (is_last & match.rlike(_UNCLOSED_RECORD_PATTERN))
        return F.when(unclosed, lines).otherwise(F.array(build_record(match, False)))

    matches = F.regexp_extract_all(
        _strip_bom(F.col("content")), F.lit(_RECORD_PATTERN), 0
    )
    non_empty = F.filter(
        F.flatten(F.transform("_matches", match_to_records)),
        lambda r: r["record"] != "",
    )
    records = F.col("_records")
    return (
        contents_df.withColumn("_matches", matches)
        .withColumn("_records", non_empty)
        .transform(_with_header_layout, F.get(records, 0)["record"])
        .select("*", F.inline_outer(F.slice(records, 2, F.size(records))))
        .drop("content", "_matches", "_records")
    )


def read_records(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all files at or under ``path`` into records, in the format of :func:`split_into_records`.

    Files up to ``whole_file_bytes`` are read whole and split without a shuffle. Larger files are
    read line by line, in blocks unless they are compressed. Both paths produce the same records.
    """
    size_factor = F.when(
        F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN),
        _ASSUMED_COMPRESSION_RATIO,
    )
    is_small = (
        F.col("_metadata.file_size") * size_factor.otherwise(1) <= whole_file_bytes
    )
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    contents_df = files_df.where(is_small).selectExpr(
        "_metadata.file_path", "value AS content"
    )
    records_df = split_into_records(contents_df, max_record_bytes)
    if get_num_partitions(files_df.where(~is_small)) == 0:
        return records_df
    lines_df = _get_fixed_split_session(spark).read.text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return records_df.unionByName(
        _split_large_files(lines_df.where(~is_small), max_record_bytes)
    )


def find_missing_headers(
    spark: SparkSession, path: str, expected_headers: Collection[str]
) -> set[str]:
    """Return the ``expected_headers`` that are missing from every file at ``path``.

    The first file usually contains all of them, in which case no other file is opened.
    """

    def find_missing(headers_df: DataFrame) -> set[str]:
        names = F.array_intersect(
            _parse_header_names(F.col("value")), F.lit(list(expected_headers))
        )
        found_headers = headers_df.select(F.explode(names)).distinct().collect()
        return set(expected_headers) - {name for (name,) in found_headers}

    if not expected_headers:
        return set()
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = lines_df.where(
        (F.col("_metadata.file_block_start") == 0) & (F.col("value") != "")
    )
    if not find_missing(create_values_df(spark, "value", lines_df.first() or [""])):
        return set()
    return find_missing(
        lines_df.select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("order"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "order").alias("value"))
    )


def _get_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Return a session whose file splits are stable across scans, even if the executor count changes."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return derive_session(spark, {conf_key: min_partitions})


def _split_large_files(text_df: DataFrame, max_record_bytes: int) -> DataFrame:
    value = F.col("value")
    has_odd_quotes = value.contains('"') & value.rlike(rf"\A{_ODD_QUOTES_LINE_PATTERN}")
    lines_df = text_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        value.cast("binary").alias("text"),
        F.when(has_odd_quotes, value.rlike(rf"\A{_OPENING_LINE_PATTERN}")).alias(
            "flips"
        ),
    )
    blocks_df = quoted_lines.summarize_blocks(lines_df)
    record = _strip_carriage_return(F.col("text").cast("string"))
    records_df = quoted_lines.assemble_records(
        lines_df, blocks_df, max_record_bytes
    ).withColumn("record", record)
    records_df = records_df.where(F.col("record") != "")

    first_lines_df = blocks_df.select("file_path", "block", "first_filled.*").dropna(
        subset="line"
    )
    headers_df = _first_line_per_file(first_lines_df)
    if not headers_df.where("flips").isEmpty():
        # A multiline header is only available after lines have been assembled into records.
        headers_df = _first_line_per_file(records_df)
    layouts_df = _with_header_layout(headers_df, record).select(
        "file_path", F.col("line").alias("header_line"), "n_fields", "positions"
    )
    return (
        LookupTable.stored(layouts_df)
        .attach(records_df, ["file_path"], spread_by=["line"])
        .where(F.col("line") != F.col("header_line"))
        .drop("block", "line", "text", "header_line")
    )


def _first_line_per_file(lines_df: DataFrame) -> DataFrame:
    first_line = F.min_by(F.struct(lines_df.columns), F.struct("block", "line"))
    return (
        lines_df.groupBy("file_path").agg(first_line.alias("first")).select("first.*")
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse records into the typed log columns, mapping fields by each file's own header.

    Missing columns become null and unknown columns are ignored. ``reason`` is set when a record is
    unclosed or its field count differs from the header's. ``n_bad_values`` counts the values that
    became null because they could not be parsed.
    """
    fields, texts = F.col("_fields"), F.col("_texts")
    ordered_fields = F.transform("positions", lambda position: F.get(fields, position))
    cleaned = F.transform(
        F.transform(ordered_fields, _unquote),
        lambda t: F.when(~t.isin(*NULL_TOKENS), t),
    )

    parsed_cols, n_bad_values = {}, F.lit(0)
    for index, (name, data_type) in enumerate(LOG_COLUMN_TYPES.items()):
        parsed_cols[name] = parse_as(texts[index], data_type)
        if data_type != STRING:
            n_bad_values += (
                texts[index].isNotNull() & parsed_cols[name].isNull()
            ).cast("int")

    field_count_diff = F.array_size(fields) - F.col("n_fields")
    reject_reason = (
        F.when(F.col("unclosed"), "unclosed_quote")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    return (
        compute_once(records_df, _fields=_split_fields(F.col("record")))
        .transform(compute_once, _texts=cleaned)
        .withColumns(
            {**parsed_cols, "reason": reject_reason, "n_bad_values": n_bad_values}
        )
        .drop("_fields", "_texts")
    )


def is_accepted() -> Column:
    """Return a predicate for :func:`parse_records` rows that are complete, with the right field count."""
    return F.col("record").isNotNull() & F.col("reason").isNull()
