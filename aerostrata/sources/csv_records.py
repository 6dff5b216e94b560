"""Distributed CSV record and field parsing, with the same results at any file size.

CRLF, LF and CR terminate a record in any combination, except inside a quoted field. Empty lines are skipped. A quote
opens a quoted field only as the field's first character and is literal elsewhere. This matches Python's ``csv``
module. Neither mode of Spark's CSV reader works here: one cannot split a file, and the other splits inside fields.

A task cannot know whether its file block starts inside a quoted field, but it can compute each line's final quote
state for both cases. A prefix scan composes these state transitions, first over the lines of each block and then
over the blocks of each file, giving every line the start byte offset of its record.

The scan needs each line's original terminator, and Spark does not report which of the three it split on. Files are
therefore split on LF only, or on commas if they contain long runs without an LF. A field starts after a comma just
as it does after a line terminator, so the same scan handles both.

Records and fields preserve their raw bytes, even if invalid UTF-8, so that text in other encodings can be detected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    format_string,
    is_valid_utf8,
    lag,
    last,
    lead,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substring,
    translate,
    when,
    zeroifnull,
)

from aerostrata.frames import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_with_metrics,
    store,
    materialize_with_metrics,
)
from aerostrata.operators.joins import lookup_join
from aerostrata.sources.files import is_hidden_file, escape_glob

# Maximum record size in bytes, above which the job fails. An unclosed quote turns the rest of a file into one record.
LONGEST_RECORD = 16 * 2**20

# Files with this many bytes between two LFs are split on commas, which is slower but yields the same records.
LONGEST_STRETCH = 4 * 2**20

_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"
_BOM_LENGTH = 3

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'

# Whether a line ends inside a quoted field, given that it starts outside one (opens) or inside one (stays).
_OPENS_QUOTE_SQL = rf"""contains(text, '"') AND text NOT RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' AS opens"""
_STAYS_QUOTED_SQL = rf"""NOT contains(text, '"') OR text NOT RLIKE r'\A{_QUOTED_TEXT_PATTERN}"[^,]*+(?:,{_FIELD_PATTERN})*+\z' AS stays"""

_FILE_BLOCK_EXPRS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS block",
)
_ROW_ID_SQL = "monotonically_increasing_id() AS row"


def _decode_latin1(text: str) -> str:
    return f"decode(binary({text}), 'ISO-8859-1')"


def _split_preserving_bytes(split_fn: Callable[[str], str], text: str) -> str:
    """Build SQL that splits ``text`` with ``split_fn``, preserving invalid UTF-8 bytes that a regex would replace."""
    bytewise_sql = f"transform({split_fn(_decode_latin1(text))}, bytes -> string(encode(bytes, 'ISO-8859-1')))"
    return f"if(is_valid_utf8({text}), {split_fn(text)}, {bytewise_sql})"


def _fields(record: str) -> str:
    fields = f"""regexp_extract_all(concat(',', {record}), ',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)')"""
    quoted_text = rf"""replace(regexp_extract(field, r'\A"({_QUOTED_TEXT_PATTERN})'), '""', '"')"""
    suffix = rf"""regexp_replace(field, r'\A"{_QUOTED_TEXT_PATTERN}"?', '')"""
    unquoted = f"""transform({fields}, field -> if(startswith(field, '"'), concat({quoted_text}, {suffix}), field))"""
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def _split_lines(text: str) -> str:
    return rf"regexp_extract_all({text}, r'[^\r\n]*+(?:\r?\n|\r)|[^\r\n]++', 0)"


def split_fields(record: str) -> Column:
    """Split a column of CSV records into unquoted fields. Text after a closing quote remains part of the field."""
    return expr(_split_preserving_bytes(_fields, record))


def recoded(record: str, encoding: str) -> Column:
    """Decode records that are not valid UTF-8 using a single-byte fallback ``encoding``, such as cp1252.

    Records containing a byte that is undefined in that encoding are left unchanged.
    """
    all_bytes = bytes(range(256))
    latin1_chars = all_bytes.decode("latin-1")
    target_chars = all_bytes.decode(encoding, "replace")
    if (
        len(target_chars) != len(latin1_chars)
        or target_chars[:128] != latin1_chars[:128]
    ):
        raise ValueError(f"{encoding} is not a single-byte extension of ASCII")
    decoded = translate(
        expr(_decode_latin1(record)), latin1_chars[128:], target_chars[128:]
    )
    keep_original = is_valid_utf8(record) | decoded.contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return when(keep_original, col(record)).otherwise(decoded)


def _scan_quote_state(pieces: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``opens`` and ``stays`` cumulative up to each chunk's ``end`` offset, the running total of ``size``.

    Each chunk preserves the quote state, toggles it, or resets it to a fixed value. The cumulative state is
    therefore the value of the last reset, XORed with the parity of the toggles since then.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd_toggles = expr("count_if(opens AND NOT stays)").over(running_window) % 2 == 1
    last_reset = last(
        expr("if(opens = stays, opens <> odd, null)"), ignorenulls=True
    ).over(running_window)
    state_cols = {
        "opens": expr("coalesce(settled, false) <> odd"),
        "stays": expr("coalesce(settled, true) <> odd"),
    }
    cumulative = pieces.withColumns(
        {"odd": odd_toggles, "end": F.sum("size").over(running_window)}
    )
    return (
        cumulative.withColumn("settled", last_reset)
        .withColumns(state_cols)
        .drop("odd", "settled")
    )


def _max_preceding(value: str, window: WindowSpec) -> Column:
    return F.max(expr(value)).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _read_delimited_chunks(
    separator: str, reader: DataFrameReader, location: str, paths: Sequence[str]
) -> DataFrame:
    """Read the files in the inclusive range ``paths`` as chunks delimited by ``separator``.

    Every chunk ends with the separator, even a final chunk that had none in the file.
    """
    raw = reader.text(
        escape_glob(location), lineSep=separator, recursiveFileLookup=True
    )
    in_range = raw.filter(col("_metadata.file_path").between(*paths))
    chunks = in_range.selectExpr(
        *_FILE_BLOCK_EXPRS, _ROW_ID_SQL, "_metadata.file_size AS file_size", "value"
    )
    return chunks.withColumn("value", concat("value", lit(separator)))


def _check_byte_counts(files: DataFrame, pieces: DataFrame) -> DataFrame:
    """Check whether each file's chunks match its ``content`` byte count (excluding CR and LF) and cover its size."""
    byte_counts = pieces.groupBy("file").agg(
        expr(r"sum(octet_length(replace(replace(value, '\r'), '\n'))) AS found"),
        expr(f"sum(octet_length(value)) + {_BOM_LENGTH} >= max(file_size) AS has_size"),
    )
    joined = files.select("file", "content").join(byte_counts, "file", "left")
    return joined.selectExpr(
        "file", "content", "content <=> found AS has_content", "has_size"
    )


def _read_chunks(files: DataFrame, location: str, paths: Sequence[str]) -> DataFrame:
    """Read ``files`` in full as small chunks, with a per-file ``ends_in_separator`` flag that is null if unknown.

    Splitting on LF skips oversized lines without buffering them. Byte counts identify the affected files,
    which are reread and split on commas.
    """
    spark = files.sparkSession
    lf_chunks = _read_delimited_chunks(
        "\n", spark.read.option(_MAX_LINE_LENGTH_KEY, LONGEST_STRETCH), location, paths
    )
    checks, (file_count, incomplete_count, *incomplete_range) = checkpoint_with_metrics(
        _check_byte_counts(files, lf_chunks).withColumn(
            "is_short", expr("NOT (has_content AND has_size)")
        ),
        "count(*)",
        *(
            f"{agg_name}(if(is_short, file, null))"
            for agg_name in ("count", "min", "max")
        ),
    )
    complete_files = checks.filter("NOT is_short").selectExpr(
        "file", "boolean(null) AS ends_in_separator"
    )
    chunks = lookup_join(
        lf_chunks,
        complete_files,
        ["file"],
        ["block"],
        count=file_count - incomplete_count,
    )
    if not incomplete_count:
        return chunks
    comma_chunks = _read_delimited_chunks(",", spark.read, location, incomplete_range)
    endings = _check_byte_counts(checks.filter("is_short"), comma_chunks).selectExpr(
        "file", "has_content AS ends_in_separator"
    )
    return chunks.unionByName(
        lookup_join(
            comma_chunks,
            checkpoint(endings),
            ["file"],
            ["block"],
            count=incomplete_count,
        )
    )


def _scan_lines(pieces: DataFrame) -> DataFrame:
    """Split chunks into lines, keeping terminators, and find each line's record start offset within its block.

    Offsets are computed for both initial quote states of the block. A line split on commas spans several rows,
    all but the last of which are flagged ``is_partial``.
    """
    is_multiline_sql = r"contains(replace(value, '\r\n'), '\r') OR endswith(value, ',') AND contains(value, '\n')"
    split_sql = f"if({is_multiline_sql}, {_split_preserving_bytes(_split_lines, 'value')}, array(value))"
    lines = pieces.selectExpr(
        "* EXCEPT (value)", f"posexplode({split_sql}) AS (part, text)"
    )
    lines = lines.withColumn("is_partial", col("text").endswith(","))
    block_window = Window.partitionBy("file", "block").orderBy("row", "part")
    boundary_cols = {
        "start_outside": _max_preceding(
            "if(opens OR is_partial, null, end)", block_window
        ),
        "start_inside": _max_preceding(
            "if(stays OR is_partial, null, end)", block_window
        ),
        "is_last": lead("size").over(block_window).isNull(),
    }
    scanned = _scan_quote_state(
        lines.selectExpr(
            "*", "octet_length(text) AS size", _OPENS_QUOTE_SQL, _STAYS_QUOTED_SQL
        ),
        block_window,
    )
    return store(scanned.withColumns(boundary_cols).drop("row", "part"), "csv-scan")


def _compute_block_start_states(last_lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``entered``), byte offset, and the offset of its in-progress record."""
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = _scan_quote_state(
        last_lines.withColumn("size", col("end")).drop("text"), file_window
    )
    states = blocks.withColumns(
        {
            "entered": lag("opens", 1, False).over(file_window),
            "base": expr("end - size"),
        }
    )
    record_start = _max_preceding(
        "if(opens OR is_partial, base + if(entered, start_inside, start_outside), end)",
        file_window,
    )
    return states.select(
        "file", "block", "entered", "base", zeroifnull(record_start).alias("carried")
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple ``lines`` or have an unclosed quote at the end of the file."""
    error_message = format_string(
        "%s has a quote that is not closed in the record at byte %d", "file", "start"
    )
    offset = when(
        expr(f"offset - start > {LONGEST_RECORD}"), raise_error(error_message)
    ).otherwise(col("offset"))
    fragments = sort_array(
        collect_list(struct(offset.alias("offset"), "text", "had_separator", "goes_on"))
    )
    last_fragment = element_at("pieces", -1)
    text = array_join("pieces.text", "")
    without_separator = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    record = when(
        last_fragment["goes_on"] & ~last_fragment["had_separator"], without_separator
    ).otherwise(text)
    return (
        lines.groupBy("file", "start")
        .agg(fragments.alias("pieces"))
        .select("file", "start", record.alias("text"))
    )


def _stitched(pieces: DataFrame) -> DataFrame:
    """Reassemble the records of files with multiline fields, using each record's start byte offset as its ``row``."""
    scanned = _scan_lines(pieces)
    blocks, block_count = checkpoint_and_count(
        _compute_block_start_states(scanned.filter("is_last"))
    )
    lines = lookup_join(
        scanned, blocks, ["file", "block"], ["end"], count=block_count
    ).selectExpr(
        "file",
        "coalesce(base + if(entered, start_inside, start_outside), carried) AS start",
        "base + end - size AS offset",
        f"coalesce(ends_in_separator, file_size - base - end IN (0, {_BOM_LENGTH})) AS had_separator",
        "is_partial OR if(entered, stays, opens) AS goes_on",
        r"if(goes_on, text, substring_index(substring_index(text, '\n', 1), '\r', 1)) AS text",
    )
    is_complete = expr("offset = start AND NOT goes_on")
    records = (
        lines.filter(is_complete)
        .select("file", "start", "text")
        .union(_assemble_multiline_records(lines.filter(~is_complete)))
    )
    return store(
        records.filter("text <> ''").selectExpr(
            "file", "0L AS block", "start AS row", "text"
        ),
        "csv-records",
    )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read every record under ``location`` as ``text``; ``block`` and ``row`` give the order within each ``file``.

    Lines are materialized to the shared folder on read so that all downstream steps see the same snapshot. The
    prefix scan runs only on files in which a line leaves a quote open. ``location`` is a literal path, never a
    glob. Hidden files in a folder are skipped, and passing one directly raises an error.
    """
    if is_hidden_file(spark, location):
        raise ValueError(
            f"Spark reads no file whose name begins with an underscore or a dot: {location}"
        )
    raw_lines = spark.read.text(escape_glob(location), recursiveFileLookup=True).filter(
        "value <> ''"
    )
    lines, (min_path, max_path) = materialize_with_metrics(
        raw_lines.selectExpr(
            *_FILE_BLOCK_EXPRS, _ROW_ID_SQL, "value AS text"
        ).selectExpr("*", _OPENS_QUOTE_SQL),
        "csv-lines",
        "min(if(opens, file, null))",
        "max(if(opens, file, null))",
    )
    if min_path is None:
        return lines.drop("opens")
    file_stats = lines.groupBy("file").agg(
        F.sum(octet_length("text")).alias("content"), bool_or("opens").alias("opens")
    )
    multiline_files, file_count = checkpoint_and_count(
        file_stats.filter("opens").drop("opens")
    )
    single_line_records = lookup_join(
        lines.drop("opens"),
        multiline_files.select("file"),
        ["file"],
        ["block"],
        "left_anti",
        file_count,
    )
    return single_line_records.union(
        _stitched(_read_chunks(multiline_files, location, (min_path, max_path)))
    )
