"""Read CSV files from a landing folder as one row per record.

Narratives contain quoted newlines, so a line is a continuation if a quote is open before it and
is closed on that line or later. Three rules based on well-formed CSV keep a malformed record from
corrupting the rest of its file. A stray quote in the middle of a word, as in 5" dent, is ignored.
Inside a quoted field, a quote is either doubled or ends the field, so a line whose first quote does
neither is an *anchor*: a resynchronization point that always starts a record. A quote that is still
open at an anchor or at the end of the file is unterminated and does not join any lines.

Spark's multi-line CSV reader processes each file in a single task, regardless of size. This module
instead reads files as lines, in blocks of the usual split size. Each block is scanned
independently, and a one-row summary per block propagates the quote state across the file.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from claimsift.sources.filesystem import get_path_depth, find_paths_by_name
from claimsift.sources.scratch import materialize

log = logging.getLogger(__name__)

_COUNTED_QUOTE_PATTERN = r'"(?:(?<![^",\n]")|(?![^",\r\n]))'
_ANCHOR_PATTERN = r'\A[^"]*+"[^",\r]'
_BLOCK_KEYS = ["path", "block"]


def skipped_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List files and folders skipped because their names mark them as hidden or incomplete."""
    hidden_paths = find_paths_by_name(spark, landing_dir, "{_*,.*,*._COPYING_}")

    def is_skipped(name: str) -> bool:
        is_metadata = name == "_SUCCESS" or name.endswith(".crc")
        return not is_metadata and not (name.startswith("_") and "=" in name)

    return [path for path in hidden_paths if is_skipped(path.rpartition("/")[2])]


def has_records(spark: SparkSession, landing_dir: str) -> bool:
    """Return whether any file under ``landing_dir`` contains at least one line."""
    return not spark.read.text(landing_dir, recursiveFileLookup=True).isEmpty()


def read_records(
    spark: SparkSession,
    landing_dir: str,
    file_name_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read the records of all files under ``landing_dir``, including headers.

    Columns: ``file_name`` (the relative path), ``record_no`` (1 is the header), ``uploaded_at``
    (the file modification time) and ``record_text``. A byte-order mark is stripped. Any
    ``skipped_files`` are logged.

    For multipart uploads, ``file_name_fn`` derives the upload's name from a part's path. Parts with
    the same name are read as one file, in path order. Each part must end on a line boundary.
    """
    for path in skipped_files(spark, landing_dir):
        log.warning(
            "%s is not read, because its name marks it as hidden or unfinished", path
        )
    metadata = col("_metadata")
    lines = spark.read.text(landing_dir, recursiveFileLookup=True, lineSep="\n").select(
        metadata.file_path.alias("path"),
        metadata.file_modification_time.cast("timestamp_ntz").alias("uploaded_at"),
        metadata.file_block_start.alias("block"),
        col("value").alias("text"),
    )
    # Materialize the lines to keep block boundaries stable. A second scan could split the files
    # differently, because the split size depends on the current number of executors.
    scanned_lines = materialize(_scan_blocks(lines), "lines")
    path = _to_relative_path(get_path_depth(spark, landing_dir))
    blocks = _build_block_contexts(
        scanned_lines, path if file_name_fn is None else file_name_fn(path)
    )

    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return _assemble_records(scanned_lines.join(blocks, _BLOCK_KEYS)).select(
        "file_name", "record_no", "uploaded_at", text_without_cr.alias("record_text")
    )


def _to_relative_path(depth: int) -> Column:
    """Decode the URL in ``path`` to a plain path, dropping its first ``depth`` components."""
    encoded_path = regexp_replace(
        "path", f"^[^:]+:(//[^/]*)?(/[^/]+){{0,{depth}}}/", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _build_cumulative_window(
    partition_by: list[str], *order_by: Column | str, last: int = 0
) -> WindowSpec:
    window = Window.partitionBy(partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, last)


def _count_quotes_since_anchor(window: WindowSpec) -> Column:
    """Count quotes from the latest anchor, or the partition start, through the current row."""
    running_total = F.sum("quotes").over(window)
    total_before_anchor = when(col("anchor"), running_total - col("quotes")).otherwise(
        0
    )
    return running_total - F.max(total_before_anchor).over(window)


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Flag each block's continuation lines for both initial states: outside and inside quotes.

    ``closes`` indicates whether a quote that is open before a line is eventually closed. It is null
    in the block's *tail* (after the last anchor or line with an odd quote count), where the result
    depends on later blocks.
    """
    line_columns = {
        "line": monotonically_increasing_id(),
        "quotes": regexp_count("text", lit(_COUNTED_QUOTE_PATTERN)),
        "anchor": col("text").rlike(_ANCHOR_PATTERN),
    }
    window = _build_cumulative_window(_BLOCK_KEYS, "line")
    reverse_window = _build_cumulative_window(_BLOCK_KEYS, desc("line"))
    closes_on_line = when(col("anchor"), False).when(col("quotes") % 2 == 1, True)
    state_columns = {
        "open_quotes": _count_quotes_since_anchor(window),
        "anchored": F.max("anchor").over(window),
    }
    is_quote_open = (col("open_quotes") - col("quotes")) % 2 == 1
    has_closing_quote = col("closes").eqNullSafe(True)
    continuation_columns = {
        "continues_if_outside": has_closing_quote & is_quote_open,
        "continues_if_inside": has_closing_quote & (is_quote_open == col("anchored")),
    }
    count_columns = {
        "starts_if_outside": count_if(~col("continues_if_outside")).over(window),
        "starts_if_inside": count_if(~col("continues_if_inside")).over(window),
        "tail_lines": count_if(col("closes").isNull()).over(window),
    }
    return (
        lines.withColumns(line_columns)
        .withColumn(
            "closes", F.last(closes_on_line, ignorenulls=True).over(reverse_window)
        )
        .withColumns(state_columns)
        .withColumns(continuation_columns)
        .withColumns(count_columns)
    )


def _select_by_quote_state(prefix: str) -> Column:
    if_inside = col(f"{prefix}_if_inside")
    if_outside = col(f"{prefix}_if_outside")
    return when(col("begins_inside"), if_inside).otherwise(if_outside)


def _count_continuing_tail_lines() -> Column:
    return when(col("tail_continues"), col("tail_lines")).otherwise(0)


def _count_record_starts() -> Column:
    return _select_by_quote_state("starts") - _count_continuing_tail_lines()


def _build_block_contexts(lines: DataFrame, file_name: Column) -> DataFrame:
    """Return each block's ``file_name``, boundary quote state and record offset within the file."""
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        F.max("anchor").alias("anchor"),
        max_by("open_quotes", "line").alias("quotes"),
        min_by("closes", "line").alias("closes"),
        *(
            F.max(name).alias(name)
            for name in ("starts_if_outside", "starts_if_inside")
        ),
        F.max("tail_lines").alias("tail_lines"),
    )
    window, preceding_window = (
        _build_cumulative_window(["file_name"], *_BLOCK_KEYS, last=last)
        for last in (0, -1)
    )
    following_window = _build_cumulative_window(
        ["file_name"], *map(desc, _BLOCK_KEYS), last=-1
    )
    context_columns = {
        "begins_inside": F.last("ends_inside").over(preceding_window),
        "tail_continues": col("ends_inside")
        & F.last("closes", ignorenulls=True).over(following_window),
    }
    return (
        blocks.withColumn("file_name", file_name)
        .withColumn("ends_inside", _count_quotes_since_anchor(window) % 2 == 1)
        .withColumns(context_columns)
        .withColumn(
            "records_before",
            zeroifnull(F.sum(_count_record_starts()).over(preceding_window)),
        )
        .select(*_BLOCK_KEYS, "file_name", *context_columns, "records_before")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per record. Only multi-line records need another shuffle."""
    numbered_lines = lines.withColumn(
        "record_no", col("records_before") + _count_record_starts()
    )
    is_continuation = _select_by_quote_state("continues") | (
        _count_continuing_tail_lines() > 0
    )
    is_multiline = is_continuation | (col("quotes") % 2 == 1)
    line_texts = sort_array(collect_list(struct(*_BLOCK_KEYS, "line", "text")))["text"]
    multiline_records = (
        numbered_lines.filter(is_multiline)
        .groupBy("file_name", "record_no")
        .agg(
            F.max("uploaded_at").alias("uploaded_at"),
            array_join(line_texts, "\n").alias("text"),
        )
    )
    return (
        numbered_lines.filter(~is_multiline)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
