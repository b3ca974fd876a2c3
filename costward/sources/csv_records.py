"""Split large CSV files into records in parallel, allowing for line breaks in quoted fields.

Whether a block starts inside quotes cannot be determined from that block alone. Each line's ending
quote state is therefore computed for both start states, and a window over the file's blocks
resolves the actual one. Only the lines of multiline records are then shuffled and concatenated.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.operators.joins import Lookup
from costward.workspace import materialize_as_table, ship_package

_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}")?(?:[^",][^,]*)?,)*{_QUOTED_FIELD_PATTERN}$'
)
_BLOCK_KEY = ["uri", "block_start"]
_QUOTE_STATE_SCHEMA = (
    "uri string, block_start bigint, line_text string, place bigint,"
    " open_0 boolean, first_0 bigint, open_1 boolean, first_1 bigint"
)


def csv_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble CSV records from text lines tagged with ``uri`` and ``block_start``.

    Returns two DataFrames of non-empty ``record`` values: the file headers and the data records.
    """
    ship_package(lines.sparkSession)
    utf8_df = lines.withColumn("line_text", F.make_valid_utf8("line_text"))
    quote_states_df = materialize_as_table(
        utf8_df.mapInArrow(_scan_quote_states, _QUOTE_STATE_SCHEMA)
    )
    block_lookup = Lookup(_resolve_block_states(quote_states_df), _BLOCK_KEY)
    record_start = F.coalesce(_select_by_start_state("first"), "carried_first")
    resolved_df = block_lookup.attach_to(quote_states_df).withColumn(
        "first", record_start
    )
    # This filter is pushed down to the scan, so headers are found without reading later blocks.
    header_blocks_df = resolved_df.filter(
        F.col("block_start") <= _find_last_header_block(block_lookup.facts)
    )
    headers_df = header_blocks_df.filter("first = header_place")
    body_df = resolved_df.filter("first != header_place")
    is_single_line = (F.col("first") == F.col("place")) & ~_select_by_start_state(
        "open"
    )
    single_line_df = body_df.filter(is_single_line & _has_text()).select(
        _record(F.col("line_text"))
    )
    return _assemble_records(headers_df), single_line_df.union(
        _assemble_records(body_df.filter(~is_single_line))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))[
        "line_text"
    ]
    return (
        lines.groupBy("uri", "first")
        .agg(_record(F.array_join(sorted_lines, "\n")))
        .select("record")
    )


def _record(text: Column) -> Column:
    without_trailing_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    return without_trailing_cr.otherwise(text).alias("record")


def _find_last_header_block(blocks_df: DataFrame) -> int:
    """Return the start offset of the last block that contains part of any file's header."""
    continues_header = F.col("starts_inside") & (
        F.col("carried_first") == F.col("header_place")
    )
    header_blocks_df = blocks_df.filter(
        (F.col("header_place") >= F.col("block_start")) | continues_header
    )
    return header_blocks_df.agg(F.max("block_start")).first()[0] or 0


def _resolve_block_states(quote_states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state, carried-over record start and header position."""
    file_window = Window.partitionBy("uri").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_states_df = quote_states_df.groupBy(*_BLOCK_KEY).agg(
        *(F.max_by(name, "place").alias(name) for name in quote_states_df.columns[-4:]),
        F.min(F.when(_has_text(), F.col("place"))).alias("first_text"),
    )
    # A block either resets the quote state to a fixed value, or preserves or flips its start state.
    reset_count = F.count_if(F.col("open_0") == F.col("open_1")).over(file_window)
    flip_count = F.count_if("open_0").over(file_window.partitionBy("uri", "forced"))
    return (
        end_states_df.withColumn("forced", reset_count)
        .withColumn("ends_inside", flip_count % 2 == 1)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            F.max(_select_by_start_state("first"))
            .over(preceding_window)
            .alias("carried_first"),
            F.min("first_text").over(file_window).alias("header_place"),
        )
    )


def _select_by_start_state(prefix: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{prefix}_1")).otherwise(
        F.col(f"{prefix}_0")
    )


def _has_text() -> Column:
    return ~F.col("line_text").isin("", "\r")


def _scan_quote_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track quote state through each block for both start states: unquoted (0) and quoted (1).

    ``place`` is a line position that increases within a file. ``open`` is true if the line ends
    inside quotes. ``first`` is the position of the record's first line, or null if that line is in
    an earlier block.
    """
    current_key = None
    for batch in _split_batches_by_block(batches):
        if current_key != (
            block_key := (batch["uri"][0], batch["block_start"][0].as_py())
        ):
            current_key = block_key
            next_position = block_key[1]
            carried_states = [(False, -1), (True, -1)]
        positions = np.arange(
            next_position, next_position := next_position + len(batch)
        )
        opens, stays_open = _ends_in_quotes(batch["line_text"])
        flip_counts = np.cumsum(opens)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(batch)), -1)
        )
        columns = [*batch.columns, positions]
        for start_state, (was_open, prev_record_start) in enumerate(carried_states):
            flips_before_reset = np.where(
                last_reset < 0, was_open, (flip_counts - opens)[last_reset]
            )
            is_open = (flip_counts - flips_before_reset) % 2
            is_continuation = np.append(was_open, is_open[:-1])
            record_starts = np.maximum.accumulate(
                np.where(is_continuation, prev_record_start, positions)
            )
            carried_states[start_state] = (is_open[-1], record_starts[-1])
            columns += [is_open == 1, pa.array(record_starts, mask=record_starts < 0)]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _QUOTE_STATE_SCHEMA.split(",")]
        )


def _ends_in_quotes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that end inside quotes, for unquoted and quoted start states."""
    opens = np.zeros(len(lines), bool)
    stays_open = np.ones(len(lines), bool)
    has_quote = np.array(pc.match_substring_regex(lines, '"'))
    lines_with_quotes = lines.filter(has_quote)
    prefixed_lines = pc.binary_join_element_wise('"', lines_with_quotes, "")
    opens[has_quote] = pc.match_substring_regex(
        lines_with_quotes, _ENDS_IN_QUOTES_PATTERN
    )
    stays_open[has_quote] = pc.match_substring_regex(
        prefixed_lines, _ENDS_IN_QUOTES_PATTERN
    )
    return opens, stays_open


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
        )
        starts = [0, *np.flatnonzero(key_changed) + 1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
