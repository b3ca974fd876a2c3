"""Detect uploads with identical lines in the same order, without collecting a file in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costward.operators.joins import Lookup
from costward.workspace import materialize

# Line numbers are unique within a file, so a block of this many bits has at most 65,536 lines.
_BLOCK_BITS = 16
_HEX_DIGITS_PER_WORD = 16


def find_duplicate_files(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return uploads of at least two lines that duplicate an earlier upload.

    Adds ``line_count`` and ``original_file_id``, the earliest identical upload. A cheap,
    order-independent checksum rules out most files. Only the remaining candidates have their lines
    numbered and hashed with SHA-256. Each file is then joined to its group's original, so the cost
    is linear in the number of duplicates.
    """
    checksums = materialize(
        lines.groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("line_text")).alias("checksum"),
        )
        .filter(F.col("line_count") >= 2)
        .join(uploads, "file_id", "left_semi")
    )
    duplicate_checksums = (
        checksums.groupBy("line_count", "checksum").count().filter(F.col("count") > 1)
    )
    candidates = Lookup(duplicate_checksums, ["line_count", "checksum"]).attach_to(
        checksums, "left_semi"
    )
    candidate_lines = Lookup(candidates.select("file_id"), ["file_id"]).attach_to(
        lines, "left_semi"
    )

    files = materialize(uploads.join(_content_digests(candidate_lines), "file_id"))
    earliest_id = F.min(F.struct("uploaded_at", "file_id"))["file_id"]
    originals = files.groupBy("line_count", "digest").agg(
        earliest_id.alias("original_file_id")
    )
    return (
        Lookup(originals, ["line_count", "digest"])
        .attach_to(files)
        .filter(F.col("file_id") != F.col("original_file_id"))
        .drop("digest")
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Hash each line with its position and sum the 256-bit hashes word by word for each file."""
    text_hashes = lines.select(
        "file_id", "line_no", F.sha2("line_text", 256).alias("text_hash")
    )
    line_hashes = _with_positions(text_hashes).withColumn(
        "line_hash", F.sha2(F.concat_ws(":", "position", "text_hash"), 256)
    )
    words = [
        F.conv(F.substring("line_hash", start, _HEX_DIGITS_PER_WORD), 16, 10).cast(
            "decimal(28,0)"
        )
        for start in range(1, 65, _HEX_DIGITS_PER_WORD)
    ]
    return line_hashes.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.concat_ws(":", *map(F.sum, words)).alias("digest"),
    )


def _with_positions(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based ``position`` in its file, without the gaps in ``line_no``."""
    lines_with_block = lines.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
    file_window = Window.partitionBy("file_id").orderBy("block")
    lines_before = (F.sum("count").over(file_window) - F.col("count")).alias(
        "lines_before"
    )
    block_offsets = (
        lines_with_block.groupBy("file_id", "block")
        .count()
        .select("file_id", "block", lines_before)
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("file_id", "block").orderBy("line_no")
    )
    return (
        Lookup(block_offsets, ["file_id", "block"])
        .attach_to(lines_with_block)
        .withColumn("position", F.col("lines_before") + position_in_block)
    )
