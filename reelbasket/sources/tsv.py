"""Read and write UTF-8 TSV files with a header line and no quoting, escaping or trimming."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from reelbasket.functions.cells import NULL_MARKER
from reelbasket.functions.conditions import any_true, first_true_name
from reelbasket.model.specs import camel_case
from reelbasket.operators.frames import empty_frame, literal_frame
from reelbasket.operators.screening import ValidationResult
from reelbasket.runtime.session import get_size_setting_bytes
from reelbasket.sources import files

# Spark's CSV format always has a quote and an escape character. A line cannot contain a line
# break, so setting both to a carriage return disables them.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "quote": "\r",
    "escape": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_CONCURRENT_HEADER_READS = 16
_IDS_PER_TASK = 1 << 33
# These values only affect how lines are partitioned for parsing, never the parsed result.
_ESTIMATED_COMPRESSION_RATIO = 5
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_SKEW_FACTOR = 1.5
_LINES_PER_CHUNK = 128


class HeaderError(ValueError):
    """Raised when an expected column is missing or duplicated in a file's header."""


def read_text_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from every line as raw strings.

    Columns are resolved against each file's header by exact or camelCase name, so column order can
    differ between files. Empty and missing fields become null, extra fields are ignored, and the
    null marker is kept as a string. Raises :class:`HeaderError` before any data is read.
    """
    lines_df = _split_lines(spark, path)
    uris = lines_df.inputFiles()
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        headers = dict(zip(uris, pool.map(partial(files.first_line, spark), uris)))
    layouts = {
        uri: _get_column_positions(uri, header, columns)
        for uri, header in headers.items()
        if header is not None
    }
    if len(set(layouts.values())) > 1:
        # Safe to broadcast: one row per file, no more than Spark's own file listing holds.
        layout_rows = (
            {"uri": uri, "layout": layout} for uri, layout in layouts.items()
        )
        layouts_df = F.broadcast(
            literal_frame(spark, layout_rows, "uri string, layout array<int>")
        )
        lines_df, layout = lines_df.join(layouts_df, "uri"), F.col("layout")
    else:
        layout = next(iter(layouts.values()), range(len(columns)))
    values = (
        F.nullif(F.get("fields", layout[i]), F.lit("")) for i in range(len(columns))
    )
    return lines_df.select(*values).toDF(*columns)


def load_typed_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Bulk-load TSV files and cast fields to ``schema`` by position, ignoring header names.

    The null marker becomes null and empty strings are preserved. A line with the wrong field count
    or an unparsable value fails the job, even if the job only selects other columns.
    """
    fields = F.col("fields")
    error_conditions = {f"{len(schema)} fields expected": F.size(fields) != len(schema)}
    values = []
    for position, field in enumerate(schema):
        raw_value = F.nullif(F.get(fields, position), F.lit(NULL_MARKER))
        value = raw_value.try_cast(field.dataType)
        values.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            cast_failed = raw_value.isNotNull() & value.isNull()
            error_conditions[f"{field.name} is no {field.dataType.simpleString()}"] = (
                cast_failed
            )
    error = first_true_name(error_conditions)
    message = F.concat(
        F.lit(f"Cannot load {path}: "), error, F.lit(" in "), F.to_json(fields)
    )
    row = F.when(error.isNull(), F.struct(*values)).otherwise(F.raise_error(message))
    # The generator blocks column pruning and predicate pushdown, so every line is validated.
    return _split_lines(spark, path).select(F.inline(F.array(row)))


def validate_for_tsv(df: DataFrame) -> ValidationResult:
    """Reject rows containing a tab or line break, which unquoted TSV cannot represent."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return ValidationResult(
        df,
        {
            f"separator:{name}": _contains_separator(F.col(name))
            for name in string_columns
        },
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write TSV files with headers and booleans as 0/1. Rows must pass :func:`validate_for_tsv`."""
    df.select(*(_to_tsv_column(field) for field in df.schema)).write.options(
        **_VERBATIM_CSV_OPTIONS,
        sep="\t",
        comment="\n",
        nullValue=NULL_MARKER,
        emptyValue="",
    ).csv(path)


def _to_tsv_column(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        error = F.raise_error(
            f"Cannot write {field.name}: it holds a tab or a line break."
        )
        return (
            F.when(_contains_separator(value), error).otherwise(value).alias(field.name)
        )
    return value.cast("int") if isinstance(field.dataType, BooleanType) else value


def _contains_separator(text: Column) -> Column:
    return any_true(text.contains(separator) for separator in "\t\r\n")


def _get_column_positions(
    uri: str, header: str, columns: Sequence[str]
) -> tuple[int, ...]:
    """Return the position of each column in a file's header."""
    names, positions = header.split("\t"), []
    for column in columns:
        matches = [
            i for i, name in enumerate(names) if name in (column, camel_case(column))
        ]
        if len(matches) != 1:
            raise HeaderError(
                f"The header of {uri} names {column} {len(matches)} times, not once."
            )
        positions += matches
    return tuple(positions)


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``fields`` array and source file ``uri`` of every non-header line.

    Reads plain text because Spark's CSV source drops lines containing only tabs or spaces.
    """
    read_session = _new_single_split_session(
        spark, spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    raw_df = read_session.read.text(path)
    fields = F.split("value", "\t")
    is_oversized, n_partitions = _find_oversized_files(spark, path, raw_df.inputFiles())
    lines_df = _drop_header_lines(raw_df.filter(~is_oversized)).select(
        fields.alias("fields"), "uri"
    )
    if n_partitions:
        # Line numbers are stable across task retries, so the repartitioning is deterministic.
        chunk_id = F.expr(f"number DIV {_LINES_PER_CHUNK}")
        repartitioned_df = _drop_header_lines(raw_df.filter(is_oversized)).repartition(
            n_partitions, chunk_id
        )
        # The generator blocks predicate pushdown, which would move parsing back into the scan task.
        lines_df = lines_df.union(
            repartitioned_df.select(F.explode(F.array(fields)), "uri")
        )
    # The union rebinds the scan to the caller's session and is then optimised away.
    return empty_frame(spark, lines_df.schema).union(lines_df)


def _drop_header_lines(raw_df: DataFrame) -> DataFrame:
    numbered_df = raw_df.select(
        "value",
        F.monotonically_increasing_id().alias("number"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.input_file_name().alias("uri"),
    )
    return numbered_df.filter(
        (F.col("number") % _IDS_PER_TASK > 0) | (F.col("offset") > 0)
    )


def _find_oversized_files(
    spark: SparkSession, path: str, uris: list[str]
) -> tuple[Column, int]:
    """Return a predicate for files to repartition before parsing, and the partition count.

    A file is oversized if it is unsplittable and its estimated uncompressed size is well above the
    average input per core. Many similarly sized compressed files parallelise without a shuffle.
    """
    suffixes = {PurePosixPath(uri).suffix for uri in uris}
    unsplittable_suffixes = [
        suffix for suffix in suffixes if not files.is_splittable(spark, suffix)
    ]
    if not unsplittable_suffixes:
        return F.lit(False), 0

    def estimate_unsplittable_bytes(name_column: str, size_column: str) -> Column:
        is_unsplittable = any_true(
            F.col(name_column).endswith(suffix) for suffix in unsplittable_suffixes
        )
        return F.when(
            is_unsplittable, F.col(size_column) * _ESTIMATED_COMPRESSION_RATIO
        ).otherwise(0)

    files_df = spark.read.format("binaryFile").load(path)
    estimated_bytes = estimate_unsplittable_bytes("path", "length")
    total_bytes = (
        files_df.agg(F.sum(F.greatest(estimated_bytes, "length"))).first()[0] or 0
    )
    bytes_per_core = max(
        total_bytes / spark.sparkContext.defaultParallelism, _MIN_BYTES_PER_TASK
    )
    oversized_bytes = (
        files_df.filter(estimated_bytes > _MAX_SKEW_FACTOR * bytes_per_core)
        .agg(F.sum(estimated_bytes))
        .first()[0]
        or 0
    )
    bytes_per_task = min(
        bytes_per_core,
        get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    source_file_bytes = estimate_unsplittable_bytes(
        "_metadata.file_name", "_metadata.file_size"
    )
    return source_file_bytes > _MAX_SKEW_FACTOR * bytes_per_core, math.ceil(
        oversized_bytes / bytes_per_task
    )


@lru_cache(maxsize=8)
def _new_single_split_session(spark: SparkSession, split_bytes: str) -> SparkSession:
    """Copy the config to a new session, raising the file open cost so no task reads two files."""
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        try:
            read_session.conf.set(name, value)
        except AnalysisException as error:
            # After attaching to a running session, the config also lists unmodifiable settings.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    read_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    read_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    return read_session
