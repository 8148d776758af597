"""Database-style integrity constraints, implemented as Spark checks.

Lengths are measured in code points. As in SQL, a null passes every rule except ``not_null``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.conditions import any_true
from reelbasket.model.specs import Field, Table
from reelbasket.operators.foreign_keys import (
    partition_by_parent,
    is_orphan,
    mark_orphans,
    stage_for_lookups,
)
from reelbasket.operators.screening import ValidationResult, ValidationSplit
from reelbasket.runtime.staging import StagedFrame, stage


def field_violations(field: Field, value: Column) -> dict[str, Column]:
    """Map each rule declared by ``field`` to the condition under which ``value`` violates it."""
    violations = {}
    if field.required:
        violations["not_null"] = value.isNull()
    if field.max_length is not None:
        violations["max_length"] = F.length(value) > field.max_length
    out_of_range = []
    if field.minimum is not None:
        out_of_range.append(value < field.minimum)
    if field.maximum is not None:
        out_of_range.append(value > field.maximum)
    if out_of_range:
        violations["range"] = any_true(out_of_range)
    return violations


def column_violations(fields: Iterable[Field]) -> dict[str, Column]:
    """Return violation conditions for typed columns, keyed like ``max_length:primary_title``."""
    return {
        f"{rule}:{field.name}": condition
        for field in fields
        for rule, condition in field_violations(field, F.col(field.name)).items()
    }


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``n_rows``."""
    has_null_key = any_true(F.col(column).isNull() for column in key)
    counts = df.groupBy(*key).agg(F.count("*").alias("n_rows"))
    return counts.filter((F.col("n_rows") > 1) | has_null_key)


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast ``fields``, and add an ``accepted`` flag for rows that meet their constraints.

    Missing columns are filled with their defaults. Explicit nulls are preserved.
    """
    defaults = {f.name: F.lit(f.default) for f in fields if f.name not in df.columns}
    conformed = df.withColumns(defaults).select(
        *(F.col(field.name).cast(field.data_type) for field in fields)
    )
    return conformed.withColumn(
        "accepted", ~any_true(column_violations(fields).values())
    )


def validate_rows(
    df: DataFrame, table: Table, parent_keys: Mapping[str, StagedFrame]
) -> ValidationResult:
    """Validate rows against the row-level constraints of ``table``: all except the primary key.

    ``parent_keys`` holds the key set of each referenced table.
    """
    parents = _parents_by_column(table, parent_keys)
    violations = column_violations(table.fields)
    violations.update(
        {f"foreign_key:{column}": is_orphan(column) for column in parents}
    )
    flagged = mark_orphans(df, parents)
    return ValidationResult(
        flagged, violations, accepted_as=table.columns, rejected_as=table.columns
    )


def validate_table(
    input_df: DataFrame, table: Table, parent_keys: Mapping[str, StagedFrame]
) -> ValidationResult:
    """Deduplicate the input rows and validate them against every constraint of ``table``.

    Conflicting rows with the same primary key are all rejected, since there is no ordering that
    could determine which one is correct.
    """
    df = input_df.select(*table.columns)
    if len(table.key) == len(table.fields):
        parents = _parents_by_column(table, parent_keys)
        df = stage_for_lookups(_deduplicate_bridge_rows(df, table, parents), parents)
        return validate_rows(df, table, parent_keys)
    staged = stage(df.distinct())
    result = validate_rows(staged.frame, table, parent_keys)
    key_violations = stage(find_key_violations(staged.frame, table.key)).lookup
    return replace(
        result,
        rows=result.rows.join(key_violations, list(table.key), "left"),
        faults={
            **result.faults,
            _primary_key_check_name(table): F.col("n_rows").isNotNull(),
        },
    )


def split_valid_invalid(
    input_df: DataFrame, table: Table, parent_keys: Mapping[str, StagedFrame]
) -> ValidationSplit:
    """Return the accepted and rejected rows of :func:`validate_table`, ready to be written.

    When the key covers every column, duplicate rows validate identically. They are then validated
    first and deduplicated afterwards, so each row is shuffled only once across both outputs.
    """
    if len(table.key) < len(table.fields):
        result = validate_table(input_df, table, parent_keys)
        return ValidationSplit(result.accepted, result.rejected)
    parents = _parents_by_column(table, parent_keys)
    df = stage_for_lookups(input_df.select(*table.columns), parents)
    result = validate_rows(df, table, parent_keys)
    return ValidationSplit(
        _deduplicate_bridge_rows(result.accepted, table, parents),
        result.rejected.distinct(),
    )


def audit_table(
    stored_df: DataFrame, table: Table, parent_keys: Mapping[str, StagedFrame]
) -> DataFrame:
    """Count the checked and failed rows per ``check_name``, including duplicates."""
    n_rows = F.col("n_rows")
    violates_key = (n_rows > 1) | any_true(F.isnull(column) for column in table.key)
    key_counts = stored_df.groupBy(*table.key).agg(F.count("*").alias("n_rows"))
    key_summary = key_counts.agg(
        F.lit(_primary_key_check_name(table)).alias("check_name"),
        F.zeroifnull(F.sum(n_rows)).alias("n_checked"),
        F.zeroifnull(F.sum(F.when(violates_key, n_rows))).alias("n_failed"),
    )
    return (
        validate_rows(stored_df, table, parent_keys)
        .fault_counts()
        .unionByName(key_summary)
    )


def _deduplicate_bridge_rows(
    df: DataFrame, table: Table, parents: Mapping[str, StagedFrame]
) -> DataFrame:
    """Deduplicate a key-only table and sort it within partitions for better compression."""
    return (
        partition_by_parent(df, parents, table.key[0])
        .distinct()
        .sortWithinPartitions(*table.key)
    )


def _parents_by_column(
    table: Table, parent_keys: Mapping[str, StagedFrame]
) -> dict[str, StagedFrame]:
    return {fk.column: parent_keys[fk.parent] for fk in table.foreign_keys}


def _primary_key_check_name(table: Table) -> str:
    return f"primary_key:{','.join(table.key)}"
