"""Row-level data quality checks that split a DataFrame into accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelbasket.functions.conditions import all_true_names, any_true
from reelbasket.runtime.staging import COMPRESSED_PARQUET_OPTIONS, new_staging_path


@dataclass(frozen=True)
class ValidationCounts:
    """Input and rejected row counts for a validation run."""

    offered: int
    rejected: int

    @property
    def accepted(self) -> int:
        return self.offered - self.rejected


@dataclass(frozen=True)
class ValidationSplit:
    """Rows that passed validation, and rejected rows with their failure ``reasons``."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class MaterializedValidation(ValidationSplit):
    """Materialized validation output, read in the same way as a :class:`ValidationResult`."""

    tally: ValidationCounts

    def quarantine(self, path: str) -> ValidationCounts:
        self.rejected.write.parquet(path)
        return self.tally


@dataclass(frozen=True)
class ValidationResult:
    """A DataFrame and the named failure conditions to evaluate on each row.

    Accepted rows are projected to ``accepted_as``. Rejected rows are projected to ``rejected_as``
    plus a ``reasons`` column listing every failed check.
    """

    rows: DataFrame
    faults: Mapping[str, Column]
    accepted_as: Sequence[Column | str] = ("*",)
    rejected_as: Sequence[Column | str] = ("*",)

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(~self._is_faulty).select(*self.accepted_as)

    @property
    def rejected(self) -> DataFrame:
        return self._rejected_among(self.rows)

    def fault_counts(self) -> DataFrame:
        """Count checked and failed rows per ``check_name``, including checks with no failures."""
        counts = (
            F.struct(F.lit(name), F.count("*"), F.count_if(condition))
            for name, condition in self.faults.items()
        )
        counts_df = self.rows.agg(F.array(*counts).alias("counts"))
        return counts_df.select(F.inline("counts")).toDF(
            "check_name", "n_checked", "n_failed"
        )

    def quarantine(self, path: str) -> ValidationCounts:
        """Write the rejected rows as Parquet, counting input and rejected rows in the same pass."""
        observation = Observation()
        observed_df = self.rows.observe(
            observation,
            F.count("*").alias("offered"),
            F.count_if(self._is_faulty).alias("rejected"),
        )
        self._rejected_among(observed_df).write.parquet(path)
        return ValidationCounts(**observation.get)

    def settle(self) -> MaterializedValidation:
        """Materialize the accepted and rejected rows so that expensive checks run only once."""
        return self.settle_parts(F.lit("all"), ["all"])["all"]

    def settle_parts(
        self, table_col: Column, table_names: Sequence[str]
    ) -> dict[str, MaterializedValidation]:
        """Validate and materialize several tables in one pass.

        ``table_col`` assigns each row to one of ``table_names``. The output is partitioned by table
        and validation status, so each reader scans only its own partition.
        """
        observation = Observation()
        is_invalid = self._is_faulty
        validated_df = self.rows.observe(
            observation,
            *(
                F.struct(
                    F.count_if(table_col == name),
                    F.count_if((table_col == name) & is_invalid),
                ).alias(name)
                for name in table_names
            ),
        ).select(
            *self.rejected_as,
            F.when(is_invalid, all_true_names(self.faults)).alias("reasons"),
            F.concat(
                table_col, F.when(is_invalid, "-rejected").otherwise("-accepted")
            ).alias("_side"),
        )
        spark = self.rows.sparkSession
        path = new_staging_path(spark)
        validated_df.write.options(**COMPRESSED_PARQUET_OPTIONS).partitionBy(
            "_side"
        ).parquet(path)
        staged_df = spark.read.schema(validated_df.schema).parquet(path)

        def read_partition(name: str) -> DataFrame:
            return staged_df.filter(F.col("_side") == name).drop("_side")

        return {
            name: MaterializedValidation(
                read_partition(f"{name}-accepted")
                .drop("reasons")
                .select(*self.accepted_as),
                read_partition(f"{name}-rejected"),
                ValidationCounts(*counts),
            )
            for name, counts in observation.get.items()
        }

    @property
    def _is_faulty(self) -> Column:
        return any_true(self.faults.values())

    def _rejected_among(self, df: DataFrame) -> DataFrame:
        reasons = all_true_names(self.faults).alias("reasons")
        return df.filter(self._is_faulty).select(*self.rejected_as, reasons)
