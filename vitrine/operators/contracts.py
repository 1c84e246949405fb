"""Data contracts: declared schemas plus named row checks, evaluated by Spark.

A contract lists checks as boolean ``Column`` expressions that are true when a
row *fails*.  All row checks of a table are counted in one aggregation pass;
the unique-key check is a ``groupBy`` on the key, which combines map-side
before the shuffle so even a key that holds a third of the rows costs one row
per task.  Nothing stops at the first failure: every failing (column, check)
is reported together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.config import UNKNOWN
from vitrine.schemas import CATEGORIES, FEEDS, ORDER_STATUSES, PAYMENT_TYPES, Feed

# A state is exactly two capital ASCII letters; "\z" (not "$") so that a
# trailing newline does not pass.
STATE_PATTERN = r"^[A-Z]{2}\z"

REPORT_SCHEMA = "column_name string, check_name string, failures bigint"


@dataclass(frozen=True)
class RowCheck:
    """A named rule on one column; ``fails`` is true for a failing row."""

    column: str
    check: str
    fails: Column

    @property
    def label(self) -> str:
        return f"{self.column}:{self.check}"


@dataclass(frozen=True)
class Contract:
    """What a published table promises: its schema, row rules and unique key."""

    table: str
    schema: StructType | None
    checks: tuple[RowCheck, ...]
    unique: str | None = None
    nullable: tuple[str, ...] = field(default=())


def not_null(column: str) -> RowCheck:
    return RowCheck(column, "not_null", F.col(column).isNull())


def isin(column: str, values: list[str]) -> RowCheck:
    # NULL is skipped here; not_null decides whether NULL is allowed.
    return RowCheck(column, "isin", F.col(column).isNotNull() & ~F.col(column).isin(values))


def str_matches(column: str, pattern: str) -> RowCheck:
    return RowCheck(column, "str_matches", F.col(column).isNotNull() & ~F.col(column).rlike(pattern))


def greater_than(column: str, bound: float) -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "greater_than", c.isNotNull() & (F.isnan(c) | (c <= bound)))


def greater_than_or_equal_to(column: str, bound: float) -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "greater_than_or_equal_to", c.isNotNull() & (F.isnan(c) | (c < bound)))


def not_future(column: str, as_of: str) -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "not_future", c.isNotNull() & (c > F.lit(as_of).cast("timestamp_ntz")))


# Columns of the cleaned tables that may hold NULL.
NULLABLE = ("created_at", "purchase_ts", "base_price", "price", "freight_value", "quantity",
            "installments", "payment_value")


def silver_contract(feed: Feed, as_of: str, strict_schema: bool = True) -> Contract:
    """The contract of one cleaned table."""
    cols = [f.name for f in feed.silver_schema.fields]
    checks: list[RowCheck] = [not_null(c) for c in cols if c not in NULLABLE]
    domains = {"order_status": ORDER_STATUSES, "payment_type": PAYMENT_TYPES,
               "category": CATEGORIES}
    for c in cols:
        if c in domains:
            checks.append(isin(c, domains[c] + [UNKNOWN]))
        if c == "state":
            checks.append(str_matches(c, STATE_PATTERN))
        if c in ("base_price", "price", "payment_value", "quantity", "weight_g"):
            checks.append(greater_than(c, 0))
        if c == "freight_value":
            checks.append(greater_than_or_equal_to(c, 0))
        if c == "installments":
            checks.append(greater_than_or_equal_to(c, 1))
        if c in ("created_at", "purchase_ts"):
            checks.append(not_future(c, as_of))
    return Contract(f"silver_{feed.resource}", feed.silver_schema if strict_schema else None,
                    tuple(checks), feed.key, NULLABLE)


def schema_differences(spark: SparkSession, actual: StructType, expected: StructType,
                       table: str | None = None) -> DataFrame:
    """Missing, extra and wrongly typed columns, by exact name.

    Compares two schemas (metadata, not data), so the result is tiny.
    """
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    rows = []
    for name, dtype in want.items():
        if name not in have:
            rows.append((table, name, "missing", dtype, None))
        elif have[name] != dtype:
            rows.append((table, name, "type", dtype, have[name]))
    for name, dtype in have.items():
        if name not in want:
            rows.append((table, name, "extra", None, dtype))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, problem string, expected string, actual string")


def failure_counts(df: DataFrame, contract: Contract, include_schema: bool = True) -> DataFrame:
    """Failing rows per (column, check), only where some row fails.

    With a unique key, a single ``groupBy(key)`` carries every row-check
    counter, so one pass with map-side combine counts the row failures and
    the repeated keys together (a key holding a third of the rows still
    ships one row per task).  Without a key it is one global aggregate.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    if include_schema and contract.schema is not None:
        diff = schema_differences(spark, df.schema, contract.schema)
        parts.append(diff.select("column_name", F.lit("schema").alias("check_name"),
                                 F.lit(1).cast("bigint").alias("failures")))
    present = set(df.columns)
    checks = [c for c in contract.checks if c.column in present]
    counters = [F.count_if(c.fails).alias(f"_c{i}") for i, c in enumerate(checks)]
    labels = [(c.column, c.check, f"_c{i}") for i, c in enumerate(checks)]
    key = contract.unique if contract.unique in present else None
    if key:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *counters)
        repeated = F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))
        totals = per_key.agg(*[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(checks))],
                             F.sum(repeated).alias("_u"))
        labels.append((key, "unique", "_u"))
    elif checks:
        totals = df.agg(*counters)
    else:
        totals = None
    if totals is not None:
        pairs = ", ".join(f"'{col}', '{check}', cast(coalesce(`{src}`, 0) as bigint)"
                          for col, check, src in labels)
        parts.append(totals.selectExpr(
            f"stack({len(labels)}, {pairs}) as (column_name, check_name, failures)"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("failures") > 0)


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Keys (non-NULL) that occur more than once, with their row count ``n``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def with_failure_reasons(df: DataFrame, contract: Contract) -> DataFrame:
    """Each row with ``reasons``: the sorted distinct ``column:check`` labels it fails.

    The unique check joins the rows to the repeated keys only; Spark's
    adaptive execution splits the partition of a very frequent key.
    """
    present = set(df.columns)
    labels = [F.when(c.fails, F.lit(c.label)) for c in contract.checks if c.column in present]
    out = df
    if contract.unique and contract.unique in present:
        dup = duplicate_key_rows(df, contract.unique).select(
            F.col(contract.unique).alias("_dup_key"), F.lit(True).alias("_dup"))
        out = out.join(dup, out[contract.unique] == dup["_dup_key"], "left").drop("_dup_key")
        labels.append(F.when(F.col("_dup"), F.lit(f"{contract.unique}:unique")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    cols = [c for c in out.columns if c != "_dup"]
    return out.select(*cols, reasons.alias("reasons"))


class ContractViolation(Exception):
    """Raised when a table fails its contract; ``report`` lists every failure."""

    def __init__(self, table: str, report: list[tuple]):
        self.table, self.report = table, report
        lines = ", ".join(f"{c}:{k}={n}" for c, k, n in report)
        super().__init__(f"{table} failed its contract: {lines}")


def contract_report(df: DataFrame, contract: Contract) -> list[tuple]:
    """Every failing (column, check, count); empty when the table passes.

    Only the per-check counts reach the driver (a handful of rows).
    """
    return sorted(tuple(r) for r in failure_counts(df, contract).collect())


def assert_contract(df: DataFrame, contract: Contract) -> None:
    """Evaluate the contract and raise with the full report if anything fails."""
    report = contract_report(df, contract)
    if report:
        raise ContractViolation(contract.table, report)


def silver_contracts(as_of: str) -> dict[str, Contract]:
    return {name: silver_contract(feed, as_of) for name, feed in FEEDS.items()}
