"""Parse and run declarative suites of data quality checks."""

import re
import tomllib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, expr, lit, struct, when

from chandlery.quality import checks, comparisons, rules, sequences
from chandlery.session import side_by_side
from chandlery.storage.table import StoredTable, create_small_df

PASS, WARN, ERROR = "pass", "warn", "error"
REPORT_SCHEMA = (
    "relation string, check_name string, failures bigint, status string, message string"
)

_ROW_RULES = {
    "not_null": rules.not_null,
    "not_empty_string": rules.not_empty_string,
    "expression_is_true": rules.expression_is_true,
    "accepted_range": rules.accepted_range,
}
# Table-level checks, each paired with the SQL aggregate that counts failures in its result.
_TABLE_CHECKS = {
    "unique": (checks.unique, "count(*)"),
    "unique_combination": (checks.unique_combination, "count(*)"),
    "accepted_values": (checks.accepted_values, "count(*)"),
    "not_accepted_values": (checks.not_accepted_values, "count(*)"),
    "at_least_one": (checks.at_least_one, "count(*)"),
    "not_constant": (checks.not_constant, "count(*)"),
    "not_null_proportion": (checks.not_null_proportion, "count(*)"),
    "recency": (checks.recency, "count(*)"),
    "sequential_values": (sequences.sequential_values, "sum(row_count)"),
    "exclusive_ranges": (sequences.exclusive_ranges, "sum(row_count)"),
    "relationships": (comparisons.relationships, "sum(row_count)"),
    "equal_rowcount": (comparisons.equal_rowcount, "sum(diff_count)"),
    "fewer_rows_than": (comparisons.fewer_rows_than, "sum(row_count_delta)"),
    "cardinality_equality": (comparisons.cardinality_equality, "count(*)"),
    # Count each row on the side with more differences twice, to include its counterpart.
    "equality": (
        comparisons.equality,
        "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))",
    ),
}
_CHECK_EXECUTION_ERRORS = (
    PySparkException,
    Py4JJavaError,
    KeyError,
    TypeError,
    ValueError,
)


@dataclass(frozen=True)
class Check:
    """Configuration for a single check.

    ``kind`` names a function in ``rules``, ``checks``, ``sequences`` or ``comparisons``, and
    ``arguments`` are passed to it; the ``other`` argument names a second relation. ``where``
    filters the relation first. ``measure`` is a SQL aggregate over the violations that overrides
    the default failure count. ``warn_if`` and ``error_if`` are SQL conditions on that count.
    When ``severity`` is 'warn', failures are never reported as an error.
    """

    relation: str
    name: str
    kind: str
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: str = "true"
    measure: str | None = None
    severity: str = ERROR
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self) -> None:
        if self.kind not in _ROW_RULES | _TABLE_CHECKS:
            raise ValueError(f"check {self.name!r} has the unknown kind {self.kind!r}")
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"check {self.name!r} has the unknown severity {self.severity!r}"
            )

    @property
    def failure_table(self) -> str:
        """The name of the table that stores this check's violations."""
        return re.sub(r"\W", "_", f"{self.relation}__{self.name}")


@dataclass(frozen=True)
class Outcome:
    """Result of a check. A check that could not run has error status, a message and no count."""

    check: Check
    failures: int | None
    status: str
    message: str | None = None


def parse_suite(toml_text: str) -> list[Check]:
    """Parse checks from TOML ``[[check]]`` tables whose keys match the fields of ``Check``."""
    return [Check(**entry) for entry in tomllib.loads(toml_text).get("check", [])]


def run_suite(
    suite: Sequence[Check],
    relations: Mapping[str, DataFrame],
    failures_folder: str | None = None,
) -> list[Outcome]:
    """Run every check, even if some fail, and return the results in suite order.

    A relation's row-level rules share one scan, and scans run concurrently. With
    ``failures_folder``, each check's violations overwrite its ``failure_table`` there. Without it,
    table-level checks also share a scan if they differ only in measure, thresholds or severity.
    """
    if len({check.failure_table for check in suite}) < len(suite):
        raise ValueError("the checks of a relation need different names")
    if not suite:
        return []
    spark = next(iter(relations.values())).sparkSession
    runner = _SuiteRunner(spark, relations, failures_folder)
    checks_by_scan = defaultdict(list)
    for check in suite:
        if check.kind in _ROW_RULES and check.measure is None:
            scan_key = None
        elif check.kind in _TABLE_CHECKS and not failures_folder:
            scan_key = check.kind, repr(check.arguments), check.where
        else:
            scan_key = check.name
        checks_by_scan[check.relation, scan_key].append(check)
    results_by_check = {
        result.check.failure_table: result
        for results in side_by_side(spark, runner.run, checks_by_scan.values())
        for result in results
    }
    return [results_by_check[check.failure_table] for check in suite]


def build_check_report(spark: SparkSession, results: Sequence[Outcome]) -> DataFrame:
    """Build a report DataFrame with one row per check result."""
    rows = [
        (
            result.check.relation,
            result.check.name,
            result.failures,
            result.status,
            result.message,
        )
        for result in results
    ]
    return create_small_df(spark, rows, REPORT_SCHEMA)


@dataclass(frozen=True)
class _SuiteRunner:
    spark: SparkSession
    relations: Mapping[str, DataFrame]
    failures_folder: str | None

    def run(self, check_group: Sequence[Check]) -> list[Outcome]:
        """Run checks that share a scan. If it fails, retry each one to isolate the error."""
        try:
            if len(check_group) == 1:
                return [self._run_alone(check_group[0])]
            if check_group[0].kind in _TABLE_CHECKS:
                return _evaluate_checks(
                    self._violations(check_group[0]),
                    check_group,
                    [_measure(check) for check in check_group],
                )
            return self._run_together(check_group)
        except _CHECK_EXECUTION_ERRORS as exc:
            if len(check_group) == 1:
                return [
                    Outcome(check_group[0], None, ERROR, f"{type(exc).__name__}: {exc}")
                ]
            return [result for check in check_group for result in self.run([check])]

    def _run_together(self, check_group: Sequence[Check]) -> list[Outcome]:
        table = self.relations[check_group[0].relation]
        results = _evaluate_checks(
            table,
            check_group,
            [count_if(_violation_condition(check)) for check in check_group],
        )
        if self.failures_folder:
            for result in results:
                violations = table.filter(_violation_condition(result.check))
                self._store(
                    result.check, violations if result.failures else violations.limit(0)
                )
        return results

    def _run_alone(self, check: Check) -> Outcome:
        violations = self._violations(check)
        if self.failures_folder:
            violations = self._store(check, violations)
        return _evaluate_checks(violations, [check], [_measure(check)])[0]

    def _violations(self, check: Check) -> DataFrame:
        table = self.relations[check.relation]
        if check.kind in _ROW_RULES:
            return table.filter(_violation_condition(check))
        check_fn, _ = _TABLE_CHECKS[check.kind]
        arguments = dict(check.arguments)
        if "other" in arguments:
            arguments["other"] = self.relations[arguments["other"]]
        return check_fn(table.filter(check.where), **arguments)

    def _store(self, check: Check, violations: DataFrame) -> DataFrame:
        name = check.failure_table
        schema = violations.schema
        table = StoredTable(self.spark, self.failures_folder, name, schema)
        table.replace(violations)
        return table.read()


def _violation_condition(check: Check) -> Column:
    return expr(check.where) & ~_ROW_RULES[check.kind](**check.arguments)


def _measure(check: Check) -> Column:
    default_measure = (
        "count(*)" if check.kind in _ROW_RULES else _TABLE_CHECKS[check.kind][1]
    )
    return expr(check.measure or default_measure)


def _evaluate_checks(
    df: DataFrame, check_group: Sequence[Check], measures: Sequence[Column]
) -> list[Outcome]:
    """Compute each check's measure over ``df`` and compare it with the check's thresholds."""
    count_exprs, result_exprs = [], []
    for index, (check, measure) in enumerate(zip(check_group, measures)):
        count_column = f"failures_{index}"
        is_error = expr(f"{count_column} {check.error_if}") & lit(
            check.severity == ERROR
        )
        is_warning = expr(f"{count_column} {check.warn_if}")
        status = when(is_error, ERROR).when(is_warning, WARN).otherwise(PASS)
        count_exprs.append(coalesce(measure.cast("long"), lit(0)).alias(count_column))
        result_exprs.append(struct(count_column, status))
    result_row = df.agg(*count_exprs).select(result_exprs).first()
    return [Outcome(check, *result) for check, result in zip(check_group, result_row)]
