import pytest

from chandlery.quality.declared import declared_checks
from chandlery.quality.suite import Check, build_check_report, parse_suite, run_suite
from chandlery.storage.table import PARTITION_COLUMN
from tests.build import hour, table
from tests.compare import assert_rows_equal


@pytest.fixture
def relations(spark):
    rows = [(1, "", hour(0)), (1, "b", hour(1)), (4, "b", hour(2)), (None, "c", None)]
    df = table(spark, "x int, text string, at timestamp_ntz", rows).repartition(2)
    return {"things": df, "few": table(spark, "x int", [(1,), (7,)])}


def get_suite_results(suite, relations, folder=None):
    return [
        (result.failures, result.status)
        for result in run_suite(suite, relations, folder)
    ]


def test_each_check_type_reports_failure_count(relations):
    cases = [
        ("not_null", {"column": "x"}, 1),
        ("not_empty_string", {"column": "text"}, 1),
        ("expression_is_true", {"expression": "x > 1"}, 2),
        ("accepted_range", {"column": "x", "maximum": 3}, 1),
        ("unique", {"column": "x"}, 1),
        ("unique_combination", {"columns": ["x", "text"]}, 0),
        ("accepted_values", {"column": "text", "values": ["c"]}, 2),
        ("not_accepted_values", {"columns": ["text"], "values": ["b"]}, 1),
        ("at_least_one", {"column": "x", "group_by": ["text"]}, 1),
        ("not_constant", {"column": "x"}, 0),
        ("not_null_proportion", {"column": "x", "at_least": 0.8}, 1),
        (
            "recency",
            {"column": "at", "period": "hour", "interval": 1, "as_of": hour(9)},
            1,
        ),
        ("sequential_values", {"column": "x"}, 2),
        ("exclusive_ranges", {"lower": "x", "upper": "x"}, 4),
        ("relationships", {"other": "few", "columns": ["x"]}, 1),
        ("equal_rowcount", {"other": "few"}, 2),
        ("fewer_rows_than", {"other": "few"}, 2),
        ("cardinality_equality", {"other": "few", "column": "x"}, 5),
        ("equality", {"other": "few", "compare": ["x"]}, 4),
    ]
    suite = [Check("things", kind, kind, arguments) for kind, arguments, _ in cases]
    assert get_suite_results(suite, relations) == [
        (n, "error" if n else "pass") for *_, n in cases
    ]


def test_filters_measures_thresholds_and_severity(relations):
    cases = [
        ({}, (2, "error")),
        ({"where": "text = 'b'"}, (1, "error")),
        ({"severity": "warn"}, (2, "warn")),
        ({"error_if": "> 2"}, (2, "warn")),
        ({"error_if": "> 9", "warn_if": "> 2"}, (2, "pass")),
        ({"where": "false", "error_if": "< 1"}, (0, "error")),
        ({"measure": "count(distinct x)"}, (1, "error")),
    ]
    suite = [
        Check(
            "things", str(i), "expression_is_true", {"expression": "x > 1"}, **options
        )
        for i, (options, _) in enumerate(cases)
    ]
    assert get_suite_results(suite, relations) == [expected for _, expected in cases]


def test_check_execution_error_does_not_abort_suite(spark, relations):
    suite = [
        Check("things", "no_column", "not_null", {"column": "absent"}),
        Check(
            "things", "bad_cast", "expression_is_true", {"expression": "int(text) > 0"}
        ),
        Check("things", "bad_argument", "unique", {"colour": "x"}),
        Check("absent", "no_relation", "not_null", {"column": "x"}),
        Check("things", "sound", "not_null", {"column": "text"}),
    ]
    report_df = build_check_report(spark, run_suite(suite, relations))
    actual_df = report_df.selectExpr("failures", "status", "message is null")
    assert_rows_equal(actual_df, [(None, "error", False)] * 4 + [(0, "pass", True)])


def test_failing_rows_are_stored_and_overwritten_on_rerun(spark, relations, folder):
    suite = parse_suite("""
        check = [
            { relation = "things", name = "x:filled", kind = "not_null", arguments.column = "x" },
            { relation = "things", name = "text", kind = "not_null", arguments.column = "text" },
            { relation = "things", name = "once", kind = "unique", arguments.column = "x" },
        ]
        """)

    def read_failures():
        failure_dfs = [
            spark.read.parquet(f"{folder}/{check.failure_table}.parquet")
            for check in suite
        ]
        return [df.drop(PARTITION_COLUMN).collect() for df in failure_dfs]

    run_suite(suite, relations, folder)
    assert read_failures() == [[(None, "c", None)], [], [(1, 2)]]
    run_suite(suite, {"things": relations["things"].filter("x = 4")}, folder)
    assert read_failures() == [[], [], []]


def test_invalid_suite_config_is_rejected(relations):
    with pytest.raises(ValueError, match="kind"):
        Check("things", "a", "pretty")
    with pytest.raises(ValueError, match="severity"):
        Check("things", "a", "unique", severity="fatal")
    with pytest.raises(ValueError, match="names"):
        run_suite([Check("things", "a", "unique")] * 2, relations)


def test_warehouse_declares_seventy_checks():
    assert len({(check.relation, check.name) for check in declared_checks()}) == 70
