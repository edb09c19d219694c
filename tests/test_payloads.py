"""Tests for payload validation and loading. All response bodies, valid or malformed, are synthetic."""

import json
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from chandlery.functions.json_text import is_json, parse_json_strict
from chandlery.operators.staging import stage_candles
from chandlery.sources.feeds import BRAMBLE, CANDLE_ARRAYS_TYPE, CINDER, KESTREL
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import failures, load_payloads, read_load_report
from chandlery.sources.payloads import (
    extract_candles,
    validate_payloads,
    raw_rows,
    get_width_errors,
)
from tests.build import evaluate, executed_plan, get_file_mtimes, hour, payloads
from tests.compare import assert_rows_equal

WIDE_CANDLE = '[1000,"1.0","2.0","0.5","1.5","7",1999,"9",3,"1","1","0"]'
NARROW_CANDLE = "[1,0.5,2,1,1.5,7]"
NESTED_CANDLE = '[1,"1.0","2.0","0.5","1.5","1.2","7",3]'
PROVENANCE = ("AB", "1h", hour(2.5), "batch")


def responses(spark, *venue_body_pairs):
    return payloads(
        spark, [{"venue": venue, "body": body} for venue, body in venue_body_pairs]
    )


def test_first_validation_error_determines_status(spark):
    cases = [
        ("bramble", f"[{WIDE_CANDLE},\n {WIDE_CANDLE}]", "ok", 2),
        ("cinder", " [ ] ", "ok", 0),
        ("cinder", "[[null,null,null,null,null,null]]", "ok", 1),
        ("cinder", '[[1.0e3,"0.5",2,1,1,7]]', "ok", 1),
        ("kestrel", '{"result":{"last":1}}', "ok", 0),
        ("kestrel", f'{{"result":{{"last":1,"Z":[{NESTED_CANDLE}],"A":3}}}}', "ok", 1),
        (
            "kestrel",
            f'{{"result":{{"A":[{NESTED_CANDLE}],"B":{{"x":1,"x":2}}}}}}',
            "ok",
            1,
        ),
        ("kestrel", f'{{"result":{{"A":[{NESTED_CANDLE}],"A":"[]"}}}}', "ok", 1),
        (
            "kestrel",
            '{"result":{"A":[[1,"[1, 2]","{}","\\u005b","","","",3]]}}',
            "ok",
            1,
        ),
        (
            "kestrel",
            '{"result":{"A":[[1,[1, 2],"2","0","1","1","7",3]]}}',
            "bad_value",
            0,
        ),
        ("kestrel", '{"result":{"A":[[1,"[",[],"0","1","1","7",3]]}}', "bad_value", 0),
        (
            "bramble",
            "[%s]" % WIDE_CANDLE.replace('"1.0"', '{"a":1.50}'),
            "bad_value",
            0,
        ),
        ("kestrel", '{"result":{"Z":"\\u005b]"}}', "bad_body", 0),
        ("cinder", None, "bad_body", 0),
        ("cinder", "", "bad_body", 0),
        ("cinder", "null", "bad_body", 0),
        ("cinder", NARROW_CANDLE, "bad_body", 0),
        ("cinder", f"[{NARROW_CANDLE}", "bad_body", 0),
        ("cinder", f"[{NARROW_CANDLE}] <html>", "bad_body", 0),
        ("cinder", f'[{NARROW_CANDLE}],"more":[]', "bad_body", 0),
        ("cinder", f"[{NARROW_CANDLE},null]", "bad_body", 0),
        ("cinder", "[[1,NaN,2,1,1,7]]", "bad_body", 0),
        ("kestrel", '{"error":["busy"]}', "bad_body", 0),
        ("kestrel", '{"result":[]}', "bad_body", 0),
        ("kestrel", '{"result":{"Z":"[]"}}', "bad_body", 0),
        ("kestrel", f'{{"result":{{"Z":null,"A":[{NESTED_CANDLE}]}}}}', "bad_body", 0),
        ("elsewhere", "[]", "bad_body", 0),
        ("cinder", '[["soon",1,1,1,1,1],[]]', "bad_width", 0),
        ("cinder", f'[{NARROW_CANDLE},["soon",1,1,1,1,1]]', "bad_value", 0),
        ("cinder", "[[1.5,1,1,1,1,1]]", "bad_value", 0),
        ("cinder", "[[9223372036854775808,1,1,1,1,1]]", "bad_value", 0),
        ("cinder", "[[1,1e20,1,1,1,1]]", "bad_value", 0),
        ("cinder", '[[1,"1,5",1,1,1,true]]', "bad_value", 0),
    ]
    validated_df = validate_payloads(responses(spark, *[case[:2] for case in cases]))
    expected = [(payload_id, *case[2:]) for payload_id, case in enumerate(cases)]
    assert_rows_equal(
        validated_df.select("payload_id", "status", "rows_landed"), expected
    )


def test_only_2xx_responses_are_accepted(spark):
    reason_by_code = {
        None: "no response",
        199: "HTTP status 199",
        299: None,
        300: "HTTP status 300",
    }
    records = [
        {"venue": "cinder", "body": "[]", "http_status": code}
        for code in reason_by_code
    ]
    validated_df = validate_payloads(payloads(spark, records))
    assert_rows_equal(
        validated_df.select("http_status", "reason"), reason_by_code.items()
    )


def test_parsing_fuzzed_bodies_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_in_python(venue, body):
        try:
            parsed = json.loads(
                body, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return False, None
        if venue == "kestrel":
            result = parsed.get("result") if isinstance(parsed, dict) else None
            if not isinstance(result, dict):
                return True, None
            parsed = next(
                (value for name, value in result.items() if name != "last"), []
            )
        if not isinstance(parsed, list) or not all(
            isinstance(candle, list) for candle in parsed
        ):
            return True, None
        return True, parsed

    valid_bodies = {
        "cinder": '[[1,-0.50,2E+3,"a\\"1",null],\n[]]',
        "kestrel": '{"error":[],"result":{"last":12,"Z":[[1.10,"2"]],"A":[]}}',
    }
    rng, cases = random.Random(0), []
    for _ in range(4000):
        venue, body = rng.choice(list(valid_bodies.items()))
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(body))
            replacement = rng.choice(["", *"[]{}\",:\\-+.e01 '"])
            body = body[:position] + replacement + body[position + rng.randint(0, 2) :]
        cases.append((venue, body))
    parse_expr = struct(is_json("body"), extract_candles())
    actual = evaluate(spark, "venue string, body string", cases, parse_expr)
    assert dict(zip(cases, map(tuple, actual))) == {
        case: parse_in_python(*case) for case in cases
    }


def test_large_and_deeply_nested_bodies_are_fully_validated(spark):
    errors_json = json.dumps(["a\n" * 50_000, *"b" * 50_000])
    many_candles = ",".join([NARROW_CANDLE] * 20_000)
    cases = [
        (
            "kestrel",
            f'{{"error":{errors_json},"result":{{"Z":[{NESTED_CANDLE}]}}}}',
            "ok",
        ),
        ("cinder", f"[{many_candles}]", "ok"),
        ("cinder", f"[{many_candles},[1]]", "bad_width"),
        ("cinder", "[" * 50_000 + "]" * 50_000, "bad_body"),
        ("kestrel", '{"result":{"Z":' + "[" * 50_000, "bad_body"),
        ("cinder", '[["' + "1," * 50_000, "bad_body"),
    ]
    validated_df = validate_payloads(responses(spark, *[case[:2] for case in cases]))
    assert_rows_equal(
        validated_df.select("payload_id", "status"),
        enumerate(case[2] for case in cases),
    )


def test_raw_rows_preserve_decimal_precision(spark):
    body = "[[7,61234.123456789012345678,1e-7,3,0.0000000000000000015,null]]"
    expected_values = [
        Decimal("61234.123456789012345678"),
        Decimal("1e-7"),
        3,
        Decimal("2e-18"),
        None,
    ]
    validated_df = validate_payloads(responses(spark, ("cinder", body)))
    assert_rows_equal(
        raw_rows(validated_df, CINDER), [(7, *expected_values, *PROVENANCE)]
    )


def test_raw_rows_preserve_string_values(spark):
    body = '{"result":{"Z":[[7,"1.50"," n/a",1.50,"\\u00e9",null,"",3]]}}'
    validated_df = validate_payloads(responses(spark, ("kestrel", body)))
    expected_values = (7, "1.50", " n/a", "1.50", "é", None, "", 3)
    assert_rows_equal(
        raw_rows(validated_df, KESTREL), [(*expected_values, *PROVENANCE)]
    )


def test_width_errors_report_first_mismatch_and_parse_json_once(spark):
    payloads_df = responses(
        spark,
        ("cinder", f"[{NARROW_CANDLE},[null],[],{NARROW_CANDLE}]"),
        ("cinder", "[]"),
    )
    errors_df = get_width_errors(validate_payloads(payloads_df.repartition(1)))
    assert_rows_equal(errors_df, [(0, "cinder", 1, 1, 6, 2)])
    assert (
        sum("from_json" in line for line in executed_plan(errors_df).splitlines()) == 1
    )


def test_invalid_payload_is_skipped_without_failing_load(spark, folder):
    payloads_df = responses(
        spark,
        ("bramble", f"[{WIDE_CANDLE},{WIDE_CANDLE}]"),
        ("cinder", f"[{NARROW_CANDLE},[1]]"),
    )
    report_df = load_payloads(payloads_df, folder)
    assert_rows_equal(
        failures(report_df).select("reason"), [("candle 1 has 1 fields instead of 6",)]
    )
    assert [df.count() for df in Inputs(spark, folder).raw_tables().values()] == [
        2,
        0,
        0,
    ]


def test_loads_append_and_are_idempotent_per_load_id(spark, folder):
    payloads_df = responses(
        spark, ("bramble", f"[{WIDE_CANDLE}]"), ("cinder", f"[{NARROW_CANDLE}]")
    )
    load_payloads(payloads_df, folder, venues=["bramble"], load_id="first")
    mtimes = get_file_mtimes(folder)
    load_payloads(payloads_df, folder, venues=["bramble"], load_id="first")
    assert get_file_mtimes(folder) == mtimes
    load_payloads(payloads_df, folder, venues=["bramble"])
    assert mtimes.items() < get_file_mtimes(folder).items()
    assert Inputs(spark, folder).raw(BRAMBLE).count() == 2
    assert_rows_equal(
        read_load_report(spark, folder).select("venue"), [("bramble",)] * 2
    )


def test_load_id_cannot_be_reused_for_other_venues(spark, folder):
    payloads_df = responses(
        spark, ("bramble", f"[{WIDE_CANDLE}]"), ("cinder", f"[{NARROW_CANDLE}]")
    )
    load_payloads(payloads_df, folder, venues=["bramble"], load_id="first")
    with pytest.raises(ValueError, match="is for bramble"):
        load_payloads(payloads_df, folder, venues=["cinder"], load_id="first")


@pytest.mark.parametrize("options", [{"venues": ["elsewhere"]}, {"load_id": "../up"}])
def test_load_rejects_invalid_options(spark, folder, options):
    with pytest.raises(ValueError):
        load_payloads(responses(spark), folder, **options)


def test_new_venue_requires_only_feed_definition(spark, folder):
    def extract_bars(body):
        return parse_json_strict(body, f"struct<bars:{CANDLE_ARRAYS_TYPE}>")["bars"]

    feed = replace(CINDER, venue="heron", extract=extract_bars)
    load_payloads(
        responses(spark, ("heron", f'{{"bars":[{NARROW_CANDLE}]}}')),
        folder,
        feeds=[feed],
    )
    staged_df = stage_candles(Inputs(spark, folder, (feed,)).raw_tables())
    assert_rows_equal(staged_df.select("venue", "close"), [("heron", Decimal("1.5"))])
