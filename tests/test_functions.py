"""Edge-case tests for column expressions. The tax IDs and secrets are synthetic."""

import hmac
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, parse_json, struct, to_json

from jazida.functions import json_values
from jazida.functions.cpf import classify_cpf, normalize_cpf, mask_cpf
from jazida.functions.dates import (
    parse_iso_timestamp,
    utc_date,
    utc_hour,
    format_utc_timestamp,
)
from jazida.functions.money import round_to_cents
from jazida.functions.products import register_sql_functions
from jazida.functions.text import distinct_words, fold_name, strip
from jazida.functions.tokens import hmac_token, build_hmac_key
from tests.builders import utc_timestamp, day, evaluate, make_df


def assert_maps(spark, expression, sql_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, sql_type, cases))) == cases


def test_amounts_round_half_up_to_cents(spark):
    cases = {
        2.675: "2.68",
        528.295: "528.30",
        -5.005: "-5.01",
        0.1 + 0.2: "0.30",
        None: None,
    }
    assert_maps(spark, round_to_cents(col("x")).cast("string"), "double", cases)


def test_mask_cpf_keeps_last_two_characters(spark):
    cases = {
        "52998224725": "***.***.***-25",
        "7": "***.***.***-7",
        "": "***.***.***-",
        None: None,
    }
    assert_maps(spark, mask_cpf("x"), "string", cases)


def test_classify_cpf_returns_validation_status(spark):
    cases = {
        "529.982.247-25": "valid",
        "11111111111": "valid",
        "52998224735": "wrong_check_digit",
        "52998224724": "wrong_check_digit",
        "5299822472": "malformed",
        "52998224725\n": "malformed",
        " .-": "missing",
        None: "missing",
    }
    assert_maps(spark, classify_cpf("x"), "string", cases)


def test_normalize_cpf_returns_null_for_placeholder_or_malformed_values(spark):
    cases = {
        "529.982.247-25": "52998224725",
        "999.999.999-99": None,
        "12345678000195": None,
    }
    assert_maps(spark, normalize_cpf("x"), "string", cases)


def test_text_normalization(spark):
    assert_maps(spark, strip("x"), "string", {"\u00a0\t a  b\r\n": "a  b", " \n": ""})
    assert_maps(spark, fold_name("x"), "string", {" JOÃO  Jose\u0301": "joao jose"})
    assert_maps(spark, distinct_words("x"), "string", {" b\tA a ": ["a", "b"], " ": []})


@pytest.mark.usefixtures("far_from_utc")
def test_timestamp_parsing_requires_iso_format_and_defaults_to_utc(spark):
    cases = {
        "2026-09-05T23:30:00Z": "2026-09-05 23:30:00",
        "2026-09-05T23:30:00.123456789": "2026-09-05 23:30:00",
        "2026-09-05T23:30:00-03:00": "2026-09-06 02:30:00",
        "2026-09-05T23:30+0100": "2026-09-05 22:30:00",
        "2026-09-05 23:30:00": None,
        "2026-09-05": None,
        "2026-02-30T00:00:00Z": None,
        "now": None,
    }
    assert_maps(
        spark, format_utc_timestamp(parse_iso_timestamp(col("x"))), "string", cases
    )


@pytest.mark.usefixtures("far_from_utc")
def test_dates_and_hours_are_utc_even_before_1970(spark):
    cases = {utc_timestamp("1969-12-31T23:59:59.5"): (day("1969-12-31"), 23)}
    assert_maps(spark, struct(utc_date("x"), utc_hour("x")), "timestamp", cases)


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (json_values.as_text, {'"7"': "7"}),
        (json_values.as_integer, {"7": 7}),
        (json_values.as_boolean, {"true": True}),
        (json_values.as_money, {"7": Decimal("7.00"), "2.675": Decimal("2.68")}),
        (json_values.as_text_list, {'["a", null, 1]': ["a"]}),
    ],
)
def test_json_readers_return_null_on_type_mismatch(spark, reader, accepted):
    json_strings = [
        '"7"',
        "7",
        "2.675",
        "true",
        "null",
        '["a", null, 1]',
        '{"a": 1}',
        "1" * 30,
    ]
    cases = {text: accepted.get(text) for text in json_strings}
    assert_maps(spark, reader(parse_json("x")), "string", cases)


def test_json_parsing_requires_single_complete_object(spark):
    json_strings = [
        ' {"a": 1} ',
        "{}",
        '{"a": 1',
        '{"a": 1} x',
        "{}]",
        "{},{}",
        "[{}]",
        "7",
        "",
        None,
    ]
    json_strings += ["{},0] junk", "{},0", "{},5]"]
    df = make_df(spark, "text string", [(text,) for text in json_strings])
    parsed_df = json_values.with_json_object(df, "object", "text", ["a"]).dropna(
        subset="object"
    )
    assert [row.text for row in parsed_df.collect()] == json_strings[:2]


def test_duplicate_json_key_keeps_last_value(spark):
    df = make_df(spark, "text string", [('{"a": 1, "a": {"b": 2, "b": 3}}',)])
    parsed_df = json_values.with_json_object(df, "object", "text", ["a"])
    assert parsed_df.select(to_json("object.a")).first()[0] == '{"b":3}'


def test_sql_feature_functions(spark):
    register_sql_functions(spark)
    register_sql_functions(spark)
    cases = {
        "PRICE_BUCKET(49.99)": "LOW",
        "PRICE_BUCKET(50)": "MEDIUM",
        "PRICE_BUCKET(200)": "HIGH",
        "PRICE_BUCKET(500)": "PREMIUM",
        "PRICE_BUCKET(NULL)": "UNKNOWN",
        "NORMALIZE_PRICE(20, 10, 40)": 0.3333,
        "NORMALIZE_PRICE(70, 10, 40)": 2.0,
        "NORMALIZE_PRICE(3, 8, 8)": 0.5,
        "NORMALIZE_PRICE(NULL, 8, 8)": None,
        "NORMALIZE_PRICE(3, NULL, 8)": None,
        "CATEGORY_FLAG(' Freios\t', 'FREIOS')": 1,
        "CATEGORY_FLAG('', 'FREIOS')": 0,
        "CATEGORY_FLAG(NULL, NULL)": 0,
        "SKU_NUMERIC_SUFFIX('A7-0042')": 42,
        "SKU_NUMERIC_SUFFIX('42-A')": None,
        "SKU_NUMERIC_SUFFIX('A9223372036854775808')": None,
        "NAME_COMPLEXITY(' vela de ignição ')": 15,
        "NAME_COMPLEXITY(NULL)": 0,
    }
    assert dict(zip(cases, spark.sql(f"SELECT {', '.join(cases)}").first())) == cases


@pytest.mark.parametrize("secret", ["short", "longer than one block " * 4])
def test_tokens_are_standard_hmacs(spark, secret):
    expected = hmac.new(secret.encode(), "joão".encode(), "sha256").hexdigest()
    token = hmac_token(col("x"), build_hmac_key(spark, secret))
    assert_maps(spark, token, "string", {"joão": expected, None: None})
