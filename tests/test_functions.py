"""Edge case tests for text, date and decimal column expressions."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, lit

from tests.support import day, parse_datetime, to_records
from wattledger.functions import dates, decimals, text


def assert_expression_results(spark, function, input_types, cases):
    """Assert that ``function`` maps each input key in ``cases`` to its expected value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = spark.createDataFrame(
        rows,
        ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(input_types)
        ),
    ).coalesce(1)
    results = [
        row["result"]
        for row in to_records(df.select(function(*df.columns).alias("result")))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_clean_text_trims_unicode_whitespace_and_preserves_inner_space_and_case(spark):
    cases = {
        "\t A\xa0b\r\n": "A\xa0b",
        "\u3000x\u2003": "x",
        " \xa0": None,
        "": None,
        None: None,
        "-": "-",
    }
    cases |= {
        padded: "x"
        for space in text.WHITE_SPACE
        for padded in (f"x{space}", f"{space}x")
    }
    assert_expression_results(
        spark,
        text.clean_text,
        ["string"],
        cases
        | {unpadded: unpadded for unpadded in ("à", "!~", "\x01x\x7f", "x\u200b")},
    )
    assert_expression_results(
        spark,
        lambda column: text.clean_text(column, ("-",)),
        ["string"],
        {" - ": None, "--": "--"},
    )


def test_node_type_and_id_split_on_first_separator(spark):
    cases = {
        "Billing#p1#2025-01-01": ["billing", "p1#2025-01-01"],
        "Lone": ["lone", "Lone"],
        "#x": ["", "#x"],
    }
    assert_expression_results(
        spark,
        lambda node: array(text.node_type(node), text.node_id(node)),
        ["string"],
        cases | {"a#": ["a", ""]},
    )


def test_trailing_number_requires_ascii_digits_within_64_bits(spark):
    cases = {
        "Plant007": 7,
        "1 of 12": 12,
        "North": None,
        "x" + "9" * 19: None,
        "x\u0663": None,
        "7\n": None,
    }
    assert_expression_results(spark, text.trailing_number, ["string"], cases)


def test_parse_date_accepts_only_valid_date_only_strings(spark):
    invalid_inputs = (
        "2025-02-30",
        "2025",
        "17/03/2025",
        "2025-01-10 00:00:00",
        "0000-01-01",
        "",
        None,
    )
    cases = {"\t2024-2-29\xa0": day("2024-02-29"), "2025-01-05": day("2025-01-05")}
    assert_expression_results(
        spark, dates.parse_date, ["string"], cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_respects_time_zone(spark):
    cases = {
        "2025-01-31 14:05:09.120000 UTC\r\n": parse_datetime("2025-01-31 14:05:09.12"),
        "2025-01-31T22:30:00-03:00": parse_datetime("2025-02-01 01:30"),
        "2025-1-3T00:00:01.5Z": parse_datetime("2025-01-03 00:00:01.5"),
        "2025-01-31": parse_datetime("2025-01-31"),
    }
    invalid_inputs = (
        "2025-01-31 25:00:00",
        "2025-01-31 10:15",
        "2025-01-31 UTC",
        "2025-01-31 10:15:00Z UTC",
        "n/d",
    )
    assert_expression_results(
        spark,
        dates.parse_timestamp,
        ["string"],
        cases | dict.fromkeys((*invalid_inputs, "2025-01-31 10:15:00.1234567")),
    )


def test_months_apart_counts_month_boundaries(spark):
    cases = {
        (day("2025-02-01"), day("2025-01-31")): 1,
        (day("2024-12-31"), day("2025-02-01")): -2,
    }
    assert_expression_results(spark, dates.months_apart, ["date", "date"], cases)


def test_amount_conversions_return_scale_nine_decimal_or_null(spark):
    double_cases = {
        0.1: Decimal("0.1"),
        5e-10: Decimal("1e-9"),
        -1.0000000005: Decimal("-1.000000001"),
    }
    assert_expression_results(
        spark,
        decimals.to_amount,
        ["double"],
        double_cases | dict.fromkeys((float("nan"), float("-inf"), 1e29)),
    )
    string_cases = {" +1.5e2\t": Decimal(150), ".5": Decimal("0.5"), "3.": Decimal(3)}
    assert_expression_results(
        spark,
        decimals.parse_amount,
        ["string"],
        string_cases | dict.fromkeys(("1.250,40", "R$ 310", "-", "1e40")),
    )
    cents_cases = {
        34_002: Decimal("340.02"),
        2**63 - 1: Decimal("92233720368547758.07"),
        None: None,
    }
    assert_expression_results(spark, decimals.from_cents, ["bigint"], cents_cases)


@pytest.mark.parametrize(
    ("function", "exact"),
    [
        (decimals.add, Decimal.__add__),
        (decimals.subtract, Decimal.__sub__),
        (decimals.multiply, Decimal.__mul__),
        (decimals.ratio, Decimal.__truediv__),
    ],
)
def test_arithmetic_rounds_once_to_nine_decimal_places(spark, function, exact):
    rng = random.Random(1)

    def random_amount(max_digits):
        return Decimal(
            rng.choice((-1, 1)) * rng.randint(1, 10 ** rng.randint(1, max_digits))
        ).scaleb(-9)

    rounding_edge_pairs = [
        (Decimal(f"{sign}1e-9"), Decimal(operand))
        for sign in "+-"
        for operand in ("0.5", "2", "2.000000001")
    ]
    with localcontext(prec=100):
        max_amount = Decimal(10**38 - 1).scaleb(-9)
        pairs = rounding_edge_pairs + [
            (max_amount, Decimal(operand))
            for operand in ("1", "-1", "0.5", "2", "-1e-9")
        ]
        pairs += [
            (random_amount(left_digits), random_amount(right_digits))
            for left_digits, right_digits in ((24, 20), (38, 38))
            for _ in range(2000)
        ]
        results = {
            pair: exact(*pair).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            for pair in pairs
        }
        cases = {
            pair: result
            for pair, result in results.items()
            if abs(result) <= max_amount
        }
    assert_expression_results(spark, function, [decimals.AMOUNT_TYPE] * 2, cases)


def test_zero_divisors_and_null_operands_return_null(spark):
    null_cases = dict.fromkeys([(Decimal(1), None), (None, Decimal(1))])
    input_types = [decimals.AMOUNT_TYPE] * 2
    assert_expression_results(
        spark,
        decimals.ratio,
        input_types,
        null_cases | {(Decimal(1), Decimal(0)): None},
    )
    assert_expression_results(
        spark,
        decimals.strict_least,
        input_types,
        null_cases | {(Decimal(2), Decimal(1)): Decimal(1)},
    )
    assert_expression_results(
        spark,
        decimals.float_ratio,
        input_types,
        {(Decimal("0.3"), Decimal("0.1")): 3.0, (Decimal(1), Decimal(0)): None},
    )


def test_arithmetic_raises_only_when_result_overflows_amount_type(spark):
    large_amount = lit(Decimal(10**17))
    assert (
        spark.range(1)
        .select(decimals.try_multiply(large_amount, large_amount))
        .first()[0]
        is None
    )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        spark.range(1).select(decimals.multiply(large_amount, large_amount)).collect()
    assert_expression_results(
        spark,
        decimals.float_ratio,
        [decimals.AMOUNT_TYPE] * 2,
        {(Decimal(2**90), Decimal(2**63)): 2.0**27},
    )
