import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from spokehouse.functions.dates import age_in_years, date_from_parts, try_add_days
from spokehouse.functions.fields import ERROR_CODES, is_faulty, parse_field
from spokehouse.functions.numbers import rounded_ratio
from spokehouse.periods import Period
from spokehouse.schemas import DATE, BOOLEAN, INT, MONEY, TEXT, Field
from tests.builders import day, rows


@pytest.mark.parametrize(("as_of", "age"), [("2017-02-28", 36), ("2017-03-01", 37)])
def test_leap_day_birthday_falls_on_first_of_march(build, as_of, age):
    df = build.frame("dob date", [("1980-02-29",), (None,)])
    assert rows(df.select(age_in_years(col("dob"), day(as_of)))) == [(age,), (None,)]


def test_date_from_parts_returns_null_for_invalid_dates(build):
    parts = [
        (2016, 2, 29),
        (2018, 2, 29),
        (2018, 13, 1),
        (0, 1, 1),
        (10_000, 1, 1),
        (None, 1, 1),
    ]
    result_df = build.frame("y int, m int, d int", parts).select(
        date_from_parts(*map(col, "ymd"))
    )
    assert rows(result_df) == [(date(2016, 2, 29),)] + [(None,)] * 5


def test_try_add_days_returns_null_when_out_of_range(build):
    cases = [
        ("9999-12-30", 1),
        ("9999-12-31", 1),
        ("0001-01-01", -1),
        ("2018-01-01", 2**40),
    ]
    result_df = build.frame("d date, n long", cases).select(
        try_add_days(col("d"), col("n"))
    )
    assert rows(result_df) == [(date.max,), (None,), (None,), (None,)]


@pytest.mark.parametrize("places", [1, 2, 5])
def test_rounded_ratio_matches_exact_half_up_rounding(build, places):
    rng = random.Random(places)
    midpoint = 5 * 10 ** (15 - places)
    pairs = [
        (midpoint, 10**16),
        (midpoint - 1, 10**16),
        (-midpoint, 10**16),
        (1005, 1000),
        (1, -8),
    ]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([3, 8, 40, 64])) for _ in range(200)
    ]

    def compute_expected_ratio(numerator, denominator):
        scaled = Fraction(numerator, denominator) * 10**places
        return (
            math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled) / 10**places
        )

    df = build.frame("n long, d long", [*pairs, (1, 0), (None, 1)])
    result = rows(df.select(rounded_ratio(col("n"), col("d"), places)))
    assert result == [(compute_expected_ratio(*pair),) for pair in pairs] + [
        (None,),
        (None,),
    ]


# The invalid values are synthetic test data.
@pytest.mark.parametrize(
    ("field", "accepted", "refused", "reason"),
    [
        (
            Field("f", TEXT, 2),
            {" ab ": "ab", "😀😀": "😀😀", "\t": "\t"},
            ["abc", "a b"],
            "too_long",
        ),
        (
            Field("f", DATE),
            {" 2016-02-29 ": date(2016, 2, 29), "0001-01-01": date.min},
            [
                "2019-02-29",
                "2019-1-5",
                "1991",
                "0000-01-01",
                "2019-01-05 10:30",
                "2019-01-05\n",
            ],
            "bad_date",
        ),
        (
            Field("f", BOOLEAN),
            {"Yes": True, "T": True, "1": True, "no": False, "FALSE": False},
            ["on", "2", "\ttrue", "yeſ"],
            "bad_boolean",
        ),
        (
            Field("f", INT),
            {"3.0": 3, "+007": 7, "-2147483648.000": -(2**31), "0" * 50 + "1": 1},
            ["3.5", "3.", "two", "2147483648", "1e3", "٣"],
            "bad_number",
        ),
        (
            Field("f", MONEY),
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "1.00004" + "9" * 60: Decimal(1),
                "0" * 60 + "2": Decimal(2),
                "99999999999999.99994": Decimal("99999999999999.9999"),
            },
            ["99999999999999.99995", "9" * 60, ".5", "5.", "1,5", "1e3", "$5", "NaN"],
            "bad_number",
        ),
    ],
    ids=["text", "date", "flag", "int", "money"],
)
def test_field_parsing_and_validation(build, field, accepted, refused, reason):
    blank_values = [None, "", "   "]
    raw_df = build.frame(
        "raw string", [(text,) for text in [*accepted, *refused, *blank_values]]
    )
    parsed_col = parse_field(col("raw"), field)
    is_invalid = is_faulty(col("raw"), parsed_col, field).eqNullSafe(True)
    assert rows(raw_df.filter(is_invalid)) == [(text,) for text in refused]
    valid_rows = rows(raw_df.filter(~is_invalid).select(parsed_col))
    assert valid_rows == [(value,) for value in accepted.values()] + [(None,)] * len(
        blank_values
    )
    assert ERROR_CODES[field.type] == reason


def test_periods():
    week = Period(day("2018-01-08"), day("2018-01-14"))
    assert week.n_days == 7
    assert week.preceding() == Period(day("2018-01-01"), day("2018-01-07"))
    with pytest.raises(ValueError):
        Period(week.last, week.first)
