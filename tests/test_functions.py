from __future__ import annotations

from datetime import date, timedelta

import pytest

from rollbook.frames import create_arrow_dataframe
from rollbook.functions import addresses, dates, text
from tests.support import FEB, JAN, MAR, NOON


def evaluate(spark, function, cases, data_type="string"):
    """Apply a column function to each test case, given as one argument or a tuple of arguments."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [f"c{i}" for i in range(len(rows[0]))]
    df = create_arrow_dataframe(
        spark, rows, ", ".join(f"{name} {data_type}" for name in columns)
    )
    return dict(zip(cases, (row[0] for row in df.select(function(*columns)).collect())))


TEXT_CASES = {
    text.squeeze_spaces: {
        " 100  MAIN   ST ": "100 MAIN ST",
        "\ta\xa0 ": "\ta\xa0",
        None: None,
    },
    text.tidy: {" cañada  rd": "CAÑADA RD", "straße": "STRASSE", "  ": ""},
    text.is_stated: {"A": True, "**": True, " * ": False, " ": False, None: False},
    text.trigrams: {
        "AAAA B": ["AAA", "AA ", "A B"],
        "\U0001d40b\nb": ["\U0001d40b\nb"],
        "AB": [],
    },
    text.single_deletions: {"ANÑ": ["NÑ", "AÑ", "AN", "ANÑ"], "AA": ["A", "AA"]},
    addresses.strip_zero_number: {
        "0 OAK RD": "OAK RD",
        "10 OAK RD": "10 OAK RD",
        "0 0 OAK": "0 OAK",
        "0 " + "W" * 90: "W" * 80,
    },
    addresses.join_address_lines: {
        ("1 ELM", "APT 2"): "1 ELM, APT 2",
        ("1 ELM", " "): "1 ELM",
        ("1 ELM", None): "1 ELM",
        ("1 ELM", "  "): "1 ELM,   ",
        (None, "APT 2"): None,
    },
    addresses.default_state: {"": "FL", " ": "FL", None: "FL", "GA": "GA"},
    addresses.domestic_zip5: {
        ("342051234", "USA"): "34205",
        ("342051234", "UNITED STATES"): "34205",
        ("342051234", ""): "342051234",
        ("342051234", None): "342051234",
    },
    dates.record_date: {
        "02/29/2016": date(2016, 2, 29),
        "01/01/0001": date(1, 1, 1),
        **dict.fromkeys(
            ["02/29/2015", "2/9/2016", "02/09/2016\n", "2016-02-09", "01/01/0000", None]
        ),
    },
    dates.label_to_date: {
        "Nov_13_2018": date(2018, 11, 13),
        "Nov_3_2018": date(2018, 11, 3),
        **dict.fromkeys(
            ["Feb_30_2019", "NOV_13_2018", "Abc_13_2018", "Nov_013_2018", "Nov_0_2018"]
        ),
    },
    dates.filename_to_date: {
        "import_20181113.db": date(2018, 11, 13),
        **dict.fromkeys(
            ["import_20170231.db", "import_20181113.db.bak", "import_20181113xdb"]
        ),
    },
}
DATE_CASES = {
    dates.date_to_label: {JAN: "Jan_08_2019"},
    dates.date_to_filename: {JAN: "import_20190108.db", None: None},
    dates.completed_years: {
        (date(2000, 2, 29), date(2018, 2, 28)): 17,
        (date(2000, 2, 29), date(2018, 3, 1)): 18,
        (JAN, JAN): 0,
    },
    dates.widen_interval: {(FEB, FEB, JAN): (JAN, FEB), (JAN, MAR, FEB): (JAN, MAR)},
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_string_column_functions(spark, function):
    assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


@pytest.mark.parametrize("function", DATE_CASES)
def test_date_column_functions(spark, function):
    assert (
        evaluate(spark, function, DATE_CASES[function], "date") == DATE_CASES[function]
    )


def test_custom_snapshot_filenames_round_trip(spark):
    def round_trip(date_col):
        return dates.filename_to_date(
            dates.date_to_filename(date_col, "roll+", ".gpkg"), "roll+", ".gpkg"
        )

    assert evaluate(spark, round_trip, [JAN], "date") == {JAN: JAN}


def test_elapsed_minutes(spark):
    interval = (NOON, NOON + timedelta(seconds=90))
    assert evaluate(spark, dates.elapsed_minutes, [interval], "timestamp") == {
        interval: 1.5
    }


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    cases = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    assert len(set(evaluate(spark, text.fingerprint, cases).values())) == len(cases)
