"""Tests for decoding, splitting and filtering individual log lines, using synthetic data."""

import random
from datetime import date
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.functions.dates import Period, log_date
from footfall.functions.text import (
    parse_integer,
    percent_decode,
    split_fields,
    split_tabs,
)
from footfall.functions.titles import ENGLISH_ARTICLE_RULES, ArticleFilterRules
from footfall.operators.pageviews import records
from tests.support import assert_rows, make_df, make_logs_df, collect_rows

LOG_FILE_NAME = "pageviews-20180308-000000"


def assert_maps_values(spark, column_fn, expected):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_rows(input_df.select("text", column_fn(F.col("text")))))
        == expected
    )


def test_percent_decode_is_lenient_and_decodes_only_once(spark):
    expected = {
        "C++": "C++",
        "C++%21": "C++!",
        "100%": "100%",
        "A%4": "A%4",
        "A%41": "AA",
        "%zz": "%zz",
        "%-1": "%-1",
        "%%41": "%A",
        "%2541": "%41",
        "Caf%C3%a9": "Café",
        "%FF": "�",
        "%E3%82x": "�x",
        None: None,
    }
    assert_maps_values(spark, percent_decode, expected)


def test_percent_decode_matches_urllib_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "%",
        "%",
        "+",
        "4",
        "1",
        "c",
        "3",
        "A9",
        "%C3",
        "%E3",
        "%82",
        "%F0%9F",
        "é",
        "🌋",
        " ",
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)}
    expected = {text: unquote_to_bytes(text).decode(errors="replace") for text in texts}
    assert_maps_values(spark, percent_decode, expected)


def test_fields_are_split_on_ascii_whitespace(spark):
    expected = {
        "a b c d": ["a", "b", "c", "d"],
        "a b c d\n": ["a", "b", "c", "d"],
        "a \t b\x0bc\x0c\rd  ": ["a", "b", "c", "d"],
        "  a b": ["", "a", "b"],
        "a b　c\x1f": ["a b　c\x1f"],
        " \t": [],
        "": [],
        None: None,
    }
    assert_maps_values(spark, split_fields, expected)


def test_edge_lines_are_split_on_tabs_only(spark):
    expected = {
        "a\tb": ["a", "b"],
        "a b\t\t": ["a b"],
        "\tb": ["", "b"],
        "a\t\tc": ["a", "", "c"],
        "\t\t": [],
        "": [""],
        None: None,
    }
    assert_maps_values(spark, split_tabs, expected)


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    valid_cases = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        str(2**63),
        "1.0",
        "1e3",
        "7L",
        "\x017",
        "7\n",
        "７",
        "-",
        "",
        None,
    ]
    assert_maps_values(
        spark, parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_log_date_parses_only_valid_file_names(spark):
    valid_cases = {
        LOG_FILE_NAME: date(2018, 3, 8),
        "pageviews-20200229-235959.gz": date(2020, 2, 29),
    }
    invalid_timestamps = [
        "20180229-000000",
        "20181301-000000",
        "00000101-000000",
        "20180308-240000",
    ]
    invalid_names = [f"pageviews-{ts}" for ts in invalid_timestamps] + [
        f"{LOG_FILE_NAME}.bz2",
        f"x{LOG_FILE_NAME}",
        f"{LOG_FILE_NAME}\n",
    ]
    assert_maps_values(spark, log_date, valid_cases | dict.fromkeys(invalid_names))


@pytest.mark.parametrize(
    ("step", "kept", "dropped"),
    [
        (
            records.filter_field_count,
            ["en Page 3 0"],
            ["en 3 0", "en Page 3 3 0", "en Page%203 3 0", None],
        ),
        (
            records.filter_domain,
            ["en A 3 0", "en.m A 3 0"],
            ["fr A 3 0", "EN A 3 0", "enXm A 3 0"],
        ),
        (
            records.filter_namespace,
            ["en Page 3 0", "en Talking 3 0", "en A_User:B 3 0", "en Media_talk:A 3 0"],
            [
                "en User:A 3 0",
                "en User%3AA 3 0",
                "en User%3aA 3 0",
                "en BOOK_TALK: 3 0",
            ],
        ),
        (
            records.filter_suffix,
            ["en Page 3 0", "en site.edu 3 0", "en Apng 3 0", "en A.png.old 3 0"],
            ["en Page.png 3 0", "en É.PNG 3 0", "en A_%28Disambiguation%29 3 0"],
        ),
        (
            records.filter_special_pages,
            ["en Page 3 0", "en MAIN_PAGE 3 0"],
            ["en Main_Page 3 0", "en - 3 0", "en %2D 3 0", "en 404.php 3 0"],
        ),
        (
            records.filter_first_letter,
            [
                "en Page 3 0",
                "en %C3%A9clair 3 0",
                "en 1984 3 0",
                "en {a} 3 0",
                "en `a` 3 0",
            ],
            ["en a 3 0", "en zÿ 3 0", "en %70age 3 0"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_filter_in_isolation(spark, step, kept, dropped):
    parsed_df = records.parse_lines(
        make_logs_df(spark, {LOG_FILE_NAME: kept + dropped})
    )
    assert_rows(step(parsed_df).select("line"), [(line,) for line in kept])


def test_default_rules_are_complete():
    rules = ENGLISH_ARTICLE_RULES
    assert [
        len(set(values)) for values in (rules.prefixes, rules.suffixes, rules.pages)
    ] == [34, 20, 3]


def test_cleaning_applies_custom_rules_and_period(spark):
    logs_df = make_logs_df(
        spark,
        {
            "pageviews-20191231-230000": ["de Früh 1 0"],
            "pageviews-20200102-235959.gz": [
                "de A 2 0",
                "%64e B 3 0",
                "de C++:D 4 0",
                "en A 5 0",
            ],
            "pageviews-20200103-000000": ["de Spät 6 0"],
        },
    )
    rules = ArticleFilterRules(domains=("de",), prefixes=("C++:",))
    clean_df = records.clean_pageviews(logs_df, Period(date(2020, 1, 1), 2), rules)
    assert_rows(
        clean_df.select("day_index", "title", "views"), [(1, "A", 2), (1, "B", 3)]
    )


def test_strict_cleaning_ignores_invalid_counts_in_rejected_lines(spark):
    rejected_lines = ["fr A x 0", "en a x 0", "en User:A x 0", "en A x", "en"]
    logs_df = make_logs_df(
        spark,
        {LOG_FILE_NAME: ["en A 1 junk", *rejected_lines], "misnamed": ["en A x 0"]},
    )
    clean_df = records.clean_pageviews(logs_df, strict=True).filter("views > 0")
    assert_rows(clean_df.select("title", "views"), [("A", 1)])


def test_strict_cleaning_fails_on_invalid_count_in_otherwise_valid_line(spark):
    logs_df = make_logs_df(spark, {LOG_FILE_NAME: ["en A x 0"]})
    assert records.clean_pageviews(logs_df).count() == 0
    with pytest.raises(
        PySparkException, match=f"not an integer in {LOG_FILE_NAME}: en A x 0"
    ):
        records.clean_pageviews(logs_df, strict=True).count()
