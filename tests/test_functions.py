"""Tests for scalar value parsing. The malformed inputs are synthetic."""

import itertools
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger import Settings
from menuledger.functions import numbers, text, times
from menuledger.functions.sql import literal
from menuledger.operators.loading import build_exact_menu_items, normalize_categories
from tests import brute_force
from tests.support import (
    make_analysis,
    collect_by_key,
    menu_row,
    collect_rows,
    sale_row,
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, expr, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.selectExpr(f"{expr} AS value").toArrow()["value"].to_pylist()


def short_number_texts():
    return [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("05.e-+ \xa0x", repeat=length)
    ]


def test_number_parsing_matches_exact_fractions(spark):
    texts = [
        *short_number_texts(),
        None,
        "nan",
        "inf",
        "Infinity",
        "1d",
        "0x1p3",
        "١٢",
        "1e9",
        "999999999.5",
        "1\n",
        "9" * 60,
        *(
            "2.2949999999999999",
            "-2.2950000000000001",
            "1e-9",
            "-1e-27",
            "999999999.999999999",
            "99999999999999999e-8",
        ),
        *(
            "2.9999999999999999",
            "0.99999999999999999",
            "0.000000010001",
            "0" * 50 + "1.5" + "0" * 50,
        ),
    ]
    expected = list(map(brute_force.number, texts))
    assert evaluate(spark, numbers.parse_exact("text"), texts) == expected
    assert evaluate(spark, numbers.parse_count("text", "bigint"), texts) == [
        value and int(value) for value in expected
    ]
    for actual, value in zip(
        evaluate(spark, numbers.parse_amount("text"), texts), expected
    ):
        if actual != value:
            assert (
                abs(Fraction(actual) - value) < Fraction(1, 10**8)
                and Fraction(actual) * value > 0
            )
            assert all(
                round(Fraction(actual), places) == round(value, places)
                for places in range(7)
            )


def test_loading_rounds_and_truncates_from_exact_input_values(spark):
    prices = {
        "Pie": ("7.50", "2.2949999999999999"),
        "Salt": ("1e-9", "0"),
        "Yacht": ("999999999.999999999", "0.005"),
    }
    lines = [
        sale_row("Pie", "2.9999999999999999"),
        sale_row("Salt", "0.99999999999999999"),
    ]
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row(name, *amounts) for name, amounts in prices.items()],
        order_lines=lines,
    )
    menu = collect_by_key(build_exact_menu_items(analysis.parsed_menu), "item_name")
    assert {
        name: (row["sell_price"], row["gp_per_unit"]) for name, row in menu.items()
    } == {
        "Pie": (Decimal("7.5"), Decimal("5.21")),
        "Salt": (Decimal("1e-9"), 0),
        "Yacht": (Decimal("999999999.999999999"), Decimal("999999999.99")),
    }
    assert collect_by_key(analysis.sales, "item_name", "qty") == {"Pie": 2}
    assert collect_by_key(analysis.performance, "item_name", "gross_profit") == {
        "Pie": Decimal("10.42"),
        "Salt": 0,
        "Yacht": 0,
    }


def test_huge_exponents_neither_fail_nor_hang(spark):
    texts = [
        "1e-999999999",
        "1e999999999",
        "0e400",
        "1e2147483647",
        "12e2147483647",
        "1e99999999999999",
    ]
    assert evaluate(spark, numbers.parse_amount("text"), texts) == [
        0,
        None,
        0,
        None,
        None,
        None,
    ]


def test_parse_money_strips_currency_symbols(spark):
    cases = {
        "£1,250.00": "1250",
        "EUR 4.20": "4.2",
        "14,50": "1450",
        "¥ 300": "300",
        "2.295 $": "2.295",
        "1E2": "12",
    }
    assert evaluate(spark, numbers.parse_money("text"), [*cases, "4 usd"]) == [
        *map(Decimal, cases.values()),
        None,
    ]


def test_parse_time_matches_reference_on_mutated_timestamps(spark):
    texts = {
        None,
        "",
        "0000-01-01",
        "01/01/0000",
        "0999-01-01 10:00:00",
        "2023-02-29",
        "2024-02-29",
        "2024-03-10 02:30:00",
    }
    for valid in (
        "2024-03-09 19:05:41",
        "2024-03-09T19:05",
        "12/03/2024 19:05:41",
        "23/09/2024",
        "2024-03-09",
    ):
        for pos, char in itertools.product(
            range(len(valid) + 1), ["", *"01369-:/T Z+.\t\xa0٣"]
        ):
            texts |= {
                valid[:pos] + char + valid[pos + 1 :],
                valid[:pos] + char + valid[pos:],
            }
    for positions in itertools.combinations(range(19), 2):
        for chars in itertools.product("1-:. Z", repeat=2):
            texts.add(
                "".join(
                    dict(zip(positions, chars)).get(i, c)
                    for i, c in enumerate("2024-03-09 19:05:41")
                )
            )
    texts = list(texts)
    assert dict(zip(texts, evaluate(spark, times.parse_time("text"), texts))) == {
        t: brute_force.parse_timestamp(t) for t in texts
    }


def test_day_first_changes_only_ambiguous_dates(spark):
    parsed = evaluate(
        spark,
        times.parse_time("text", day_first=True),
        ["03/09/2024", "09/23/2024", "2024-03-09"],
    )
    assert parsed == [datetime(2024, 9, 3), datetime(2024, 9, 23), datetime(2024, 3, 9)]


@few_examples
@given(
    st.lists(
        st.none() | st.text(text.WHITE_SPACE + "a~!é🍜\u200b\x00", max_size=5),
        min_size=60,
        max_size=120,
    )
)
def test_clean_name_trims_only_surrounding_whitespace(spark, names):
    assert evaluate(spark, text.clean_name("text"), names) == [
        brute_force.trim(name) for name in names
    ]


@few_examples
@given(
    st.lists(
        st.text("a'\"\\%_${}\n;-é`") | st.just("${spark.app.name}"),
        min_size=20,
        max_size=40,
    )
)
def test_sql_literal_round_trips_any_string(spark, values):
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_equal_fractions_give_equal_ratios(spark):
    scales = ["0.01", "0.07", "1.1", "33.33", "987654321.23", "123456789012345.67"]
    amount = numbers.cast_money("text")
    for numerator, denominator in [(1, 3), (7, 10), (-22, 7)]:
        ratios = set(
            evaluate(
                spark,
                numbers.ratio(
                    numbers.cast_money(f"{numerator} * {amount}"),
                    f"{denominator} * {amount}",
                ),
                scales,
            )
        )
        assert len(ratios) == 1
        assert ratios.pop() == pytest.approx(
            float(Fraction(numerator, denominator)), rel=1e-15
        )


def test_ratio_is_zero_without_a_positive_denominator_and_never_overflows(spark):
    expr = numbers.ratio(numbers.cast_money("1e21"), numbers.cast_money("text"))
    assert evaluate(spark, expr, ["0", "-1", None, "0.001"]) == [
        0,
        0,
        0,
        pytest.approx(1e24),
    ]


def test_normalize_categories(spark):
    cases = {
        "MAINS": ("Mains", "alias"),
        " entrees\xa0": ("Mains", "alias"),
        "mainss": ("Mains", "fuzzy"),
        "Sliders": ("Sides", "fuzzy"),
        "Drinx": ("Drinks", "fuzzy"),
        "breakfast SPECIALS": ("Breakfast Specials", "kept"),
        "small-plates": ("Small-Plates", "kept"),
        "2for1 deals": ("2For1 Deals", "kept"),
        " \t": ("Uncategorized", "blank"),
        None: ("Uncategorized", "blank"),
    }
    normalized_df = normalize_categories(
        spark.createDataFrame(pa.table({"category": list(cases)}))
    )
    assert [
        (row["category"], row["match_type"]) for row in collect_rows(normalized_df)
    ] == list(cases.values())


@pytest.mark.parametrize(
    "values",
    [{"volume_quantile": 1.1}, {"puzzle_price_change": -1}, {"mains_keywords": "main"}],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)


def test_settings_from_json(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"elasticity": -0.3, "mains_keywords": ["grill"]}')
    assert Settings.from_json(str(path)) == Settings(
        elasticity=-0.3, mains_keywords=("grill",)
    )
    path.write_text('{"elasticty": -0.3}')
    with pytest.raises(ValueError, match="elasticty"):
        Settings.from_json(str(path))
