"""Tests of column expressions against plain Python equivalents. Numbers and corrupted strings are synthetic."""

from __future__ import annotations

import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from apolaris.functions import cpf, dates, text


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_strip_removes_exactly_unicode_whitespace(spark):
    values = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)]
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]


def test_clean_uses_full_unicode_case_mapping_and_is_idempotent(spark):
    values = [f" {chr(code)}x " for code in range(0x180)] + ["ﬁ", "ΐ", "", " \t"]
    cleaned = evaluate(spark, text.clean, values)
    assert cleaned == [value.strip().upper() for value in values]
    assert evaluate(spark, text.clean, cleaned) == cleaned


def test_normalise_name_applies_ascii_folding_last(spark):
    expected = {
        " d'ávila ": "DAVILA",
        "d´Arc": "D'ARC",
        "æþðøÿñç": "AEThDOYNC",
        "Mª\xa0º": "Ma o",
        "Weiß": "WEISS",
        "' x '": " X ",
        "Łź東": "ŁŹ東",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.normalise_name, expected) == list(expected.values())


def test_repairs_only_one_layer_of_utf8_as_latin1_mojibake(spark):
    mojibake = "São".encode().decode("latin-1")
    double_mojibake = mojibake.encode().decode("latin-1")
    expected = {mojibake: "São", double_mojibake: mojibake} | dict.fromkeys(
        ["São", "Sao", f"{mojibake}東", "\xc0\x80", "\xed\xa0\x80"]
    )
    assert evaluate(spark, text.ungarble, expected) == list(expected.values())


@pytest.mark.parametrize("stride", [2, text.SIGNATURE_STRIDE])
def test_strings_share_signature_iff_within_one_edit(spark, monkeypatch, stride):
    monkeypatch.setattr(text, "SIGNATURE_STRIDE", stride)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("AB1", repeat=length)
    ]
    signatures = dict(
        zip(words, map(set, evaluate(spark, text.one_edit_signatures, words)))
    )

    def get_one_edit_variants(word: str) -> set[str]:
        positions = range(len(word) + 1)
        edits = itertools.product(positions, ("", "A", "B", "1"), (0, 1))
        return {
            word[:pos] + inserted + word[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    for word in words:
        assert {
            other for other in words if signatures[word] & signatures[other]
        } == get_one_edit_variants(word) & set(words)


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_parse_date_accepts_valid_dates_and_rejects_malformed_ones(request, session):
    def to_iso_date_or_none(day: int, month: int, year: int) -> str | None:
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    date_parts = list(
        itertools.product(range(33), range(14), (0, 1, 1582, 1900, 2000, 2021, 9999))
    )
    expected = {
        f"{d:0{width}d}/{m:0{width}d}/{y:04d}": to_iso_date_or_none(d, m, y)
        for d, m, y in date_parts
        for width in (1, 2)
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "01/02/20",
            "1/2/02020",
            " 1/2/2020",
            "1/2/2020\n",
            "001/2/2020",
            "١/2/2020",
        ]
    )
    session = request.getfixturevalue(session)
    assert evaluate(
        session, lambda value: dates.parse_date(value).cast("string"), expected
    ) == list(expected.values())
    malformed = [raw is not None and parsed is None for raw, parsed in expected.items()]
    assert evaluate(session, dates.is_malformed_date, expected) == malformed


def test_date_keys_and_labels(spark):
    def build_date_attributes(day):
        return F.struct(
            dates.date_key(day),
            dates.month_key(day),
            dates.weekday_name(day),
            dates.month_name(day),
        )

    assert evaluate(
        spark,
        build_date_attributes,
        [date(2000, 1, 1), date(2024, 3, 31), None],
        "date",
    ) == [
        (20000101, 200001, "sab", "Janeiro"),
        (20240331, 202403, "dom", "Março"),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(("hour", "ends_today"), [(0, False), (12, True)])
def test_policy_expires_just_after_midnight_on_end_date(spark, hour, ends_today):
    end_dates = [date(2021, 6, 29), date(2021, 6, 30), date(2021, 7, 1), None]
    flags = evaluate(
        spark,
        lambda end: dates.has_expired(end, datetime(2021, 6, 30, hour)),
        end_dates,
        "date",
    )
    assert flags == [True, ends_today, False, False]


def test_cpf_normalisation_and_check_digit_validation(spark):
    expected = {
        "529.982.247-25": "52998224725",
        "191": "00000000191",
        "isento": None,
        "123456789012": None,
        None: None,
    }
    assert evaluate(spark, cpf.cpf_digits, expected) == list(expected.values())
    numbers = ["52998224725", "00000000191", "52998224726", "52998224735"]
    assert evaluate(spark, cpf.passes_check, numbers) == [True, True, False, False]
