"""Tests for column expressions: key matching, strict parsing and encryption."""

import hmac
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from estate_analytics.functions import parsing
from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.keys import match_key, significant_length
from estate_analytics.functions.periods import shift_months
from tests.comparison import physical_plan
from tests.tables import OTHER_KEY, TEST_KEY, make_df

# Synthetic SSN values.
SENSITIVE_VALUES = ["900-00-0001", "900-00-0001", " padded ", "", "żółć😀", None]

# Synthetic inputs, many deliberately malformed, mapped to their expected results.
EXPECTED = {
    match_key: {
        "A1": "a1",
        "a1  ": "a1",
        " A1": " a1",
        "É\t": "é\t",
        "A\xa0": "a\xa0",
        "": "",
        None: None,
    },
    significant_length: {"ab  ": 2, " ab": 3, "ab\n": 3, "😀": 1, None: None},
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2023-2-03",
                "2023-02",
                "2023-02-03\n",
                "２023-02-03",
                "",
                None,
            ]
        ),
    },
    parsing.parse_time: {
        "00:00": 0,
        "09:30": 34_200,
        "23:59:59": 86_399,
        **dict.fromkeys(
            [
                "24:00",
                "25:00:00",
                "9:30",
                "09:60",
                "09:30:60",
                "09:30:",
                "09:30 ",
                "noon",
                None,
            ]
        ),
    },
    parsing.parse_bit: {
        "1": True,
        "TrUe": True,
        "0": False,
        "FALSE": False,
        **dict.fromkeys([" 1", "10", "t", None]),
    },
    parsing.is_valid_phone: {
        **dict.fromkeys(["212-555-0100", "100-000-0000"], True),
        **dict.fromkeys(
            [
                "012-555-0100",
                "2125550100",
                "212-555-010x",
                "212-555-01000",
                "212-555-0100\n",
            ],
            False,
        ),
        **dict.fromkeys(["２12-555-0100", "", None], False),
    },
}


def evaluate(spark, function, texts) -> list:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.select(function(col("text"))).collect()]


@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert evaluate(spark, function, EXPECTED[function]) == list(
        EXPECTED[function].values()
    )


def test_shift_months_crosses_years():
    shifted = [shift_months(date(2024, 1, 31), months) for months in (-13, 0, 11)]
    assert shifted == [date(2022, 12, 1), date(2024, 1, 1), date(2024, 12, 1)]


def test_encryption_round_trip_preserves_values(spark, cipher):
    assert (
        evaluate(
            spark, lambda text: cipher.decrypt(cipher.encrypt(text)), SENSITIVE_VALUES
        )
        == SENSITIVE_VALUES
    )


def test_identical_plaintexts_produce_distinct_ciphertexts(spark, cipher):
    assert len(set(evaluate(spark, cipher.encrypt, SENSITIVE_VALUES[:1] * 50))) == 50


def test_decryption_fails_with_wrong_key(spark, cipher):
    other_cipher = Cipher(spark, OTHER_KEY)
    assert evaluate(
        spark, lambda text: cipher.can_decrypt(cipher.encrypt(text)), ["x", None]
    ) == [True, None]
    assert evaluate(
        spark, lambda text: other_cipher.can_decrypt(cipher.encrypt(text)), ["x", None]
    ) == [False, None]
    with pytest.raises(PySparkException):
        evaluate(spark, lambda text: other_cipher.decrypt(cipher.encrypt(text)), ["x"])


def test_fingerprint_is_hmac_of_match_key(spark, cipher):
    expected = hmac.digest(
        hmac.digest(TEST_KEY, b"fingerprint", "sha256"), "äb".encode(), "sha256"
    )
    assert evaluate(spark, cipher.fingerprint, ["äb", "ÄB  ", None]) == [
        expected,
        expected,
        None,
    ]


def test_key_is_not_exposed_in_physical_plan(spark, cipher):
    encrypted_df = cipher.seal(spark.range(3).selectExpr("string(id) AS ssn"), "ssn")
    encrypted_df.collect()
    assert TEST_KEY.hex() not in physical_plan(encrypted_df).lower()


def test_key_must_have_128_bits(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        Cipher(spark, b"short")
