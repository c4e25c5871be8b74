"""Test HMAC pseudonymization. All secrets in this file are dummy test values."""

import hashlib
import hmac

import pytest

from furrow.functions.pseudonyms import (
    DEMO_KEY,
    SECOND_DEMO_KEY,
    Pseudonymizer,
    clear_text,
)
from furrow.operators.identity import pseudonymize_entity, pseudonymize_key
from tests.support import get_query_plan, collect_column

# HMAC-BLAKE2b-512 of "101_2020" with the demo key, computed with the openssl CLI.
EXPECTED_DIGEST = (
    "54227b686c62d9c4e465403f03a42f62b2b9c5d1b16565b469e8d66aa2cbf435"
    "dce359b45a68d7e794227d206cbab4053a6967162858890933fa014a7fe57a91"
)


def test_pseudonym_matches_known_digest(spark):
    df = spark.createDataFrame([(101, 2020)], "farm bigint, year int")
    assert collect_column(pseudonymize_key(df, "farm", "year", DEMO_KEY), "ID") == [
        EXPECTED_DIGEST
    ]


@pytest.mark.parametrize("algorithm", ["blake2b", "sha256"])
@pytest.mark.parametrize("secret", ["schlüssel", "long" * 50], ids=["short", "long"])
def test_pseudonyms_are_standard_hmacs(spark, algorithm, secret):
    values = ["BE1", "", "Zürich \U0001f404", "BE1"]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "id string"
    ).coalesce(1)
    hash_fn = getattr(hashlib, algorithm)
    expected = [
        hmac.new(secret.encode(), value.encode(), hash_fn).hexdigest()
        for value in values
    ]
    pseudonymized_df = pseudonymize_entity(df, "id", Pseudonymizer(secret, algorithm))
    assert collect_column(pseudonymized_df, "farm") == [*expected, None]


@pytest.mark.parametrize("algorithm", ["blake2b", "sha256"])
def test_query_plans_do_not_leak_key_or_hmac_pads(spark, capsys, algorithm):
    secret = b"made-up secret"
    pseudonymized_df = pseudonymize_entity(
        spark.range(3), "id", Pseudonymizer(secret.decode(), algorithm)
    )
    pseudonymized_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        pseudonymized_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    for key_material in (
        bytes(byte ^ pad for byte in secret) for pad in (0, 0x36, 0x5C)
    ):
        assert (
            key_material.hex() not in plans
            and key_material.decode().lower() not in plans
        )


def test_key_format_uses_decimal_notation_and_null_token(spark):
    df = spark.createDataFrame(
        [(1e10, 2020), (None, 2020), (1.5, None)], "id double, year int"
    )
    with_token_df = pseudonymize_key(df, "id", "year", clear_text)
    assert collect_column(with_token_df, "ID") == [
        "10000000000_2020",
        "NA_2020",
        "1.5_NA",
    ]
    without_token_df = pseudonymize_key(df, "id", "year", clear_text, null_token=None)
    assert collect_column(without_token_df, "ID") == ["10000000000_2020", None, None]


def test_secret_resolves_from_argument_or_first_line_of_key_file(tmp_path):
    key_file = tmp_path / "key"
    key_file.write_bytes(b"first line \r\nsecond line\n")
    assert Pseudonymizer.resolve(key_file=key_file).secret == "first line "
    assert Pseudonymizer.resolve("given", key_file).secret == "given"


def test_rejects_empty_secret(tmp_path):
    key_file = tmp_path / "key"
    key_file.write_text("\nsecond line\n")
    for kwargs in ({"secret": ""}, {"key_file": key_file}, {}):
        with pytest.raises(ValueError):
            Pseudonymizer.resolve(**kwargs)


def test_secret_does_not_appear_in_plan_or_repr(spark):
    pseudonymized_df = pseudonymize_entity(spark.range(3), "id", DEMO_KEY)
    assert DEMO_KEY.secret not in get_query_plan(pseudonymized_df) + repr(DEMO_KEY)
    assert DEMO_KEY.fingerprint != SECOND_DEMO_KEY.fingerprint


def test_null_check_on_pseudonym_skips_hashing(spark):
    pseudonymized_df = pseudonymize_entity(
        spark.range(3).selectExpr("nullif(id, 1) AS id"), "id", DEMO_KEY
    )
    non_null_df = pseudonymized_df.filter("farm IS NOT NULL").select("id")
    assert "EvalPython" not in get_query_plan(non_null_df) and collect_column(
        non_null_df
    ) == [0, 2]
