"""Edge-case tests for column expressions. All secrets and malformed strings are synthetic."""

import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from stowage.functions import masking, text, times, watermarks
from stowage.functions.json_objects import parse_object


@pytest.fixture
def check(frame):
    """Return a function that asserts an expression maps each input to its expected output."""

    def assert_outputs(expression, expected, data_type="string"):
        df = frame(f"value {data_type}", *((value,) for value in expected))
        assert dict(df.select("value", expression(col("value"))).collect()) == expected

    return assert_outputs


def test_strip_removes_unicode_whitespace_but_not_nul(check):
    check(
        text.strip,
        {"\xa0\t a b\u2003\r\n": "a b", "\0 a": "\0 a", "\u3000": "", None: None},
    )


def test_lines_matches_python_splitlines(check):
    texts = [
        "",
        "\n",
        "a\n",
        "a\n\n",
        "a\r\nb\rc",
        "a\r\n\r\n",
        "a\vb\fc\x1cd\x85e",
        "a\x1fb",
    ]
    texts += ["a\N{LINE SEPARATOR}b\N{PARAGRAPH SEPARATOR}"]
    check(text.lines, {value: value.splitlines() for value in texts} | {None: []})


def test_tail_lines_truncates_only_long_text(check):
    def tail_non_blank_lines(value):
        return text.tail_lines(text.non_blank_lines(value), 4)

    check(
        tail_non_blank_lines,
        {" a\n \n b": "a\n b", "1\n2\n3\n4\n5": "2\n3\n4\n5", None: ""},
    )


def test_split_list_preserves_order_and_duplicates(check):
    check(text.split_list, {" b, ,a\xa0,b,": ["b", "a", "b"], " , ": [], None: []})


def test_parse_number_accepts_only_ascii_digits_within_long_range(check):
    invalid_cases = dict.fromkeys(["", " 7", "7\n", "-7", "7.0", "٧", str(2**63), None])
    check(
        text.parse_number,
        {"0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1} | invalid_cases,
    )


def test_fold_case_and_accents_matches_unicode_decomposition(check):
    def reference_fold(value):
        decomposed = unicodedata.normalize("NFD", value.lower())
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )

    letters = map(
        chr, [*range(0x20, 0x530), *range(0x1E00, 0x2000), *range(0xAC00, 0xD7A4, 97)]
    )
    words = [*letters, "NÚM 7 ", "Nu\u0301m", "Straße", "\U0001f699é", ""]
    check(
        text.fold_case_and_accents,
        {word: reference_fold(word) for word in words} | {None: None},
    )


def test_timestamps_are_not_shifted_by_dst_gap(check):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 500)
    pre_epoch = datetime(1899, 12, 31, 23, 59, 59)
    expected_hours = {
        in_dst_gap: datetime(2025, 3, 9, 2),
        pre_epoch: datetime(1899, 12, 31, 23),
    }
    check(lambda ts: times.floor_time(ts, times.HOUR), expected_hours, "timestamp_ntz")
    check(
        times.iso_text, {ts: ts.isoformat() for ts in expected_hours}, "timestamp_ntz"
    )


def test_normalize_watermark_converts_to_utc_and_only_trims_invalid_values(check):
    out_of_range = ["0001-01-01T00:00+01:00", "9999-12-31T23:30-01:00"]
    invalid_values = ["2025", "2025-02-30", "2025-03-27T25:00", *out_of_range]
    expected = {
        None: "1900-01-01 00:00:00",
        " \t": "1900-01-01 00:00:00",
        "20250327": "2025-03-27 00:00:00.000",
        "2025-03-27T14:30:00.123999": "2025-03-27 14:30:00.123",
        "2025-03-27 23:30-06:00": "2025-03-28 05:30:00.000",
        "2025-03-27T00:10:00.5-00:30": "2025-03-27 00:40:00.500",
        " junk ": "junk",
    }
    check(
        watermarks.normalize_watermark,
        expected | {value: value for value in invalid_values},
    )


def test_bind_watermark_escapes_single_quotes(check):
    def bind_to_template(watermark):
        return watermarks.bind_watermark(
            lit("'{last_run}' {LAST_RUN} '{last_run}'"), watermark
        )

    check(bind_to_template, {"x'; --": "'x''; --' {LAST_RUN} 'x''; --'"})


def test_parse_object_accepts_only_single_complete_json_object(check):
    invalid_cases = dict.fromkeys(
        [None, "", "null", '[{"a": 1}]', '{"a": 1} x', "{'a': 1}", '{"a"']
    )
    invalid_cases |= dict.fromkeys(["{}, {}", "{}] x"])
    valid_cases = {
        ' {"a": 1} ': ("1",),
        '{"A": 1}': (None,),
        '{"a": 1, "a": "x"}': ("x",),
    }
    check(lambda body: parse_object(body, "a STRING"), valid_cases | invalid_cases)


def test_token_masking_and_preview(check):
    check(masking.mask_token, dict.fromkeys([None, ""], "(empty)"))
    check(masking.mask_token, {"abcdef": "******", "abcdefg": "abc...fg"})
    check(
        masking.token_preview,
        {None: "...", "abc": "abc...", "abcdefghi": "abcdefgh..."},
    )


def test_redaction_is_literal_and_skips_empty_secrets(check):
    secrets = [lit(None), lit(""), lit("a.b"), lit("$1\\")]
    expected = {"a.b axb $1\\": "***REDACTED*** axb ***REDACTED***", None: ""}
    check(lambda detail: masking.redact(detail, secrets), expected)


def test_format_redacted_error_handles_overlapping_secrets():
    message = masking.format_redacted_error(
        OSError("etl / etl.2024"), ["etl", "etl.2024", "", None]
    )
    assert message == "OSError: ***REDACTED*** / ***REDACTED***"
