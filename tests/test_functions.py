from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from reeltally.functions import charsets, dates, text, urls
from reeltally.schemas import BINARY, TEXT, Table, build_schema
from tests.support import create_df


def apply_to_values(spark, function, values, data_type=TEXT):
    df = create_df(
        spark,
        Table("cases", build_schema(value=data_type)),
        [(value,) for value in values],
    )
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, apply_to_values(spark, function, cases))) == cases


def test_clean_text_keeps_alphanumerics_whitespace_and_allowed_punctuation(spark):
    assert_maps(
        spark,
        text.clean_text,
        {
            "[Hot-Rod & Co_1!] a\nb": "[HotRod  Co1] ab",
            '[Ёжик: 1/2, "да".]\tx\r\n': '[Ёжик: 1/2, "да".]\tx\r',
            "🐾½\xa0雲e\N{COMBINING ACUTE ACCENT}\x1f": "½\xa0雲e\x1f",
            None: None,
        },
    )


def test_title_ends_at_first_closing_bracket_and_drops_first_character(spark):
    cases = {
        "★[a [b] c] d": "a [b",
        "plain": "lain",
        " [x] y": "[x",
        "]x": "",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_of, cases)


def test_description_starts_after_first_closing_bracket(spark):
    assert_maps(
        spark,
        text.description_of,
        {"[a] b] c": " b] c", "[a]": "", "no title": "", None: ""},
    )


def test_strip_and_rstrip_match_python(spark):
    padded = [f"{chr(code)}x{chr(code)}" for code in range(1, 0x3100)]
    assert apply_to_values(spark, text.strip, padded) == [
        value.strip() for value in padded
    ]
    assert apply_to_values(spark, text.rstrip, padded) == [
        value.rstrip() for value in padded
    ]


def test_lower_matches_python(spark):
    values = [
        f"A{chr(code)}"
        for code in range(0x20000)
        if chr(code).isalpha() and chr(code) != chr(code).swapcase()
    ]
    values += ["ΟΔΟΣ ΣΟΦΟΣ", "İSTANBUL", "STRAẞE ǅ"]
    assert apply_to_values(spark, text.lower, values) == [
        value.lower() for value in values
    ]


def test_cyrillic_and_latin_spellings_normalize_to_same_value(spark):
    cyrillic = ["Щенячий Детский", "ЁЖЫК Майя"]
    latin = ["Shchenyachiy Detskiy", "ezhyk mayya"]
    assert apply_to_values(spark, text.script_free, cyrillic) == apply_to_values(
        spark, text.script_free, latin
    )


def test_reel_id_strips_only_prefix_and_surrounding_whitespace(spark):
    assert_maps(
        spark,
        urls.reel_id_of,
        {
            f" {urls.WATCH_PREFIX}r1\t": "r1",
            f"{urls.WATCH_PREFIX}r1&t=5": "r1&t=5",
            f"{urls.WATCH_PREFIX}a{urls.WATCH_PREFIX}b": "ab",
            "https://example.org/r1": "https://example.org/r1",
            None: None,
        },
    )


def test_base_id_strips_shorts_prefix_and_url_parameters(spark):
    assert_maps(
        spark,
        urls.base_id_of,
        {f"{urls.SHORTS_PREFIX}r1?x=1": "r1", "r1&t=5#c": "r1", "R1": "R1", "#x": ""},
    )


def test_publish_date_requires_exact_format_and_valid_date(spark):
    malformed = [
        "2023-02-29 10:00:00",
        "2024-01-03 24:00:00",
        "2024-01-03 10:00:60",
        "2024-1-3 10:00:00",
        "2024-01-03",
        "2024-01-03 10:00:00\n",
        " 2024-01-03 10:00:00",
        "0000-01-01 00:00:00",
        "２０２４-01-03 10:00:00",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.publish_date_of,
        {"2024-02-29 23:59:59": date(2024, 2, 29), **dict.fromkeys(malformed)},
    )


@pytest.mark.parametrize("encoding", ["cp1251", "koi8-r", "latin-1"])
def test_single_byte_encodings_match_python(spark, encoding):
    all_bytes = bytes(range(256))
    decoded = apply_to_values(
        spark, lambda value: charsets.decode_bytes(value, encoding), [all_bytes], BINARY
    )
    assert decoded == [all_bytes.decode(encoding, "replace")]

    def encode(value):
        return charsets.encode_text(charsets.sanitize_field(value, encoding), encoding)

    mixed_text = decoded[0] + "🐾雲"
    expected = mixed_text.encode(encoding, "replace").translate(
        bytes.maketrans(b";\r\n", b"???")
    )
    assert apply_to_values(spark, encode, [mixed_text, None]) == [expected, b""]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    assert apply_to_values(
        spark,
        lambda value: charsets.decode_bytes(value, "utf8"),
        [b"a\xff\xd0\xb6"],
        BINARY,
    ) == ["a�ж"]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_unsupported_encodings_are_rejected(spark, encoding):
    with pytest.raises(ValueError, match="single-byte"):
        charsets.decode_bytes(lit(b""), encoding)
