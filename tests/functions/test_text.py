"""Tests for string splitting and parsing."""

from rowsmith.functions import text


def test_get_split_part_returns_null_if_missing_and_preserves_empty_parts(evaluate):
    cases = {
        "F/1/P": "P",
        "F/1/P/x": "P",
        "F/1/": "",
        "F/P": None,
        "": None,
        None: None,
    }
    assert (
        evaluate(lambda t: text.get_split_part(t, "/", 2), "t string", cases) == cases
    )


def test_separator_is_not_treated_as_regex(evaluate):
    cases = {"a.|b": "b", "axb": None}
    assert (
        evaluate(lambda t: text.get_split_part(t, ".|", 1), "t string", cases) == cases
    )


def test_get_first_part_preserves_leading_zeros(evaluate):
    cases = {"0003_02": "0003", "a_b_c": "a", "solo": "solo", "_1": "", None: None}
    assert evaluate(lambda t: text.get_first_part(t, "_"), "t string", cases) == cases


def test_last_piece_uses_default_only_for_null(evaluate):
    cases = {"F/1/S": "S", "F/1/": "", "loft": "loft", None: "Unknown"}
    assert (
        evaluate(lambda t: text.last_piece(t, "/", "Unknown"), "t string", cases)
        == cases
    )


def test_parse_decimal_accepts_only_decimal_notation(evaluate):
    cases = {"12": 12.0, " -1.5 ": -1.5, "+1E2": 100.0, ".5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(
        ["12d", "1f", "inf", "NaN", "0x10", "1,5", "", " ", "1\n", "١", None]
    )
    assert evaluate(text.parse_decimal, "t string", cases) == cases


def test_parse_integer_accepts_only_64_bit_integers(evaluate):
    cases = {"0003": 3, " +7 ": 7, "9223372036854775807": 2**63 - 1}
    cases |= dict.fromkeys(["9223372036854775808", "7.0", "1e2", "\t7", "", None])
    assert evaluate(text.parse_integer, "t string", cases) == cases


def test_parse_boolean_accepts_only_true_and_false(evaluate):
    cases = {
        "TRUE": True,
        " false ": False,
        "yes": None,
        "1": None,
        "t": None,
        None: None,
    }
    assert evaluate(text.parse_boolean, "t string", cases) == cases


def test_null_markers_require_exact_match(evaluate):
    cases = {"NA": None, "": None, "na": "na", " NA": " NA", None: None}
    assert (
        evaluate(lambda t: text.null_if_in(t, ["", "NA"]), "t string", cases) == cases
    )
