"""Tests for one-hot encoding and decoding."""

from rowsmith.functions.indicators import decode_indicators, encode_indicator_string


def test_null_and_unseen_values_encode_as_all_zeros(evaluate):
    cases = {"a": "100", "c": "001", "A": "000", None: "000"}
    assert (
        evaluate(
            lambda v: encode_indicator_string(v, ["a", "b", "c"]), "v string", cases
        )
        == cases
    )


def test_encode_returns_empty_string_without_categories(evaluate):
    assert evaluate(lambda v: encode_indicator_string(v, []), "v string", ["a"]) == {
        "a": ""
    }


def test_decode_selects_max_indicator_and_breaks_ties_by_name(evaluate):
    cases = {(1, 0): "Z", (0, 0): "A", (1, 1): "A", (2, 1): "Z", (-1, None): "Z"}
    cases[None, None] = None
    decoded = decode_indicators({"x_z": "Z", "x_a.1": "A"})
    assert evaluate(lambda *_: decoded, "x_z int, `x_a.1` int", cases) == cases
