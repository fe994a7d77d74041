"""Iterative decoding of nested hex, base64 and percent encodings, entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter strings of hex digits or base64 characters are usually plain words or numbers.
MIN_ENCODED_LENGTH = 16

_HEX = r"\A[0-9A-Fa-f]++\z"
_BASE64 = r"\A[A-Za-z0-9+/]++={0,2}\z"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"


def unwrap(text: Column) -> Column:
    """Decode nested encodings into a struct of ``layers`` (outermost first) and binary ``data``.

    Each step decodes the first of ``hex``, ``base64`` and ``percent`` that applies to the whole
    string. Decoding stops when none applies or the bytes are not valid UTF-8. Null input returns
    null.

    Every step shortens the string, so the input length bounds the number of layers. Steps run in
    chunks of doubling size, so a fully decoded value skips O(log n) chunks rather than one step
    per byte.
    """

    def run_decode_steps(state: Column, exponent: Column) -> Column:
        steps = F.sequence(F.lit(1), F.pow(F.lit(2), exponent).cast("int"))
        decoded_state = F.aggregate(steps, state, lambda acc, _: _decode_one_layer(acc))
        return F.when(state["done"], state).otherwise(decoded_state)

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.octet_length(text) + 1)))
    initial_state = _make_decode_state(
        F.array().cast("array<string>"), text.cast("binary"), False
    )
    return F.aggregate(
        exponents,
        initial_state,
        run_decode_steps,
        lambda state: state.dropFields("done"),
    )


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def _make_decode_state(layers: Column, data: Column, done: bool) -> Column:
    return F.struct(
        layers.alias("layers"), data.alias("data"), F.lit(done).alias("done")
    )


def _decode_one_layer(state: Column) -> Column:
    text = state["data"].cast("string")
    length = F.octet_length(state["data"])

    def matches_encoding(pattern: str, block_size: int) -> Column:
        return (
            (length >= MIN_ENCODED_LENGTH)
            & (length % block_size == 0)
            & text.rlike(pattern)
        )

    def advance_state(layer: str, data: Column) -> Column:
        return _make_decode_state(
            F.concat(state["layers"], F.lit([layer])), data, False
        )

    final_state = _make_decode_state(state["layers"], state["data"], True)
    return (
        F.when(state["done"] | ~F.is_valid_utf8(text), final_state)
        .when(matches_encoding(_HEX, 2), advance_state("hex", F.unhex(text)))
        .when(matches_encoding(_BASE64, 4), advance_state("base64", F.unbase64(text)))
        .when(
            text.rlike(_PERCENT_ESCAPE), advance_state("percent", _percent_decode(text))
        )
        .otherwise(final_state)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes to bytes.

    Unlike ``url_decode``, this preserves ``+`` and unescaped ``%`` and can return arbitrary bytes.
    """

    def token_to_hex(token: Column) -> Column:
        is_escape = token.startswith("%") & (token != "%")
        return F.when(is_escape, F.substring(token, 2, 2)).otherwise(F.hex(token))

    tokens = F.regexp_extract_all(text, F.lit(f"{_PERCENT_ESCAPE}|%|[^%]++"), 0)
    return F.unhex(F.array_join(F.transform(tokens, token_to_hex), ""))
