"""Test signature rules and layered decoding against Python references. All payloads are synthetic."""

import base64
import hashlib
import random
import re
from urllib.parse import quote_from_bytes, unquote_to_bytes

import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    assert_matches_sql,
    make_df,
    make_attack_log,
    get_physical_plan,
    to_sorted_tuples,
    write_tables,
)
from vigilog import cli
from vigilog.operators import signatures
from vigilog.operators.decoding import decode_payloads
from vigilog.operators.signatures import scan_payloads
from vigilog.plans.screening import run_signature_scan
from vigilog.queries import packets, packets_sql
from vigilog.schemas import RULE_CONDITIONS, SIGNATURE_RULES
from vigilog.sources.tables import InputError, table_path

ENCODERS = {
    "hex": lambda data: data.hex().encode(),
    "base64": base64.b64encode,
    "percent": lambda data: b"%%%02x" % data[0]
    + quote_from_bytes(data[1:], "").encode(),
}
PLAINTEXT = f"fetch http://Evil.example/x from 203.0.113.7, é {'0123456789abcdef' * 2}"
INDICATORS = ["0123456789abcdef" * 2, "203.0.113.7", "evil.example"]


def make_payload_log(spark, payloads):
    return make_attack_log(spark, [{"payload": payload} for payload in payloads])


def encode_layers(text, layers):
    data = text.encode()
    for layer in reversed(layers):
        data = ENCODERS[layer](data)
    return data.decode()


def reference_decode_layers(text):
    layers, data = [], text.encode()
    while True:
        try:
            text = data.decode()
        except UnicodeDecodeError:
            return layers, data, None
        if re.fullmatch("([0-9a-fA-F]{2}){8,}", text):
            layer, data = "hex", bytes.fromhex(text)
        elif (
            len(text) >= 16
            and len(text) % 4 == 0
            and re.fullmatch("[A-Za-z0-9+/]+=?=?", text)
        ):
            layer, data = "base64", base64.b64decode(text)
        elif re.search("%[0-9a-fA-F]{2}", text):
            layer, data = "percent", unquote_to_bytes(text)
        else:
            return layers, data, text
        layers.append(layer)


def test_large_rule_set_matches_brute_force_without_nested_loop_join(
    spark, either_join
):
    rng = random.Random(0)

    def make_text(min_length, max_length):
        return "".join(rng.choices("abAé日.*", k=rng.randint(min_length, max_length)))

    rules = [
        (f"r{n}", [make_text(3, 7) for _ in range(3)], 1 + n % 3) for n in range(9000)
    ]
    rules += [
        (f"url{n}", [f"http://{make_text(1, 9)}", make_text(1, 2)], 2)
        for n in range(1000)
    ]
    payloads = [f"{make_text(0, 60)}HTTP://{make_text(0, 9)}" for _ in range(60)] + [
        "a" * 9000
    ] * 2
    matches_df = scan_payloads(
        make_payload_log(spark, payloads), make_df(spark, SIGNATURE_RULES, rules)
    )

    expected = [
        (row_id, name, n_required, matched)
        for row_id, payload in enumerate(map(str.lower, payloads), 1)
        for name, patterns, n_required in rules
        if len(matched := sorted({p.lower() for p in patterns if p.lower() in payload}))
        >= n_required
    ]
    assert (
        sorted(map(tuple, matches_df.collect())) == sorted(expected)
        and len(expected) > 1000
    )
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(matches_df))


def get_record_shuffles(df):
    """Return the partition count and shuffle origin of each shuffle keyed on the row ID."""
    return re.findall(
        r"hashpartitioning\(_?row_id#.*, (\d+)\), (\w+)", get_physical_plan(df)
    )


@pytest.mark.parametrize(("n_records", "n_parts"), [(100, 11), (300, 31)])
def test_matches_are_aggregated_in_partitions_of_bounded_size(
    spark, monkeypatch, n_records, n_parts
):
    monkeypatch.setattr(signatures, "TASK_BYTES", 100, raising=False)
    rules_df = make_df(spark, SIGNATURE_RULES, [("probe", ["get", "admin"], 2)])
    matches_df = scan_payloads(
        make_payload_log(spark, ["get /admin"] * n_records), rules_df
    )
    assert get_record_shuffles(matches_df) == [(str(n_parts), "REPARTITION_BY_NUM")]
    assert matches_df.count() == n_records


def test_scan_handles_overlaps_duplicates_and_incomplete_rules(spark):
    rules = [
        ("overlap", ["aba", "bab", "ab", "AB", "zz"], 3),
        *[("twice", ["ab", "zz"], 2)] * 2,
        ("all", ["ab", "", None, "b!"], None),
        ("any", ["b!", "zz"], 0),
        ("nothing", None, 1),
    ]
    log_df = make_payload_log(spark, ["ABAB!", "ab ab ab", "", None])
    assert to_sorted_tuples(
        scan_payloads(log_df, make_df(spark, SIGNATURE_RULES, rules))
    ) == [
        (1, "all", 2, ["ab", "b!"]),
        (1, "any", 0, ["b!"]),
        (1, "overlap", 3, ["ab", "aba", "bab"]),
    ]


def test_rules_with_conditions_match_brute_force(spark, either_join):
    rng = random.Random(2)

    def make_text(min_length, max_length):
        return "".join(rng.choices("abAé日.", k=rng.randint(min_length, max_length)))

    def make_literals():
        return rng.choice(
            [
                None,
                [],
                ["", None],
                [make_text(2, 3)],
                [make_text(1, 2), make_text(2, 3)],
            ]
        )

    def match_literals(literals, payload):
        return [
            literal.lower() in payload.lower() for literal in literals or [] if literal
        ]

    regexes = [None, None, "", "^a", "A.{0,3}日", r"\.\.", "(?i)aab"]
    rules = [
        (
            name,
            [make_text(1, 3), make_text(2, 3)],
            1,
            make_literals(),
            make_literals(),
            rng.choice(regexes),
        )
        for name in (None, *(f"r{n}" for n in range(300)))
    ]
    payloads = [make_text(0, 40) for _ in range(40)]
    rules_df = make_df(
        spark, StructType([*SIGNATURE_RULES, *RULE_CONDITIONS]), rules + rules[:9]
    )
    matches_df = scan_payloads(make_payload_log(spark, [*payloads, None]), rules_df)

    expected = {
        (row_id, name)
        for row_id, payload in enumerate(payloads, 1)
        for name, patterns, _, all_of, none_of, regex in rules
        if any(match_literals(patterns, payload))
        and all(match_literals(all_of, payload))
        and not any(match_literals(none_of, payload))
        if re.search(regex or "", payload)
    }
    actual = to_sorted_tuples(matches_df, "row_id", "rule_name")
    assert set(actual) == expected and len(actual) == len(expected) > 1000
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(matches_df))


def test_conditions_are_evaluated_without_materializing_or_shuffling_matches(spark):
    rules = [
        ("first", ["get"], 1, None, None, "^get"),
        ("any", ["get"], 1, None, None, None),
    ]
    rules_df = make_df(spark, StructType([*SIGNATURE_RULES, *RULE_CONDITIONS]), rules)
    matches_df = scan_payloads(
        make_payload_log(spark, ["get admin", "admin get"]), rules_df
    )
    assert {origin for _, origin in get_record_shuffles(matches_df)} == {
        "REPARTITION_BY_NUM"
    }
    assert not re.search(
        r"SortMergeJoin|ExistingRDD.*matched#", get_physical_plan(matches_df)
    )
    assert to_sorted_tuples(matches_df, "row_id", "rule_name") == [
        (1, "any"),
        (1, "first"),
        (2, "any"),
    ]


def test_invalid_conditions_fail_scan_before_overwriting_output(spark, tmp_path):
    log_records = [
        {"row_id": n, "payload": payload}
        for n, payload in enumerate(["get admin", "admin get"])
    ]
    log_path = table_path(
        write_tables(tmp_path / "data", attack_log=log_records), "attack_log"
    )

    def run_scan(condition_ddl, value):
        rule = ("probe", ["get", "admin"], 2, value)
        rules_df = make_df(spark, f"{SIGNATURE_RULES.toDDL()}, {condition_ddl}", [rule])
        rules_df.write.mode("overwrite").parquet(str(tmp_path / "rules"))
        run_signature_scan(
            spark, log_path, str(tmp_path / "rules"), str(tmp_path / "out")
        )

    run_scan("regex string", "^get")
    with pytest.raises(ValueError, match="malformed regex"):
        run_scan("regex string", "(get")
    with pytest.raises(InputError, match="none_of"):
        run_scan("none_of string", "get")
    saved_df = spark.read.parquet(str(tmp_path / "out" / "signature_matches"))
    assert to_sorted_tuples(saved_df) == [(0, "probe", 2, ["admin", "get"])]


def test_cli_scans_decoded_payloads_with_decode_flag(spark, tmp_path):
    log_records = [
        {"row_id": 1, "payload": encode_layers(PLAINTEXT, ["hex", "base64"])}
    ]
    rules = [("dropper", ["fetch", "evil.example"], 2), ("idle", ["zzz"], 1)]
    make_df(spark, SIGNATURE_RULES, rules).write.parquet(str(tmp_path / "rules"))
    paths = {"--rules": str(tmp_path / "rules"), "--output": str(tmp_path / "out")}
    paths["--log"] = table_path(
        write_tables(tmp_path / "data", attack_log=log_records), "attack_log"
    )
    for options, expected in ((["--decode"], (1, 2)), ([], (0, 0))):
        assert (
            cli.main(
                ["scan", *(arg for pair in paths.items() for arg in pair), *options]
            )
            == 0
        )
        summary_df = spark.read.parquet(str(tmp_path / "out" / "rule_summary"))
        assert to_sorted_tuples(summary_df) == [("dropper", *expected), ("idle", 0, 0)]


def test_extracts_indicators_from_any_encoding_chain_without_python_udfs(
    spark, tmp_path
):
    rng = random.Random(0)
    chains = [rng.choices(list(ENCODERS), k=n % 8) for n in range(60)]
    log_records = [
        {"row_id": n, "payload": encode_layers(PLAINTEXT, chain)}
        for n, chain in enumerate(chains)
    ]
    decoded_df = decode_payloads(make_attack_log(spark, log_records))
    data = PLAINTEXT.encode()
    expected_fields = (
        len(data),
        hashlib.sha256(data).hexdigest(),
        PLAINTEXT,
        INDICATORS,
    )
    assert [row[1:] for row in sorted(decoded_df.collect())] == [
        (chain, *expected_fields) for chain in chains
    ]
    assert not re.search("Exchange|Python", get_physical_plan(decoded_df))

    data_dir = write_tables(tmp_path, attack_log=log_records)
    chain_counts_df = packets.obfuscation_chains(spark, data_dir)
    assert_matches_sql(chain_counts_df, packets_sql.OBFUSCATION_CHAINS, data_dir)


def test_decoding_matches_reference_for_malformed_and_deeply_nested_encodings(spark):
    rng = random.Random(1)
    fragments = [
        "%",
        "%25",
        "25",
        "41",
        "%fF",
        "%C3",
        "%a9",
        "QUJD",
        "AAAA",
        "=",
        "+",
        "é",
        "\n",
    ]
    payloads = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)]
    payloads += ["%2541", f"%{'25' * 700}41", "ab" * 7, "Ab" * 8, "41" * 8 + "\n"]
    payloads += ["3" * 17, "3" * 4096]
    payloads += [
        "QUJDQUJDQUJD" + suffix
        for suffix in ("", "QR==", "QUJ=", "Q===", "QUJD=", "=QUJ", "QUJD")
    ]
    *rows, null_row = sorted(
        decode_payloads(make_payload_log(spark, [*payloads, None])).collect()
    )

    assert null_row[1:] == (None,) * 5
    for row, payload in zip(rows, payloads, strict=True):
        layers, data, decoded = reference_decode_layers(payload)
        assert row[1:] == (
            layers,
            len(data),
            hashlib.sha256(data).hexdigest(),
            decoded,
            [],
        )
