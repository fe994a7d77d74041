"""Tests for CSV ingestion against Python's ``csv`` module. The malformed files are synthetic."""

import csv
import gzip
import io
import math
import random
import re
from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    executed_plans,
    make_df,
    get_physical_plan,
    run_sql,
    settings,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)
from vigilog import schemas
from vigilog.plans import ingest, updates
from vigilog.queries import (
    ingestion,
    jobs,
    jobs_sql,
    packets_sql,
    streams_sql,
    timeline,
    traffic,
)
from vigilog.sources import log_csv, quoted_lines
from vigilog.sources.tables import load

NULL_MARKERS = {None, "", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null"}


def _parse_csv(content):
    header, *records = csv.reader(
        io.StringIO(content.removeprefix("\ufeff"), newline="")
    )
    return header, [record for record in records if record]


def _parse_value(text, data_type):
    if text in NULL_MARKERS:
        return None
    try:
        if data_type == schemas.TIMESTAMP_NTZ:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return timestamp if str(timestamp) == text else None
        if data_type == schemas.INT:
            return (
                int(text)
                if re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
                else None
            )
        if data_type == schemas.DOUBLE:
            return (
                float(text)
                if text == text.strip() and math.isfinite(float(text))
                else None
            )
    except ValueError:
        return None
    return text


def _accepted_raw_records(content):
    header, records = _parse_csv(content)
    return [
        dict(zip(header, record)) for record in records if len(record) == len(header)
    ]


def _accepted_typed_records(content):
    return [
        {
            column: _parse_value(raw_record.get(name), data_type)
            for name, column, data_type in schemas.LOG_FIELDS
        }
        for raw_record in _accepted_raw_records(content)
    ]


def _read_log_files(data_dir):
    return sorted(
        tuple(file.values()) for file in read_table_rows(data_dir, "log_files")
    )


def test_ingestion_matches_csv_module(spark, any_dir):
    expected = [
        (file_id, *record.values())
        for file_id, _, content in _read_log_files(any_dir)
        for record in _accepted_typed_records(content)
    ]
    assert_same_rows(ingestion.ingest_log_csv(spark, any_dir), expected)


def test_file_validation_matches_csv_module(spark, any_dir):
    expected = []
    seen_files = set()
    known_headers = set(schemas.LOG_HEADERS.values())
    for file_id, file_name, content in _read_log_files(any_dir):
        header, records = _parse_csv(content)
        length_cmp_counts = Counter(
            (len(r) > len(header)) - (len(r) < len(header)) for r in records
        )
        n_invalid = sum(
            raw_record.get(name) not in NULL_MARKERS
            and _parse_value(raw_record[name], data_type) is None
            for raw_record in _accepted_raw_records(content)
            for name, _, data_type in schemas.LOG_FIELDS
        )
        counts = (
            len(records),
            length_cmp_counts[0],
            length_cmp_counts[-1],
            length_cmp_counts[1],
            n_invalid,
        )
        header_diff_counts = (
            len(known_headers - set(header)),
            len(set(header) - known_headers),
        )
        expected.append(
            (
                file_id,
                file_name,
                *counts,
                *header_diff_counts,
                (file_name, content) in seen_files,
            )
        )
        seen_files.add((file_name, content))
    assert_same_rows(ingestion.log_file_validation(spark, any_dir), expected)


def test_enrich_log_files_matches_sql_on_parsed_records(spark, any_dir, tmp_path):
    records = [
        (file_id, r)
        for file_id, _, content in _read_log_files(any_dir)
        for r in _accepted_typed_records(content)
    ]
    log = [
        {**r, "row_id": i, "ts": r["ts"] and str(r["ts"])}
        for i, (_, r) in enumerate(records)
    ]
    lookups = {
        name: read_table_rows(any_dir, name)
        for name in ("places", "admin_regions", "alternate_names")
    }
    _, rows = run_sql(
        f"""SELECT row_id, ts, source_ip, destination_ip, attack_type, geo_lat, geo_lon,
            geo_location, event_day, event_clock, header_diff, valid_headers, is_filler
        FROM ({jobs_sql.ENRICH_LOG}) JOIN ({packets_sql.PAYLOAD_AUDIT}) USING (row_id)""",
        write_tables(tmp_path, attack_log=log, **lookups),
    )
    expected = [(records[row_id][0], *rest) for row_id, *rest in rows]
    assert_same_rows(jobs.enrich_log_files(spark, any_dir), expected)


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_explore_log_files_matches_queries_on_parsed_records(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    records = [
        record
        for _, _, content in _read_log_files(data_dir)
        for record in _accepted_typed_records(content)
    ]
    log = [
        {**r, "row_id": i, "ts": r["ts"] and str(r["ts"])}
        for i, r in enumerate(records)
    ]
    tables_dir = write_tables(
        tmp_path, attack_log=log, ip_ranges=read_table_rows(data_dir, "ip_ranges")
    )

    crosstab_df = traffic.feature_crosstab(
        spark, tables_dir, "source_country", "severity"
    )
    links_df = traffic.country_flow_links(spark, tables_dir, k=15)
    expected = [("crosstab", *cell) for cell in crosstab_df.collect()]
    expected += [("flow", *link[2:], None) for link in links_df.collect()]
    for name, query in (("acf", timeline.daily_acf), ("pacf", timeline.daily_pacf)):
        lags = query(spark, tables_dir, max_lag=120).collect()
        expected += [
            (name, r.attack_type, str(r.lag_days), r.n_days, r[name]) for r in lags
        ]
    assert_same_rows(jobs.explore_log_files(spark, data_dir), expected)


def _expected_daily_counts(data_dir):
    _, history = run_sql(streams_sql.STREAM_DAILY_COUNTS, data_dir)
    existing_counts = Counter(
        {(day, attack_type): n for day, attack_type, n, _ in history}
    )
    added_counts = Counter(
        (record["ts"].date(), record["attack_type"])
        for _, content in {file[1:] for file in _read_log_files(data_dir)}
        for record in _accepted_typed_records(content)
        if record["ts"] and record["attack_type"]
    )
    return [
        (*key, existing_counts[key], added_counts[key], n)
        for key, n in (existing_counts + added_counts).items()
    ]


def test_merge_counts_each_file_exactly_once(spark, any_dir):
    assert_same_rows(
        ingestion.merge_daily_counts(spark, any_dir), _expected_daily_counts(any_dir)
    )


def test_reloads_files_after_crash_before_counts_commit(spark, awkward_dir, tmp_path):
    store = updates.DailyCountStore(spark, str(tmp_path))
    store.start(load(spark, awkward_dir, "attack_log"))
    files_df = load(spark, awkward_dir, "log_files")
    assert store.add(files_df.where("file_id < 5")) == 3
    assert store.add(files_df.where("file_id >= 5")) == 6
    (tmp_path / "counts" / "step=2" / "_SUCCESS").unlink()

    assert store.add(files_df) == 6
    assert store.add(files_df) == 0
    assert_same_rows(store.counts.read(), _expected_daily_counts(awkward_dir))
    assert store.loaded_files.read().count() == 9


@pytest.mark.parametrize("whole_file_bytes", [0, 20_000])
def test_block_read_matches_whole_file_read(
    spark, awkward_dir, tmp_path, either_join, whole_file_bytes
):
    long_field = '"' + '\r\n\nline, ""quoted""' * 900 + '"'
    contents = [content for _, _, content in _read_log_files(awkward_dir)]
    contents.append(
        f'"two\nlines",Payload Data\r\n{long_field},{long_field}\r\n\r\na,b\n"",""'
    )
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())

    def collect_records(threshold):
        records_df = log_csv.read_records(spark, str(tmp_path), threshold).dropna(
            subset="record"
        )
        return to_sorted_tuples(
            records_df, "file_path", "n_fields", "positions", "record"
        )

    whole_file_rows = collect_records(2**30)
    assert len(whole_file_rows) == sum(
        len(_parse_csv(content)[1]) for content in contents
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert collect_records(whole_file_bytes) == whole_file_rows


@pytest.mark.parametrize("max_record_bytes", [log_csv.MAX_RECORD_BYTES, 25])
def test_random_malformed_files_parse_identically_at_any_threshold(
    spark, tmp_path, max_record_bytes
):
    rng = random.Random(max_record_bytes)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '5" disk',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
    ]
    for i in range(80):
        prefix = rng.choice(["", "\ufeff", "\ufeff\n", "\ufeff\r\n\n", "\n" * 150])
        body = "".join(rng.choices(tokens, k=rng.choice([0, 5, 40, 200])))
        content = (
            prefix + rng.choice(["Protocol,Payload Data\n"] * 5 + [""]) + body
        ).encode()
        if i % 8:
            (tmp_path / f"{i}.csv").write_bytes(content)
        else:
            (tmp_path / f"{i}.csv.gz").write_bytes(gzip.compress(content))

    def read_and_parse(threshold):
        records_df = log_csv.read_records(
            spark, str(tmp_path), threshold, max_record_bytes
        )
        parsed_df = log_csv.parse_records(records_df).dropna(subset="record")
        return to_sorted_tuples(
            parsed_df, "reason", "file_path", "record", "protocol", "payload"
        )

    whole_file_rows = read_and_parse(2**30)
    reasons = {row[0] for row in whole_file_rows}
    assert reasons == {None, "too_few_fields", "too_many_fields", "unclosed_quote"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert (
            read_and_parse(0) == whole_file_rows
            and read_and_parse(200) == whole_file_rows
        )


@pytest.mark.parametrize("threshold", [0, 2**30])
def test_mid_field_quote_is_literal_and_unclosed_quote_is_quarantined_per_line(
    spark, tmp_path, threshold
):
    valid_lines = "TCP,fine\n" * 1000
    content = f'\ufeff\nProtocol,Payload Data\nUDP,5" disk\n{valid_lines}UDP,"a\nb"\nICMP,"open\n{valid_lines}'
    (tmp_path / "log.csv").write_text(content, encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        parsed_df = log_csv.parse_records(
            log_csv.read_records(spark, str(tmp_path), threshold)
        )
        assert Counter(to_sorted_tuples(parsed_df, "reason", "payload")) == {
            (None, '5" disk'): 1,
            (None, "fine"): 1000,
            (None, "a\nb"): 1,
            ("unclosed_quote", '"open'): 1,
            ("unclosed_quote", "fine"): 1000,
        }


def test_files_are_parsed_once_for_accepted_and_quarantine_outputs(spark, tmp_path):
    (tmp_path / "log.csv").write_text("Protocol\nTCP\n")
    with executed_plans(spark) as plans:
        result = ingest.ingest_log(
            spark, str(tmp_path / "log.csv"), str(tmp_path / "out")
        )
    assert sum("regexp_extract_all" in plan for plan in plans) == 1
    assert (result.accepted.count(), result.quarantine.count()) == (1, 0)


def test_quarantine_includes_file_path_and_reason(spark, tmp_path):
    source_path = tmp_path / "log.csv"
    source_path.write_bytes(
        b'Protocol,Payload Data\r\nTCP,"a\r\nb"\r\nUDP\r\nICMP,x,y\r\n \r\n'
    )
    result = ingest.ingest_log(spark, str(source_path), str(tmp_path / "out"))
    assert to_sorted_tuples(result.accepted, "protocol", "payload", "ts") == [
        ("TCP", "a\r\nb", None)
    ]
    has_source_path = F.col("file_path").endswith("log.csv")
    assert to_sorted_tuples(result.quarantine, has_source_path, "reason", "record") == [
        (True, "too_few_fields", " "),
        (True, "too_few_fields", "UDP"),
        (True, "too_many_fields", "ICMP,x,y"),
    ]


def test_large_field_with_escaped_quotes_is_parsed_intact(spark):
    payload = '"x",\n' * 200_000
    content = 'Payload Data,Protocol\n"' + payload.replace('"', '""') + '",TCP'
    parsed_df = log_csv.parse_records(
        log_csv.split_into_records(make_df(spark, "content string", [(content,)]))
    )
    assert to_sorted_tuples(parsed_df, "payload", "protocol") == [(payload, "TCP")]


@pytest.mark.parametrize("max_record_bytes", [log_csv.MAX_RECORD_BYTES, 60])
def test_records_spanning_batches_and_blocks_match_whole_file_read(
    spark, tmp_path, monkeypatch, max_record_bytes
):
    rng = random.Random(max_record_bytes)
    lines = rng.choices(
        ["a,b", "", 'x,"open', 'end",y', '5" disk'], [20, 2, 2, 1, 1], k=1500
    )
    content = "\n".join(["Protocol,Payload Data", *lines]).encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))

    def collect_records(threshold):
        return to_sorted_tuples(
            log_csv.read_records(spark, str(tmp_path), threshold, max_record_bytes)
        )

    monkeypatch.setattr(quoted_lines, "EDGE_BYTES", 20)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with settings(spark, small_partition_conf):
        assert collect_records(0) == collect_records(2**30)


def test_shuffles_only_records_crossing_block_boundaries(spark, tmp_path):
    def write_and_read(file_name, record):
        (tmp_path / file_name).write_text(
            "Protocol,Payload Data\n" + record * 3000, encoding="utf-8"
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
            return log_csv.read_records(spark, str(tmp_path / file_name), 0)

    single_line_df = write_and_read("flat.csv", 'TCP,"a, b"\n')
    assert single_line_df.count() == 3000 and not re.search(
        r"\bExchange ", get_physical_plan(single_line_df)
    )

    with patch.object(
        quoted_lines, "_assemble", wraps=quoted_lines._assemble
    ) as assemble_spy:
        multiline_df = write_and_read("broken.csv", 'TCP,"a\nb\nc"\n')
    assert to_sorted_tuples(multiline_df.groupBy("record").count()) == [
        ('TCP,"a\nb\nc"', 3000)
    ]
    assert len(re.findall(r"\bExchange ", get_physical_plan(multiline_df))) == 1
    assert 0 < assemble_spy.call_args.args[0].count() <= 2 * 7


def test_record_spanning_many_blocks_is_ingested_intact(spark, tmp_path):
    payload = ("x" * 65_535 + "\n") * 1040
    (tmp_path / "log.csv").write_text(
        f'Payload Data,Protocol\n"{payload}",TCP\nshort,UDP\n'
    )
    result = ingest.ingest_log(spark, str(tmp_path / "log.csv"), str(tmp_path / "out"))
    payload_sizes = to_sorted_tuples(
        result.accepted, "protocol", F.octet_length("payload")
    )
    assert (
        payload_sizes == [("TCP", 65 * 2**20), ("UDP", 5)]
        and result.quarantine.isEmpty()
    )
