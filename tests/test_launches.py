"""Tests for parsing launch JSON documents and round-tripping them through CSV."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from datetime import datetime

import pytest

from tests.rows import row_multiset, get_data_file_mtimes, create_df
from vaultloom.jobs.launches import FlightTable, LaunchExport
from vaultloom.sources.launches import RESPONSES, flatten_launches, read_response_files

EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "end\\",
    '\\"',
    "a\nb",
    "a\r\nb",
]
EDGE_CASE_TEXTS += ["a\rb", "\n", "#hash", "null", "Союз 🚀", "long, " * 20_000]


def make_launch(flight_number, year="2020", rocket="falcon9", **fields):
    return {
        "flight_number": flight_number,
        "launch_year": year,
        "rocket": {"rocket_id": rocket},
        **fields,
    }


def create_responses_df(spark, *bodies, year=2021):
    texts = (json.dumps(body) if isinstance(body, list) else body for body in bodies)
    rows = [
        (response_id, datetime(year, 1, 1), text)
        for response_id, text in enumerate(texts)
    ]
    return create_df(spark, RESPONSES.schema, rows)


def test_parses_only_well_formed_arrays_of_objects(spark, root):
    valid = json.dumps([make_launch(1), make_launch(2)])
    # Synthetic response bodies, deliberately malformed.
    malformed = [
        None,
        "",
        valid[:-10],
        f"{valid} x",
        f"{valid},{valid}",
        "[1]",
        "[null]",
        "null",
    ]
    malformed += [
        '{"error": "busy"}',
        "<html></html>",
        "[{'a': 1}]",
        '[{"flight_number": "one"}]',
    ]
    malformed += [
        f'{valid}],"x":[1',
        f'{valid}],"closed":true}} <html>',
        f'[]],"bodies":[[],{valid}',
    ]
    malformed += [
        '[{"mission_name": {"a": 1}}]',
        '[{"launch_year": 2020}]',
        '[{"rocket": "falcon1"}]',
    ]
    malformed += ['[{"rocket": {"rocket_id": true}}]']
    export = LaunchExport(spark, root)
    for _ in range(2):
        export.export(create_responses_df(spark, valid, "[]", *malformed))
    assert row_multiset(export.read(rocket="all"), "flight_number") == {1: 1, 2: 1}
    assert row_multiset(export.quarantine.read(), "body") == Counter(malformed)


def test_failure_reason_is_empty_only_when_details_are_missing(spark):
    details = [None, {"reason": "leak"}, {"time": 3}]
    body = [{}, *({"launch_failure_details": detail} for detail in details)]
    reasons = row_multiset(
        flatten_launches(create_responses_df(spark, body)),
        "element_no",
        "failure_reason",
    )
    assert set(reasons) == {(1, ""), (2, ""), (3, "leak"), (4, None)}


def test_reads_json_directory_as_responses_table(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "first.json").write_text(
        json.dumps([make_launch(1), make_launch(2)], indent=2)
    )
    (tmp_path / "nested" / "second.json").write_text(json.dumps([make_launch(3)]))
    launches_df = flatten_launches(read_response_files(spark, str(tmp_path)))
    assert set(row_multiset(launches_df, "flight_number", "element_no")) == {
        (1, 1),
        (2, 2),
        (3, 1),
    }
    assert len(row_multiset(launches_df, "response_id")) == 2


def test_empty_file_is_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in {"good.json": "[]", "failed.json": "", "_SUCCESS": ""}.items():
        (landing_dir / name).write_text(text)
    export = LaunchExport(spark, f"{tmp_path}/export")
    export.export(read_response_files(spark, str(landing_dir)))
    assert row_multiset(export.quarantine.read(), "body") == {"": 1}


def test_export_writes_standard_csv_and_round_trips(spark, root):
    def format_expected_record(flight_number, text):
        buffer = io.StringIO()
        fields = [
            flight_number,
            text,
            "2020",
            "",
            "falcon9",
            "",
            "",
            "",
            flight_number % 2 == 0,
            text,
        ]
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue()

    cases = list(enumerate(EDGE_CASE_TEXTS))
    body = [
        make_launch(n, mission_name=text, launch_success=n % 2 == 0)
        | {"launch_failure_details": {"reason": text}}
        for n, text in cases
    ]
    export = LaunchExport(spark, root)
    export.export_partition(create_responses_df(spark, body), 2020)

    expected = [format_expected_record(*case) for case in cases]
    [file] = get_data_file_mtimes(f"{export.path}/year=2020/rocket=all")
    assert file.read_bytes() == "".join(expected).encode()
    assert row_multiset(export.read_records(), "csv_record") == Counter(
        line[:-2] for line in expected
    )
    for column in "mission_name", "failure_reason":
        assert row_multiset(
            export.read(2020, "all"), "flight_number", column
        ) == Counter(cases)


def test_export_overwrites_only_requested_partitions(spark, root):
    export = LaunchExport(spark, root)
    initial_launches = [
        make_launch(1, "2019"),
        make_launch(2),
        make_launch(3, rocket="falcon1"),
        make_launch(4, rocket="other"),
    ]
    export.export(
        create_responses_df(
            spark, initial_launches + [make_launch(5, "TBD"), make_launch(6, "2004")]
        )
    )
    export.export(
        create_responses_df(spark, [make_launch(7), make_launch(8, "2019")]),
        years=[2020],
    )
    export.export_partition(
        create_responses_df(spark, [make_launch(9, "2019")]), 2019, "falcon9"
    )
    assert row_multiset(export.read(), "year", "rocket", "flight_number") == {
        (2019, "all", 1): 1,
        (2019, "falcon9", 9): 1,
        (2020, "all", 7): 1,
        (2020, "falcon9", 7): 1,
    }


def test_exports_year_containing_unicode_escapes(spark, root):
    export = LaunchExport(spark, root)
    export.export_partition(
        create_responses_df(spark, r'[{"launch_year": "20\u00320"}]'), 2020
    )
    assert row_multiset(export.read(), "launch_year") == {"2020": 1}


def test_rejects_path_traversal_in_rocket_name(spark, root):
    with pytest.raises(ValueError, match="folder name"):
        LaunchExport(spark, root).export_partition(
            create_responses_df(spark, []), 2020, "../elsewhere"
        )


def test_merge_keeps_last_launch_from_latest_response(spark, root):
    flights = FlightTable(spark, root)
    launches_with_duplicate = [
        make_launch(1, mission_name="draft"),
        make_launch(1, mission_name=None),
        make_launch(None),
    ]
    flights.merge(create_responses_df(spark, launches_with_duplicate, year=2021))
    flights.merge(
        create_responses_df(
            spark, [make_launch(n, mission_name="old") for n in (1, 2)], year=2020
        )
    )
    assert row_multiset(flights.read(), "flight_number", "mission_name") == {
        (1, None): 1,
        (2, "old"): 1,
    }
