"""CSV and JSON files. The broken records are made up for the tests."""

import json
import random
from datetime import date

import pytest

from cardsift import schemas
from cardsift.operators import gates
from cardsift.plans.release import read_request_lines
from cardsift.session import setting
from cardsift.sources.csv_files import Landing
from cardsift.sources.json_files import read_scoring_json, write_scoring_json
from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    make_df,
    make_transaction,
    write_csv,
)
from tests.comparing import assert_same_result, parse_utc, sorted_rows, collect_tuples

# Maps each raw CSV street field to its expected parsed value.
STREETS = {
    '"1 Main St, Apt 2"': "1 Main St, Apt 2",
    '"the ""Old"" Mill"': 'the "Old" Mill',
    '"first\r\nsecond\n"': "first\r\nsecond\n",
    "c\\o desk\\": "c\\o desk\\",
    '"ends in \\"': "ends in \\",
    "  São Tomé 商店 ": "  São Tomé 商店 ",
    "y" * 1_500_000: "y" * 1_500_000,
    '""': None,
    "": None,
}
MALFORMED_LINES = {
    make_csv_line("long") + ",extra": "wrong_field_count",
    make_csv_line("trailing-comma") + ",": "wrong_field_count",
    make_csv_line("short").rpartition(",")[0]: "wrong_field_count",
    make_csv_line("after-quote", street='"a"b'): "bad_quoting",
    make_csv_line("stray-quote", street='a"b'): "bad_quoting",
}
LINES = [
    *MALFORMED_LINES,
    *(make_csv_line(str(i), street=text) for i, text in enumerate(STREETS)),
]


def assert_lines_were_read(landing, source_file, extra_reasons=()):
    records_df = landing.records()
    valid_df = records_df.filter("reason IS NULL").select(
        "trans_num", "street", "source_file"
    )
    assert sorted_rows(valid_df) == [
        (str(i), text, source_file) for i, text in enumerate(STREETS.values())
    ]
    reasons = [
        reason
        for reason, in collect_tuples(
            records_df.filter("record_text IS NOT NULL").select("reason")
        )
    ]
    assert sorted(reasons) == sorted([*MALFORMED_LINES.values(), *extra_reasons])


def test_reads_plain_csv_files(spark, tmp_path):
    root = tmp_path / "landing zone+1"
    write_csv(root / "raw/train/2020/a b+%41.csv", LINES)
    write_csv(root / "raw/train/notes.txt", [make_csv_line("not-csv")])
    write_csv(root / "holdout/later.csv", [make_csv_line("sealed")])
    assert_lines_were_read(Landing(spark, root), "raw/train/2020/a b+%41.csv")


def test_reports_lines_consumed_by_unclosed_quote_in_plain_csv(spark, tmp_path):
    consumed_lines = [
        make_csv_line("a", street='"open'),
        make_csv_line("b"),
        make_csv_line("c", street='"x y"'),
    ]
    write_csv(
        tmp_path / "raw/train/a.csv",
        [make_csv_line("before"), *consumed_lines, make_csv_line("after")],
    )
    records_df = Landing(spark, tmp_path).records()
    assert sorted_rows(records_df.filter("reason IS NULL").select("trans_num")) == [
        ("after",),
        ("before",),
    ]
    rejected_df = records_df.filter("reason IS NOT NULL").select(
        "reason", "record_text", "lines"
    )
    assert collect_tuples(rejected_df) == [("bad_quoting", consumed_lines[0], 3)]


def test_every_unpacked_record_is_loaded_or_rejected(spark, tmp_path):
    malformed = [
        make_csv_line("broken", street="a\nb"),
        make_csv_line("cr", is_fraud='"1"\r'),
        "",
    ]
    lines = [
        CSV_HEADER,
        make_csv_line("a", row_id="#1"),
        *malformed,
        make_csv_line("b"),
    ]
    landing = Landing(spark, tmp_path)
    rows = [("raw/train/a.csv", number, line) for number, line in enumerate(lines)]
    landing.unpack(make_df(spark, schemas.CSV_RECORDS, rows))
    assert sorted_rows(landing.records().select("trans_num", "reason")) == [
        ("a", None),
        ("b", None),
        (None, "bad_quoting"),
        (None, "bad_quoting"),
        (None, "wrong_field_count"),
    ]


def test_unpacked_files_are_read_in_chunks(spark, tmp_path):
    file_path = "raw/train/../_odd: name=%41+é.csv"
    fragments = make_csv_line(
        "two-records", street='"never\nclosed|never opened"'
    ).split("|")
    lines = [CSV_HEADER, *fragments, *LINES]
    rows = [(file_path, number, line, 7) for number, line in enumerate(lines)]
    landing = Landing(spark, tmp_path)
    landing.unpack(make_df(spark, schemas.CSV_RECORDS, rows), records_per_piece=4)

    assert_lines_were_read(landing, file_path, extra_reasons=["bad_quoting"] * 2)
    assert len(list(tmp_path.glob("raw/train/*/piece=[1-9]"))) == 5
    size_bytes = sum(len(line.encode()) + 1 for line in lines)
    assert collect_tuples(landing.files().select("file_path", "bytes")) == [
        (file_path, size_bytes)
    ]
    assert collect_tuples(landing.declared_rows()) == [(file_path, 7)]


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_endings_with_and_without_multiline_parsing(
    spark, tmp_path, quoted_line_breaks, line_end
):
    lines = [
        make_csv_line("a", street='"x, y"'),
        "",
        make_csv_line("b", is_fraud="1"),
        *MALFORMED_LINES,
    ]
    write_csv(tmp_path / "raw/train/a.csv", lines, line_end)
    records_df = Landing(spark, tmp_path, quoted_line_breaks).records()
    assert sorted_rows(
        records_df.filter("reason IS NULL").select("trans_num", "is_fraud")
    ) == [
        ("a", "0"),
        ("b", "1"),
    ]
    assert records_df.count() == len(lines)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, line_end):
    rng = random.Random(9)
    streets = [
        "plain",
        '"a, b"',
        '"two\nlines"',
        '"\r\n""x""\n"',
        '"' + "many\n" * 1500 + '"',
    ]
    streets += [f'"\n{make_csv_line("not-a-record")}\n"', '"a,\n"']
    fraud_flags = ["0", '"1"']
    raw_streets = rng.choices(streets, [20, 20, 30, 29, 1, 30, 20], k=400)
    lines = [
        make_csv_line(
            str(n),
            street=street,
            job=rng.choice(["x", '"y\n"']),
            is_fraud=rng.choice(fraud_flags),
        )
        for n, street in enumerate(raw_streets)
    ]
    write_csv(
        tmp_path / "raw/train/big file.csv",
        [*lines[:200], *MALFORMED_LINES, *lines[200:]],
        line_end,
    )
    write_csv(tmp_path / "raw/train/small.csv", [make_csv_line("small")], line_end)
    unsplit_df = Landing(spark, tmp_path).records()

    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        split_df = Landing(spark, tmp_path).records()
    assert split_df.select("place.block").distinct().count() > 20
    valid_df = split_df.filter("reason IS NULL").orderBy("source_file", "place")
    parsed_streets = [
        text[1:-1].replace('""', '"') if text[0] == '"' else text
        for text in raw_streets
    ]
    expected = [
        *((str(n), text) for n, text in enumerate(parsed_streets)),
        ("small", "x"),
    ]
    assert collect_tuples(valid_df.select("trans_num", "street")) == expected
    assert_same_result(split_df.drop("place"), unsplit_df.drop("place"))


@pytest.mark.parametrize(
    "history, holdout, passed",
    [(2, 1, True), (1, 2, False), (1, 1, False), (2, None, False)],
)
def test_source_layout_gate(spark, tmp_path, history, holdout, passed):
    write_csv(tmp_path / "raw/train/a.csv", [make_csv_line()] * history)
    write_csv(tmp_path / "raw/train/ignored.CSV", [make_csv_line()] * 9)
    if holdout:
        write_csv(tmp_path / "holdout/b.csv", [make_csv_line()] * holdout)
    assert (
        gates.source_layout_gate(Landing(spark, tmp_path).files()).first().passed
        is passed
    )


def test_empty_landing_zone_fails_gate_and_missing_path_raises(spark, tmp_path):
    landing = Landing(spark, tmp_path)
    assert collect_tuples(gates.source_layout_gate(landing.files())) == [
        (0, 0, 0, 0, False)
    ]
    assert landing.records().count() == 0
    with pytest.raises(FileNotFoundError):
        Landing(spark, tmp_path / "typo").files()


def test_scoring_json_round_trip(spark, tmp_path):
    rows = [
        make_transaction(None, category=None, city_pop=None),
        make_transaction(
            "", category=' "São"\n\\ 😀 ', amount=0.1 + 0.2, city_pop=2**63 - 1
        ),
        make_transaction(
            transaction_ts=parse_utc("0999-01-02 03:04:05"), customer_dob=date(1, 1, 1)
        ),
    ]
    input_df = make_df(spark, schemas.SCORING_INPUT, rows)
    write_scoring_json(input_df, str(tmp_path / "out"))
    assert_same_result(read_scoring_json(spark, str(tmp_path / "out")), input_df)

    lines = [
        line
        for part in tmp_path.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {
        tuple(schemas.SCORING_INPUT.names)
    }
    assert any('"transaction_ts":"0999-01-02 03:04:05"' in line for line in lines)


def test_read_request_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f'{{"amount": {n}}}' for n in range(300)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:40]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[40:]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        requests_df = read_request_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(requests_df)) == list(enumerate(lines))
