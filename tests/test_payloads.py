"""Parsing and judging events and requests. All corrupted texts are made up for the tests."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift import schemas
from cardsift.operators import events, requests
from cardsift.operators.payloads import parse_json_fields
from cardsift.sources.feeds import from_kafka
from tests.builders import NOW, make_event, make_df, make_message, make_request
from tests.comparing import parse_utc, records, collect_tuples


def parsed(spark, payloads):
    df = make_df(spark, "text string", [(payload,) for payload in payloads])
    return {
        row[0]: row[1:]
        for row in collect_tuples(parse_json_fields(df, "text", ["a", "b"], ["text"]))
    }


def reference_parse_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return False, None, None
    fields = (value.get(key) for key in "ab")
    return True, *(
        json.dumps(field) if isinstance(field, bool) else field for field in fields
    )


def test_parser_requires_single_strict_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "[]",
            "5",
            "null",
            '""',
            '"a"',
            '[{"a":"1"}]',
            "{'a':'1'}",
            '{a:"1"}',
        ),
        *(
            '{"a":"1"',
            '{"a":"1",}',
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1.}',
            "{1.50:2}",
            "\ufeff{}",
        ),
        *(
            '{"a":"1"} x',
            '{"a":"1"}}',
            '{"a":"1"}{"a":"2"}',
            '{"a":"1"},{"a":"2"}',
            '{"a":"1"}]}',
        ),
        *(
            '{"a":"\n"}',
            '{"z":"\n"}',
            '{"z":"\\x"}',
            '{"a":"\\x, "b":"c"}',
            '{"a":"1"} // note',
        ),
        *('{"a":"1"},{"_seal":"1"}]}', '{}],"items":[{},{"a":"1"}'),
    ]
    assert parsed(spark, payloads) == dict.fromkeys(payloads, (False, None, None))


def test_parser_preserves_literal_values(spark):
    expected = {
        " {}\n": (None, None),
        '{"a":"1","a":" 2 ","A":"3"}': (" 2 ", None),
        '{"a":"1","a":null,"b":""}': (None, ""),
        '{"a":"S\\u00e3o \\"x\\"","b":true}': ('São "x"', "true"),
        '{"a":12000000.0,"b":1e999}': ("12000000.0", "1e999"),
        '{"a":": 1.50, x","b":-0}': (": 1.50, x", "-0"),
        '{"a":{"b":[1,2]},"b":1.50}': ('{"b":[1,2]}', "1.50"),
        '{"a":[1.50, 1e2, 12000000.0],"b":{"a":1e999}}': (
            "[1.50,1e2,12000000.0]",
            '{"a":1e999}',
        ),
        f'{{"a":{"7" * 1200},"z":[0.{"3" * 1200}],"b":"\\""}}': ("7" * 1200, '"'),
        '{"z":{"a":"inner"},"corrupt":"x","items":1,"_seal":2}': (None, None),
        json.dumps({"z": '\\"' * 100_000, "b": 1e22}): (None, "1e+22"),
    }
    assert parsed(spark, expected) == {
        payload: (True, *fields) for payload, fields in expected.items()
    }


def test_parser_enforces_documented_depth_and_key_length_limits(spark):
    def make_nested_json(depth):
        return '{"a":"1","z":' + "[" * (depth - 1) + "]" * (depth - 1) + "}"

    def make_long_key_json(length):
        return json.dumps({"a": "1", "k" * length: 0})

    valid = [make_nested_json(998), make_long_key_json(50_000)]
    invalid = [make_nested_json(999), make_long_key_json(50_001)]
    expected = dict.fromkeys(valid, (True, "1", None)) | dict.fromkeys(
        invalid, (False, None, None)
    )
    assert parsed(spark, expected) == expected


def test_parser_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(2)
    payloads = set()
    for _ in range(20_000):
        digits = rng.randrange(1, 10)
        number = f"{rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 10):.{digits}f}"
        characters = list(f'{{"a": {number}, "z": "x\\"y", "b": "2.50"}}')
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choice(
                ["", *'{}[]",:\\ 0e-.\n']
            )
        payloads.add("".join(characters))
    assert parsed(spark, payloads) == {
        payload: reference_parse_payload(payload) for payload in payloads
    }


def clean_messages(spark, *messages):
    return events.clean_events(make_df(spark, schemas.ENVELOPE, list(messages)))


def test_error_reason_reports_first_failed_rule(spark):
    expected_reasons = {
        make_event(): None,
        make_event(
            category="crypto", city_pop="0", state=" ", lat="90", amt=0.01
        ): None,
        make_event(dob=None, amt="", lat="x"): "missing_field:amt,dob",
        make_event(dob="x", amt="x"): "invalid_type:dob",
        make_event(amt=True): "invalid_type:amt",
        make_event(amt="inf", lat="x"): "invalid_type:amt",
        make_event(city_pop=12.0, merch_lat="x"): "invalid_type:city_pop",
        make_event(amt=0, lat="99", dob="2030-01-01"): "non_positive_amount",
        make_event(dob="2020-03-01", lat="99"): "birth_not_before_transaction",
        make_event(long="-180.1", merch_lat="99"): "out_of_range:customer_long",
        make_event(merch_long="181"): "out_of_range:merchant_long",
    }
    cleaned_df = clean_messages(
        spark, *(make_message(body, body) for body in expected_reasons)
    )
    assert (
        dict(collect_tuples(cleaned_df.select("message_id", "error_reason")))
        == expected_reasons
    )


def test_event_with_unparseable_published_at_is_accepted(spark):
    bodies = [
        make_event(published_at="soon"),
        make_event(published_at="2026-03-16T09:00:00.5-03:00"),
    ]
    accepted_df = events.accepted_rows(
        clean_messages(spark, *(make_message("m", body) for body in bodies))
    )
    assert collect_tuples(accepted_df.select("published_at")) == [
        (None,),
        (parse_utc("2026-03-16 12:00:00.5"),),
    ]


def test_dead_letters_keep_best_available_id_and_truncate_payload(spark):
    invalid_utf8 = make_event("in-body", merchant="?").encode().replace(b"?", b"\xff")
    long_body = "😀" * 12_000
    cleaned_df = clean_messages(
        spark,
        make_message("m1", invalid_utf8, sender="in-attribute"),
        make_message("m2", make_event(""), sender="in-attribute"),
        make_message("m3", make_event("in-body") + " x", sender=""),
        make_message("m4", long_body),
        make_message("m5", ""),
        make_message("m6", make_event(note="x" * 12_000)),
    )
    assert [row[1:4] for row in collect_tuples(events.dead_letters(cleaned_df))] == [
        ("invalid_json", "in-body", invalid_utf8.decode(errors="replace")),
        ("missing_field:trans_num", "in-attribute", make_event("")),
        ("invalid_json", "", make_event("in-body") + " x"),
        ("invalid_json", None, long_body[:10_000]),
        ("invalid_json", None, ""),
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.binary(max_size=12), min_size=100, max_size=100))
def test_cleaning_handles_arbitrary_bytes(spark, payloads):
    cleaned_df = clean_messages(
        spark, *(make_message("m", payload) for payload in payloads)
    )
    raw_payloads = [
        row["raw_payload"] for row in records(events.dead_letters(cleaned_df))
    ]
    assert raw_payloads == [payload.decode(errors="replace") for payload in payloads]


def test_constraint_violations_are_routed_to_dead_letters(spark):
    dates = {"oldest": "2016-03-18", "too-old": "2016-03-17"}
    dates |= {"newest": "2027-03-17", "too-new": "2027-03-18"}
    bodies = [
        make_event(txn_id, trans_date_trans_time=f"{date} 23:59:59")
        for txn_id, date in dates.items()
    ]
    cleaned_df = clean_messages(
        spark, *(make_message("m", body) for body in [*bodies, "junk"])
    )
    validated_df = events.enforce_constraints(cleaned_df, events.purchase_date_within())

    assert [row[0] for row in collect_tuples(events.accepted_rows(validated_df))] == [
        "oldest",
        "newest",
    ]
    too_old, too_new, malformed = records(events.dead_letters(validated_df))
    assert (malformed["error_reason"], malformed["raw_payload"]) == (
        "invalid_json",
        "junk",
    )
    assert (
        too_old["error_reason"]
        == too_new["error_reason"]
        == "sink_rejected:date_out_of_range"
    )
    assert list(json.loads(too_old["raw_payload"])) == schemas.LIVE.names

    rejected_df = events.dead_letters(
        events.enforce_constraints(cleaned_df, events.not_null(["published_at"]))
    )
    assert (
        rejected_df.filter("error_reason = 'sink_rejected:null_published_at'").count()
        == 4
    )


def test_request_validation_reports_all_invalid_fields(spark):
    expected = {
        make_request(): None,
        make_request(
            amount="12.5", city_pop=12000000.0, transaction_id=7, extra=[1]
        ): None,
        make_request(amount=-5, category="crypto"): "amount,category",
        make_request(
            category="Home", city_pop=0, merchant_lat=91
        ): "merchant_lat,category,city_pop",
        make_request(customer_dob="2030-01-01", amount=0): "amount",
        make_request(customer_dob="2020-03-01"): "birth_not_before_transaction",
        make_request(
            customer_dob="2020-03-01", transaction_ts="2020-03-01T22:00-03"
        ): None,
        "{}": ",".join(schemas.MODEL_INPUTS),
        make_request() + make_request(): "invalid_json",
        None: "invalid_json",
    }
    requests_df = make_df(
        spark, schemas.REQUESTS, [(i, NOW, body) for i, body in enumerate(expected)]
    )
    validated_df = requests.validate_requests(requests_df).orderBy("request_id")
    assert [row["violations"] for row in records(validated_df)] == list(
        expected.values()
    )


def test_kafka_records_convert_to_envelope_schema(spark):
    schema = """value binary, topic string, partition int, offset long, timestamp timestamp,
        headers array<struct<key: string, value: binary>>"""
    rows = [
        (make_event().encode(), "cards", 0, 9, NOW, [("transaction_id", b"t1")]),
        (None, "cards", 0, 10, NOW, None),
    ]
    messages_df = from_kafka(make_df(spark, schema, rows))
    assert messages_df.schema.simpleString() == schemas.ENVELOPE.simpleString()
    first, second = records(messages_df)
    assert first["attributes"] == {"transaction_id": "t1", "source": None}
    assert first["message_id"] < second["message_id"]
    assert collect_tuples(events.clean_events(messages_df).select("error_reason")) == [
        (None,),
        ("invalid_json",),
    ]
