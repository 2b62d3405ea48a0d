"""Tests for credential spans, checked against Python's `re`, and for linking weak matches.

All keys, passwords and addresses in this file are fake.
"""

import hashlib
import random
import re

from cardsift.llm.credentials import find_credentials
from cardsift.llm.queries import credential_spans
from tests.comparing import sorted_rows, collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS, is_jvm_only, table

ACCESS_ID = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "madeUp0Secret1For2The3Test4Only5abcdefGH"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_strong_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_have_exact_code_point_offsets(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "Password",
        ":",
        " = ",
        "'",
        " ",
        "\n",
        "\n\n",
        "é",
        "\U0001f600",
    ]
    fragments += [
        "AKIA",
        ACCESS_ID,
        "0123456789ab",
        "abcdef",
        "x",
        "secret=",
        "token:",
        "\r",
        "\u2028",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(300)
    ]
    rows += [(300, f"token={'a1' * 15} " * 3000), (None, ACCESS_ID), *EDGE_CASE_ROWS]
    rows += [
        (301, "secret: abcdef"),
        (301, "secret: abcdef"),
        (301, "my passwd='abcdefg'"),
    ]
    result = find_credentials(table(spark, rows))
    actual = [
        (
            doc_id,
            [
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] in STRONG_PATTERNS
            ],
        )
        for doc_id, spans in collect_tuples(result)
    ]
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, find_strong_spans(text)) for doc_id, text in rows]
    )
    assert is_jvm_only(result)


def test_weak_matches_are_reported_only_when_linked(spark):
    cases = {
        f"{RANDOM_KEY} alone": [],
        "user=alice host=db.example.com": [],
        "pwd=abc pin=1234": [],
        f"{ACCESS_ID} alone": [("access", ACCESS_ID, False)],
        f"{ACCESS_ID}\n{RANDOM_KEY}": [
            ("access", ACCESS_ID, True),
            ("random", RANDOM_KEY, True),
        ],
        f"{ACCESS_ID}\n\n{RANDOM_KEY}": [("access", ACCESS_ID, False)],
        "user=alice\n[other]\npwd=abc": [],
        "user=al"
        + " " * 196
        + "pwd=abc": [("user", "al", True), ("passphrase", "abc", True)],
        "user=al" + " " * 197 + "pwd=abc": [],
        "pwd=abc"
        + " " * 195
        + "host=h": [("passphrase", "abc", True), ("host", "h", True)],
        "pwd=abc" + " " * 196 + "host=h": [],
        "login: bo password: hunter22": [
            ("user", "bo", True),
            ("assign", "hunter22", True),
        ],
        "al@example.com on 192.0.2.1": [],
        "al@example.com pwd=x host=192.0.2.1 or 192.0.2.2:22.": [
            ("email", "al@example.com", True),
            ("passphrase", "x", True),
            ("host", "192.0.2.1", True),
            ("address", "192.0.2.2:22", True),
        ],
        "see db://al:pw@db.example.com:5432/x": [
            ("url_user", "al", True),
            ("url_password", "pw", True),
            ("url_host", "db.example.com:5432", True),
        ],
    }
    texts = list(cases)
    actual = {
        texts[n]: [
            (s["kind"], texts[n][s["start"] : s["end"]], s["linked"]) for s in spans
        ]
        for n, spans in collect_tuples(
            find_credentials(table(spark, list(enumerate(texts))))
        )
    }
    assert actual == cases


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "\U0001f600 Password = 'abcdef'": (1, 0, 0, "assign:2:20"),
        f"token={'a1' * 12} {ACCESS_ID}": (
            1,
            1,
            1,
            "assign:0:30,hex:6:30,access:31:51",
        ),
        f"{'0' * 23}api_key:{ACCESS_ID}": (
            1,
            1,
            1,
            "hex:0:24,assign:23:51,access:31:51",
        ),
        "password=abcde": (0, 0, 0, ""),
        "secret=token: abcdef": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    table(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_tuples(credential_spans(spark, str(tmp_path)).drop("n_linked"))
    assert sorted(actual) == [
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (*counts, spans) in enumerate(cases.values())
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_credentials(table(spark, [])).count() == 0
