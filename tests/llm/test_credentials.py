"""Tests for credential detection and redaction. All keys, passwords, usernames and hosts are fake."""

import hashlib
import random
import re

import pytest

from herdline.llm import queries
from herdline.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/Key" * 4
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_base_spans(text, whole_match=False):
    spans = [
        (
            match.start(0 if whole_match else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def brute_force_linked_spans(text, max_distance):
    parts = []
    for pattern_index, kind in enumerate(CREDENTIAL_PATTERNS):
        for match in re.finditer(kind.pattern, text, re.ASCII):
            is_duplicate = kind.weak and any(
                (start, end) == match.span(1) for start, _, end, _ in parts
            )
            if len(match[1]) >= kind.min_length and not is_duplicate:
                parts.append((match.start(1), pattern_index, match.end(1), kind))

    def are_linked(left, right):
        (_, _, end, first_kind), (start, _, _, second_kind) = sorted(
            [left, right], key=lambda part: part[:2]
        )
        has_complementary_roles = (
            first_kind.role
            and second_kind.role
            and (first_kind.role == SECRET) != (second_kind.role == SECRET)
        )
        return (
            has_complementary_roles
            and 0 <= start - end <= max_distance
            and "\n\n" not in text[end:start]
        )

    confirmed_parts = [
        part
        for part in parts
        if not part[3].weak or any(are_linked(part, other) for other in parts)
    ]
    return [(kind.name, start, end) for start, _, end, kind in sorted(confirmed_parts)]


def get_secret_spans(row):
    return [(part.kind, part.start, part.end) for part in row.secrets]


def test_query_matches_reference_on_sample_data(spark, data_dir):
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = find_base_spans(text, whole_match=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS),
                digest,
            )
        )
    assert any(n_assign and n_hex for _, n_assign, _, n_hex, _ in expected)
    assert_same_rows(
        queries.leaked_credentials(spark, data_dir).drop("spans"), expected
    )


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        "😀 Token = '0123456789abcdef'",
        f"secret={FAKE_ACCESS_KEY_ID}",
        "user=ann pwd=hunter2",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        "assign:2:27,hex:11:27",
        "assign:0:27,access:7:27",
        "login:5:8,password:13:20",
    ]
    assert_same_rows(
        queries.leaked_credentials(spark, str(tmp_path)).select("doc_id", "spans"),
        enumerate(expected),
    )


@pytest.mark.parametrize("reach", [0, 7, 30])
def test_linking_matches_brute_force(spark, many_partitions, reach):
    rng = random.Random(reach)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        "user=ann",
        "pwd: hunter2",
        "10.0.0.1",
    ]
    fragments += ["token=" + "0f" * 10, "x://ann:pw@db.test", "ſecret=é"]
    separators = [
        " ",
        ";",
        "\n",
        "\n\n",
        " 😀 ",
        " " * 7,
        " " * 8,
        " and so on " * 3,
        "",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(400)
    ]
    rows = find_credentials(
        documents(spark, [(1, text) for text in texts]), reach=reach
    ).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    for row in rows:
        assert get_secret_spans(row) == brute_force_linked_spans(row.text, reach)
        assert [
            span for span in get_secret_spans(row) if span[0] in BASE_PATTERNS
        ] == find_base_spans(row.text)


def test_weak_matches_are_redacted_only_near_complementary_match(spark):
    cases = {
        f"id {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}.": "id * and *.",
        f"only {FAKE_SECRET_KEY}.": f"only {FAKE_SECRET_KEY}.",
        f"id {FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": f"id *\n\n{FAKE_SECRET_KEY}",
        "é user=ann password=hunter2": "é user=* password=*",
        "[a]\nuser=ann\n[b]\npassword=hunter2": "[a]\nuser=ann\n[b]\npassword=hunter2",
        "user=ann at 10.0.0.1": "user=ann at 10.0.0.1",
        "db://ann:hunter2@db.example.test:5432/x": "db://*:*@*/x",
        "token = '0123456789abcdef01'": "token = '*'",
        "": "",
        None: None,
    }
    redacted_df = redact_credentials(
        with_conflicting_columns(documents(spark, enumerate(cases))), mask="*"
    )
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        redacted_df,
        [
            (doc_id, text, *CONFLICTING_COLUMN_NAMES)
            for doc_id, text in enumerate(cases.values())
        ],
    )


def test_matches_are_not_linked_across_rows_with_same_id(spark):
    rows = [
        (1, FAKE_ACCESS_KEY_ID),
        (1, " " * 21 + FAKE_SECRET_KEY),
        (None, FAKE_ACCESS_KEY_ID),
        (None, FAKE_ACCESS_KEY_ID),
        (None, " " * 21 + FAKE_SECRET_KEY),
    ]
    result_df = find_credentials(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", "secrets.kind")
    assert_same_rows(
        result_df,
        [(1, ["access"]), (1, []), (None, ["access"]), (None, ["access"]), (None, [])],
    )


def test_redaction_handles_long_text_with_many_matches_and_empty_table(spark):
    (row,) = redact_credentials(
        documents(spark, [(1, "é user=ann pwd=hunter2\n" * 50_000)]), mask="*"
    ).collect()
    assert row.text == "é user=* pwd=*\n" * 50_000
    assert redact_credentials(documents(spark, [])).count() == 0
