"""Tests for secret detection and masking. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest

from planfold.llm.jobs import secret_report
from planfold.llm.secret_scan import LITERAL, mask_secrets, scan_text
from tests.llm.support import documents, collect_ordered_by_id, read_sample_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def brute_force(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def find_literals(text):
    return [
        text[span.start : span.end]
        for span in scan_text(text, 0.5)
        if span.kind == LITERAL
    ]


def test_detected_secrets_match_reference_patterns(spark, sample):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [None, "", *(row["text"] for row in read_sample_rows(sample, "documents"))]
    report_df = secret_report(spark, {"documents": documents(spark, texts)})
    assert [row[1:5] for row in sorted(report_df.collect())] == list(
        map(brute_force, texts)
    )


@pytest.mark.parametrize(
    "text",
    [
        'db.pwd = "Tr0ub&dor"',
        "dbPassword: str = 'Tr0ub&dor'",
        '{"user": "ann", "client_secret": "Tr0ub&dor"}',
        "smtp:\n  pass: Tr0ub&dor\n  port: 25",
        "'signing_key' => 'Tr0ub&dor',",
        'env["ACCESS_KEY"] = "Tr0ub&dor"',
        "<passphrase>Tr0ub&dor</passphrase>",
        '<add key="ApiKey" value="Tr0ub&dor"/>',
        "define('DB_PASS', 'Tr0ub&dor');",
        'first = "Tr0ub&dor"\nsecond := first\nconnect(password=second)',
        "X=Tr0ub&dor\nexport TOKEN=${X}",
    ],
)
def test_detects_hardcoded_secret_across_syntaxes(text):
    assert find_literals(text) == ["Tr0ub&dor"]


def test_traces_concatenated_constants_to_source_literals():
    text = 'a = "old"\na = "Xy7"\nb = "unused99"\nc = a + "q!"\npwd = f"{c}-42"'
    assert find_literals(text) == ["Xy7", "q!", "-42"]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Tr0ub&dor"',
        'password_file = "/etc/Pass1"',
        'if password == "Tr0ub&dor":',
        "password = read_line(prompt)",
        'pwd = "${DB_PASS}"\npwd = "changeme"\npwd = "********"\npwd = ""',
        "The secret: nobody knows, it's said.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert find_literals(text) == []


def test_scans_pathological_inputs_in_linear_time():
    exponential_concat = 'a = "Xy7"\n' + "a = a + a\n" * 5000 + "pwd = a"
    assert find_literals(exponential_concat) == ["Xy7"]
    assert (
        find_literals("x=" + '\\"' * 100_000 + "<a>" * 50_000 + " a: " * 20_000) == []
    )


def test_masking_preserves_names_and_removes_all_secrets(spark):
    texts = [
        'é token = "0123456789abcdef0123"; pwd="Tr0ub&dor"',
        "AKIAABCDEFGHIJKLMN",
        "ok",
        "",
        None,
    ]
    docs_df = documents(spark, texts)
    masked_df = mask_secrets(docs_df)
    expected = ['é token = "[SECRET]"; pwd="[SECRET]"', "[SECRET]", *texts[2:]]
    assert (
        masked_df.columns == docs_df.columns
        and collect_ordered_by_id(masked_df, "text") == expected
    )
    assert scan_text(expected[0], 0.5) == []
