"""Tests for PII detection and redaction. All addresses, card and phone numbers are synthetic."""

import random
import re
from hashlib import sha256

from planfold.llm import tasks
from planfold.llm.jobs import personal_data_report
from planfold.llm.personal_data import sanitise
from tests.llm.support import (
    DOCUMENTS,
    documents,
    collect_ordered_by_id,
    prose,
    read_sample_rows,
    table,
)
from tests.support.outputs import get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_detected_entities_match_reference_patterns(spark, sample):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "😀",
        "\n",
        "255",
        "256",
        "0001",
        "1.2",
    ]
    fragments += ["4111111111111111", "4111 1111 ", "0000", "x.y"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", *(row["text"] for row in read_sample_rows(sample, "documents"))]
    report_df = personal_data_report(spark, {"documents": documents(spark, texts)})
    assert [row[1:6] for row in sorted(report_df.collect())] == list(
        map(brute_force, texts)
    )


def test_generalises_or_redacts_quasi_identifiers_without_python_udfs(
    spark, monkeypatch
):
    original_write_through = tasks.write_through
    plans = []

    def spy_write_through(df):
        plans.append(get_physical_plan(df))
        return original_write_through(df)

    monkeypatch.setattr(tasks, "write_through", spy_write_through)
    pii_texts = [
        f"{n}: Zorblat from Berlinville, write ann@example.org" for n in range(4)
    ]
    clean_texts = [f"write from Berlin {prose(5, n)}" for n in range(200)]
    duplicates = ["Quuxington has bob@example.org"] * 5
    result_df = sanitise(
        documents(spark, [*pii_texts, "ZORBLAT, Zorblats", *duplicates, *clean_texts])
    )
    texts = collect_ordered_by_id(result_df, "sanitised")

    # 'zorblat' occurs near the email address in 4 of its 5 documents, so its disclosure score is
    # 1 + ln(4/5) / ln(210/4) = 0.944.
    assert texts[0] == "0: Zorblat from ber*, write [EMAIL]"
    assert texts[5:] == ["Quuxington has [EMAIL]"] * 5 + clean_texts
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(result_df)])
    )

    strict_df = sanitise(
        documents(spark, [*pii_texts, "ZORBLAT, Zorblats", *clean_texts]),
        max_disclosure=0.9,
    )
    texts = collect_ordered_by_id(strict_df, "sanitised")
    assert (texts[0], texts[4]) == (
        "0: [TERM] from ber*, write [EMAIL]",
        "[TERM], Zorblats",
    )


def test_handles_long_inputs_overlapping_matches_and_duplicate_rows(spark):
    long_texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "1.2.3.4 x " * 3000,
    ]
    rows = [
        *enumerate(long_texts),
        (4, "call +4222222222222!"),
        (4, "call +4222222222222!"),
        (5, None),
    ]
    result_df = sanitise(table(spark, DOCUMENTS, rows))
    expected = [
        *long_texts[:2],
        "[EMAIL]",
        "[IP] x " * 3000,
        "call [PHONE]!",
        "call [PHONE]!",
        "",
    ]
    assert collect_ordered_by_id(result_df, "sanitised") == expected
