"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

import re

import pytest

from policymill.llm import secret_scan
from policymill.llm.secret_scan import BASE_RULES, RULES, SecretLedger, SecretRule
from tests.llm.plain import EDGE_CASE_DOCS
from tests.support import get_physical_plan, collect_sorted_rows

VERSIONS_SCHEMA = "path string, commit int, text string"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def spans(df) -> list[tuple]:
    return [
        (*keys, [tuple(finding.values()) for finding in findings])
        for *keys, findings in collect_sorted_rows(df)
    ]


def test_scan_returns_expected_spans(spark, table, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    expected = {
        f'😀é Token = "{FAKE_HEX_SECRET}"': [("assign", 12, 44), ("hex", 12, 44)],
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:24]} {FAKE_HEX_SECRET[:23]}": [
            ("access", 0, 20),
            ("hex", 41, 65),
        ],
        "API_KEY:short passwd':'sixsix": [("assign", 23, 29)],
        "secret=token = longenough": [],
        "secret=token=longenough": [("assign", 7, 23)],
        "to\u212aen=longenough": [],
        private_key: [("private_key", 0, len(private_key))],
        "ghp_" + "X" * 36: [("service_token", 0, 40)],
        f"eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 16}": [("web_token", 0, 40)],
    }
    findings_df = SecretLedger(spark, str(tmp_path)).scan(
        table(list(enumerate(expected))), ["doc_id"]
    )
    assert spans(findings_df) == list(enumerate(expected.values()))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


def test_scans_only_new_blob_and_rule_version_pairs(spark, table, tmp_path):
    initial_versions = [
        ("a", 1, "clean"),
        ("a", 2, f"pin 1234 {FAKE_HEX_SECRET}"),
        ("b", 2, f"pin 1234 {FAKE_HEX_SECRET}"),
        ("a", 3, "clean"),
    ]

    def scan(rules, rows) -> tuple[list, int]:
        findings_df = SecretLedger(spark, str(tmp_path), rules).scan(
            table(rows, VERSIONS_SCHEMA), ["path", "commit"]
        )
        return [row for row in spans(findings_df) if row[-1]], spark.read.parquet(
            str(tmp_path)
        ).count()

    hex_spans = [("hex", 9, 41)]
    assert scan(BASE_RULES, initial_versions) == (
        [("a", 2, hex_spans), ("b", 2, hex_spans)],
        2 * 3,
    )
    new_versions = [("moved", 4, f"pin 1234 {FAKE_HEX_SECRET}"), ("c", 4, "new")]
    assert scan(BASE_RULES, new_versions) == ([("moved", 4, hex_spans)], 3 * 3)
    rules_with_pin = [*BASE_RULES, SecretRule("pin", r"pin (\d+)", group=1)]
    assert scan(rules_with_pin, new_versions) == (
        [("moved", 4, [("pin", 4, 8), *hex_spans])],
        3 * 3 + 2,
    )
    stricter_rules = [
        *BASE_RULES,
        SecretRule("pin", r"pin (\d+)", group=1, min_length=5),
    ]
    assert scan(stricter_rules, new_versions) == ([("moved", 4, hex_spans)], 3 * 3 + 4)


def test_ledger_caches_capture_group_and_whole_match_spans_separately(
    spark, table, tmp_path
):
    docs_df = table([(1, "a pin 1234 pin 12")])
    for whole_match, start in [(False, 6), (True, 2)]:
        rule = SecretRule(
            "pin", r"pin (\d+)", group=1, min_length=4, whole_match=whole_match
        )
        assert spans(
            SecretLedger(spark, str(tmp_path), [rule]).scan(docs_df, ["doc_id"])
        ) == [(1, [("pin", start, 10)])]


@pytest.mark.parametrize("small", [True, False])
def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(
    spark, table, tmp_path, monkeypatch, small
):
    monkeypatch.setattr(secret_scan, "fits_broadcast", lambda df: small)
    expected_redactions = {
        FAKE_HEX_SECRET: "[SECRET]",
        f'😀 token = "x{FAKE_HEX_SECRET}y" and\n{FAKE_AWS_ACCESS_KEY}.': '😀 token = "[SECRET]" and\n[SECRET].',
        FAKE_AWS_ACCESS_KEY + "a" * 24: "[SECRET]",
        f"é {FAKE_HEX_SECRET} " * 40_000: "é [SECRET] " * 40_000,
    }
    docs_df = table(
        [*EDGE_CASE_DOCS, *enumerate(expected_redactions), (0, FAKE_HEX_SECRET)]
    )
    ledger = SecretLedger(spark, str(tmp_path))
    redacted_df = ledger.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        table(
            [*EDGE_CASE_DOCS, *enumerate(expected_redactions.values()), (0, "[SECRET]")]
        )
    )
    assert ledger.scan(redacted_df, ["doc_id"]).where("size(findings) != 0").isEmpty()


def test_null_and_empty_text_share_a_blob_and_empty_input_adds_no_entries(
    spark, table, tmp_path
):
    ledger = SecretLedger(spark, str(tmp_path))
    assert ledger.scan(table([]), ["doc_id"]).count() == ledger.entries().count() == 0
    assert spans(ledger.scan(table([(None, None), (1, "")]), ["doc_id"])) == [
        (None, []),
        (1, []),
    ]
    assert ledger.entries().count() == len(RULES)
