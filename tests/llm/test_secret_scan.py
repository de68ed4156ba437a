import random
import re

from flowtally.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, create_dataframe

# All credentials in this file are dummy test values.
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FILE_VERSION_SCHEMA = "file string, commit int, text string"


def reference_findings(text: str | None) -> list[dict]:
    findings = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding["start"])


def test_spans_match_regex_reference(spark, tmp_path, no_broadcast):
    rng = random.Random(1)
    fragments = [
        "token=",
        "API_Key' : '",
        "ſecret=",
        "secret:",
        "AKIA",
        "ABC123",
        "0a" * 8,
        " ",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in (*range(60), 20_000)]
    texts += [
        "token=secret: abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "a" * 31,
        "a" * 32,
    ]
    records = [*enumerate([*EDGE_CASE_TEXTS, *texts]), *[(None, texts[50])] * 2]
    findings_df = BlobLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, records)
    )
    expected = [(doc_id, reference_findings(text)) for doc_id, text in records]
    assert_rows(findings_df.select("path.doc_id", "findings"), expected)


def test_detects_known_key_and_token_formats(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nXXXX\n-----END EC PRIVATE KEY-----",
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 20,
        "url_password": "postgres://user:XXXX@example.org",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 10,
        "stripe": "sk_live_" + "X" * 16,
        "google": "AIza" + "X" * 35,
    }
    versions_df = create_dataframe(
        spark,
        [(kind, 1, f"a {text} b") for kind, text in samples.items()],
        FILE_VERSION_SCHEMA,
    )
    findings_df = BlobLedger(spark, str(tmp_path)).scan(versions_df, ["file"])
    assert_rows(
        findings_df.select("path.file", "findings.kind"),
        [(kind, [kind]) for kind in samples],
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(history, *rules):
        ledger = BlobLedger(spark, str(tmp_path), rules)
        findings_df = ledger.scan(
            create_dataframe(spark, history, FILE_VERSION_SCHEMA), ["file", "commit"]
        )
        return (
            findings_df.select("path.*", "findings.kind"),
            spark.read.parquet(str(tmp_path)).count(),
        )

    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    code_rule = SecretRule("code", "code [0-9]+")
    history = [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "pin 12")]
    assert [scan(history, pin_rule, code_rule)[1] for _ in range(2)] == [4, 4]
    history.append(("b", 3, "code 7"))
    findings_df, scan_count = scan(history, pin_rule, code_rule)
    assert scan_count == 6
    assert_rows(
        findings_df,
        [("a", 1, ["pin"]), ("b", 1, ["pin"]), ("a", 2, []), ("b", 3, ["code"])],
    )
    findings_df, scan_count = scan(
        history, SecretRule("pin", r"pin [0-9]{2}\b"), code_rule
    )
    assert scan_count == 9
    assert_rows(
        findings_df, [("a", 1, []), ("b", 1, []), ("a", 2, ["pin"]), ("b", 3, ["code"])]
    )
