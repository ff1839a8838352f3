"""Tests for secret detection and redaction in source code and config files. All credentials are fake."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iqloom.llm.secret_scan import LITERAL_KIND, find_secrets, redact_secrets, scan_text
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

# Fake credentials: an access key prefix padded with filler, and a password.
ACCESS, VALUE = "AKIA" + "TEST" * 4, "q7#Lm2!vX9"
FRAGMENTS = [
    "Token",
    "api_key",
    "paßword",
    "ſecret",
    *" =:\"'\n,(<>+[]\\$é",
    "abc",
    "0123456789abcdef",
    ACCESS,
]


def literals(text: str) -> list[tuple[str, str]]:
    return [
        (secret.target, text[secret.start : secret.end])
        for secret in scan_text(text)
        if secret.kind == LITERAL_KIND
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_lexer_does_not_change_pattern_matches(text):
    assert [
        secret[:3] for secret in scan_text(text) if secret.kind != LITERAL_KIND
    ] == brute_force.find_secrets_by_pattern(text)


@pytest.mark.parametrize(
    "source, target",
    [
        ('db_pass = "%s"', "db_pass"),
        ("it's simple, don't forget: pwd='%s' isn't safe", "pwd"),
        ("export SIGNING_KEY=%s\n", "SIGNING_KEY"),
        ('{"user": "kim", "clientSecret": "%s"}', "clientSecret"),
        ("database:\n  passphrase: %s\n", "passphrase"),
        ("private_key:\n  %s\nuser: kim", "private_key"),
        ("- db_pass:\r\n    '%s'", "db_pass"),
        ("settings: |\n  password: >-\n\n    %s\n  port: 1\n", "password"),
        ('pwd: str = r"""%s"""', "pwd"),
        ("var authToken string = `%s`", "authToken"),
        ('privateKey := "%s"', "privateKey"),
        ('char pwd[] = "%s";', "pwd"),
        ("$conf['smtp_pass'] = '%s';", "smtp_pass"),
        ("['credential' => '%s']", "credential"),
        ('source.setPassword("%s");', "source.setPassword"),
        ('getenv("DB_PWD", "%s")', "DB_PWD"),
        ("<server><password>%s</password></server>", "password"),
        ('<add key="MailPass" value="%s"/>', "MailPass"),
        ('dsn = "Server=db;Pwd=%s;Port=1"', "Pwd"),
    ],
)
def test_extracts_target_and_literal_from_each_syntax(source, target):
    assert literals(source % VALUE) == [(target, VALUE)]


@pytest.mark.parametrize(
    "source, value",
    [
        ("pwd = %s", "a1:b2:c3:d4:e5:f6:g7:h8TAIL"),
        ("a=b=c=d=e=f=pwd=%s;", "x1=" * 5000),
        ('pwd = "%s"', "a" * 5000 + VALUE),
        ('pwd = "%s"', "many plain words " * 300 + VALUE),
        ("pwd: |\n  %s\nuser: kim", "first/line+1\n\n    second/line+2"),
    ],
    ids=["signs", "late among signs", "monotonous start", "wordy start", "block"],
)
def test_checks_and_reports_values_without_truncation(source, value):
    assert literals(source % value) == [("pwd", value)]


def test_propagates_constants_to_assignment_target():
    source = """
        head = "old-value-1"
        head = "q7#"
        tail = 'Lm2'
        tail += "!vX9"
        unused = "z8$Kp1?w"
        whole = head + tail
        self.pwd = f"{whole}"
    """
    assert literals(source) == [("self.pwd", part) for part in ("q7#", "Lm2", "!vX9")]
    assert literals(f"A={VALUE}\nB=$A\nMY_PASS=${{B}}\n") == [("MY_PASS", VALUE)]


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/app/k9.txt"',
        'pwd = "<your password>"',
        'pwd = "changeme"',
        "pwd = ${FROM_OUTSIDE}",
        "pwd = read_line(2)",
        "pwd = settings.value",
        'pwd_error = "That is not the right one."',
        f'if pwd_hash == "{VALUE}": compass = "{VALUE}"',
        "auth:\n  mode2: on\ntoken:\n  - scope1\npwd:\nnext1",
        "pwd = ${USER}:${WORD}",
        'pwd = "q7#" + "exam" + "ple"',
        "The secret: a pass, and a key: patience.",
    ],
)
def test_ignores_descriptions_placeholders_and_prose(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        "pwd=",
        'pwd = "\\"',
        "a = a + a\npwd = a\n",
        "pwd = 'x' + ",
        '"""pwd:',
        "pwd=x+",
        "pwd:${",
    ]
    + ["pwd: |\n x1\n", " pwd: |\n", "pwd:\n\n", "pwd=$a:"],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start = time.process_time()
    scan_text('a = "1x"\n' + piece * 30_000)
    assert time.process_time() - start < 10


def test_fully_scans_and_redacts_edge_case_documents(spark):
    long_text = prose(0, 200_000, "de")
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{long_text} {ACCESS}", None),
        *[(21, f'é token = "{"ab12" * 8}", pwd="{VALUE}"', None)] * 2,
    ]
    df = with_conflicting_columns(documents(spark, rows))
    actual = [
        [secret[:3] for secret in row.secrets] for row in find_secrets(df).collect()
    ]
    findings = [("assign", 11, 43), ("hex", 11, 43), (LITERAL_KIND, 51, 61)]
    assert actual == [[]] * len(EDGE_CASE_ROWS) + [
        [("access", len(long_text) + 1, len(long_text) + 21)],
        findings,
        findings,
    ]
    redacted = [f"{long_text} [SECRET]", *['é token = "[SECRET]", pwd="[SECRET]"'] * 2]
    assert [row.text for row in redact_secrets(df).collect()] == [
        row[1] for row in EDGE_CASE_ROWS
    ] + redacted
    assert find_secrets(redact_secrets(df)).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
