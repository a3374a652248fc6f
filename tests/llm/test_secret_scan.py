"""All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

import duckdb
import pytest
from pyspark.sql.functions import lit

from siteseer.llm.queries import SECRET_COUNTS_SQL, secret_spans
from siteseer.llm.secret_scan import find_secrets, redact_secrets, find_secrets_in_text
from tests.llm.support import documents, collect_records, read_sample_table

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def found(text: str) -> list[tuple[str, str]]:
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets_in_text(text, 0.5)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord = 'abcdef'", [("assign", "abcdef")]),
        (f'😀 "token": "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"x{ACCESS} {ACCESS[:-1]} {HEX[:23]}", [("access", ACCESS)]),
        ("secret=token=abcdefgh", [("assign", "token=abcdefgh")]),
        ("secret=token: abcdefgh", []),
        ("ſecret=abcdefgh", []),
    ],
)
def test_patterns(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "template",
    [
        'DB_PASS = "{}"',
        "export SIGNING_KEY={}",
        "database:\n  pwd: {}\n  user: someone",
        '{{"privateKey": "{}", "name": "q8$Lm2-other"}}',
        'auth_key: str = "{}"',
        "config['passphrase'] = '{}';",
        "'credentials' => '{}',",
        "masterKey := `{}`",
        'client.setPassword("{}")',
        'props.put("db.pwd", "{}")',
        "run --db-pass={} --verbose",
        '#define ACCESS_KEY "{}"',
        "<passphrase>{}</passphrase>",
        "Note: pwd = {}",
        'database = "Server=db;Uid=app;Pwd={};Pooling=true"',
        "script: |\n  cd /srv\n  DB_PASS='{}' run\nname: deploy",
        'settings = """\n[db]\npwd = {}\n"""',
        "env:\n  - name: DB_PASSWORD\n    value: {}\n  - name: COLOUR\n    value: q8$Lm2-other",
        '<add key="DbPassword" value="{}"/>',
        '{{\n  "db_pass":\n    "{}"\n}}',
        'pwd = (\n    "{}"\n)',
        'user, pwd, host = "q8$Lm2-other", "{}", "q8$Lm2-third"',
        'os.getenv("DB_PASS", "{}")',
        "a: |\n b: |\n  c: |\n   run = \"start args='opts=--db-pass={}'\"\nname: deploy",
    ],
)
def test_lexer_detects_literals_across_syntaxes(template):
    assert found(template.format("x9!Qz#7vLp@2")) == [("literal", "x9!Qz#7vLp@2")]


@pytest.mark.parametrize(
    "template", ["see {}", "DATABASE_URL={}", "engine = connect('{}')", 'url: "{}"']
)
def test_flags_only_the_password_in_a_url(template):
    assert found(template.format("postgres://app:x9-Qz7vLp2@db.example:5432/main")) == [
        ("literal", "x9-Qz7vLp2")
    ]


@pytest.mark.parametrize(
    "use", ['url = f"redis://:{a}@cache.example"', "URL=redis://app:${a}@cache.example"]
)
def test_constants_propagate_into_urls(use):
    assert found(f'a = "x9-Qz7vLp2"\n{use}') == [("propagated", "x9-Qz7vLp2")]


@pytest.mark.parametrize(
    ("template", "kind"),
    [
        ('private_key = """\n  {}\n"""\nname = "q8$Lm2-other"', "literal"),
        ("tls:\n private_key: |-\n  {}\n name: q8$Lm2-other", "literal"),
        ("pem = '''{}'''\nsigning_key = pem", "propagated"),
    ],
)
def test_detects_multiline_literals(template, kind):
    key = "TWFkZSB1cCBmb3IgdGhl\n  IHRlc3QsIG5vIGtleQ"
    assert found(template.format(key)) == [(kind, key)]


@pytest.mark.parametrize(
    "use",
    [
        "c = a + b\nd = c\ndb_pass = d",
        'db_pass = f"{a}{b}"',
        'DB_PASS="${a}$b"',
        "c = a\nc += b\ndb_pass = c",
    ]
    + ['db_pass = os.environ.get("ELSEWHERE", a + b)'],
)
def test_constants_propagate_into_sensitive_variables(use):
    text = f'a = "stale!Qz#7vLp"\na = "x9!Qz#7vLp@2"\nb = "Tt5%w0Ne&k1j"\nunused = "r4^Yh8*Bc3(m"\n{use}'
    assert found(text) == [
        ("propagated", "x9!Qz#7vLp@2"),
        ("propagated", "Tt5%w0Ne&k1j"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        'title = "x9!Qz#7vLp@2"',
        'password_file = "/etc/app/db-2.conf"',
        'db_pass = os.environ["DB_PASS"]',
        'db_pass = "${FROM_ELSEWHERE}"',
        'db_pass = "<your password>"',
        'if db_pass == "x9!Qz#7vLp@2": pass',
        "The key: perseverance.",
        "postgres://user:password@db.example and https://example.org:8080/a@b",
        'a = "plain"\nnote = "b = x9!Qz#7vLp@2"\ndb_pass = "$b"',
    ],
)
def test_benign_assignments_are_not_flagged(text):
    assert found(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "a=",
        "a:",
        'a="',
        "a=a+a\n",
        "a=(",
        "<a>",
        "a= a+",
        'a="\\',
        "x-",
        "a: |\n ",
        'a="""\n',
        "://a:",
        " \n",
    ]
    + ["pwd=", "a, ", "\na, b = ", "a = (\n"],
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    find_secrets_in_text("pwd=" + piece * 40_000 + "(", 0.5)
    assert time.process_time() - start_time < 5


def test_lexer_handles_deeply_nested_values():
    blocks = "".join(f"{' ' * depth}a: |\n" for depth in range(1100))
    assert found(f"{blocks}{' ' * 1100}pwd: x9!Qz#7vLp@2") == [
        ("literal", "x9!Qz#7vLp@2")
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = "word " * 500_000
    texts = [
        None,
        "",
        f"token={HEX}Z and {ACCESS}.",
        long_text + "passwd: hunter22",
        "clean",
        "clean",
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, None, None]).withColumns(
        {"secrets": lit(1), "n_chars": lit(0)}
    )
    assert [
        len(row["secrets"]) for row in collect_records(find_secrets(docs), "doc_id")
    ] == [0, 0, 3, 1, 0, 0]
    redacted = collect_records(redact_secrets(docs), "doc_id")
    expected = [
        None,
        "",
        "token=<SECRET> and <SECRET>.",
        long_text + "passwd: <SECRET>",
        "clean",
        "clean",
    ]
    assert [row["text"] for row in redacted] == expected
    assert [row["n_chars"] for row in redacted] == [None, *map(len, expected[1:])]
    assert (
        collect_records(find_secrets(docs.limit(0)))
        == collect_records(redact_secrets(docs.limit(0)))
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = sorted(connection.sql(SECRET_COUNTS_SQL).fetchall())
    rows = collect_records(secret_spans(spark, str(sample_dir)), "doc_id")
    assert [tuple(row.values())[:4] for row in rows] == expected
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(data_dir, "documents")
    }
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    for row in rows:
        spans = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[1]) >= min_length
        ]
        base_spans = [span for _, span in sorted(spans, key=lambda span: span[0])]
        assert [
            span for span in row["spans"].split(",") if span.startswith(tuple(patterns))
        ] == base_spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    documents(spark, [f'😀 "token": "{HEX}" secret=abc'], [0]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = collect_records(secret_spans(spark, str(tmp_path)))
    assert (row["n_assign"], row["n_access"], row["n_hex"], row["spans"]) == (
        1,
        0,
        1,
        "assign:3:44,hex:12:44",
    )
    assert row["base_sha256"] == hashlib.sha256(b"assign:3:44,hex:12:44").hexdigest()
