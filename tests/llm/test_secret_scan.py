"""Every credential below is made up for these tests."""

import random
import re
import string

from pyspark.sql import functions as F

from ledgerloom.llm.secret_scan import KINDS, redact, scan_text, secret_spans

KEY = "q7Rk2Zp9Xw4Lm8Vb3Tn6Yc1Hd5"


def slow_base(text):
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda span: (span[0], span[2]))


def test_known_formats_agree_with_plain_patterns():
    draw = random.Random(6)
    pieces = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", "=", ": ", " ", '"', "'", "é", "漢", "abc", "12345678",
              "AKIA", "AKIAABCDEFGH1234", "0f" * 16, "0f" * 15, "f", "\n", "ſecret", "K"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        found = [span for span in scan_text(text.encode()) if KINDS[span[2]] != "novel"]
        assert found == slow_base(text), repr(text)


def test_random_strings_near_sensitive_words_are_reported_and_names_are_not():
    found = scan_text(f"é Authorization bearer {KEY} done".encode())
    assert [(KINDS[kind], start, end) for start, end, kind in found] == [("novel", 23, 23 + len(KEY))]
    assert scan_text(b"auth header aws_secret_access_key_aws_secret_access_key1") == []
    assert len(scan_text(f"bearer {KEY} and again {KEY}".encode())) == 2
    assert scan_text(f"a parcel number {KEY}".encode()) == []


def test_redaction_removes_whole_findings(spark):
    rows = [(1, f"é password={'0a' * 20} end"), (1, "clean"), (2, None), (3, ""), (4, f"x token='{KEY}' y AKIAABCDEFGH12345 z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [row.text for row in docs.select(redact(F.col("text")).alias("text")).collect()]
    assert found == ["é [secret] end", "clean", None, "", "x [secret]' y [secret] z"]
    assert docs.limit(0).select(redact(F.col("text"))).collect() == []


def test_spans_of_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), (f"é token={KEY}",)], "text string")
    found = [[tuple(span) for span in row.spans] for row in docs.select(secret_spans(F.col("text")).alias("spans")).collect()]
    assert found == [[], [], [("assign", 2, 8 + len(KEY))]]


def test_long_random_strings_are_found_and_long_names_are_not():
    draw = random.Random(3)
    for letters in (string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits):
        for length in (20, 90, 150, 400, 3_000, 2_000_000):
            blob = "".join(draw.choices(letters, k=length)) + "7"
            assert scan_text(f"private {blob} end".encode()) == [(8, 8 + len(blob), 3)], length
    words = "request handler default account customer invoice payment service provider manager factory report".split()
    for count in (20, 60, 400):
        assert scan_text(f"private {'/'.join(draw.choices(words, k=count))}2 end".encode()) == []


def test_secrets_without_digits_are_found():
    draw = random.Random(8)
    for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters):
        for length, times in ((16, 500), (20, 500), (40, 100), (400, 20), (20_000, 2)):
            found = 0
            for _ in range(times):
                secret = "".join(draw.choices(letters, k=length))
                found += scan_text(f"passphrase {secret} end".encode()) == [(11, 11 + length, 3)]
            assert found >= 0.99 * times, (letters, length, found)


def test_long_words_and_names_without_digits_are_not_reported():
    names = (
        "internationalization incomprehensibilities counterrevolutionary Lebensversicherungsgesellschaft "
        "Rechtsschutzversicherung professionnellement extraordinariamente getAuthenticationProvider "
        "org/example/security/SessionRepository customer_session_identifier DEFAULT_CONNECTION_TIMEOUT "
        "---------------------- ====================== ______________________"
    )
    for name in names.split():
        assert scan_text(f"bearer {name} end".encode()) == [], name


def test_short_secrets_and_numbers_are_found():
    draw = random.Random(9)
    kinds = ((string.digits, 16), (string.digits, 24), (string.ascii_letters + string.digits, 10), (string.ascii_letters + string.digits, 15),
             (string.ascii_lowercase + string.digits, 12), (string.ascii_lowercase, 13))
    for letters, length in kinds:
        found = 0
        for _ in range(500):
            secret = "".join(draw.choices(letters, k=length))
            found += scan_text(f"passphrase {secret} end".encode()) == [(11, 11 + length, 3)]
        assert found >= 0.95 * 500, (letters, length, found)


def test_short_numbers_and_numbered_names_are_not_reported():
    for name in "2024-01-31 20240131 1234567890 0000000000000000000000 customer2024 getSession2 connection_timeout_30 version2".split():
        assert scan_text(f"session {name} end".encode()) == [], name
