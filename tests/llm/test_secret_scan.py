"""All keys and tokens here are made up for the tests; none was ever in use."""

import base64
import json
import random
import re
import textwrap

from pyspark.sql import functions as F

from snapkeep.llm import secret_scan
from snapkeep.llm.secret_scan import secret_spans
from tests.llm.rows import ODD_TEXTS, collected, documents

DRAW = random.Random(8)


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    width = (size.bit_length() + 7) // 8
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x80 | width]) + size.to_bytes(width)) + body


def number(size):
    return der(2, b"\x11" + DRAW.randbytes(size - 1))


VERSION, OID = der(2, b"\0"), der(6, bytes(range(1, 9)))
RSA = der(0x30, VERSION, *(number(64) for _ in range(8)))
CURVE = der(0x30, der(2, b"\1"), der(4, DRAW.randbytes(32)), der(0xA0, OID))
WRAPPED = der(0x30, VERSION, der(0x30, OID), der(4, DRAW.randbytes(34)))
ENCRYPTED = der(0x30, der(0x30, OID, der(0x30, OID)), der(4, DRAW.randbytes(80)))
PUBLIC = der(0x30, der(0x30, OID), der(3, DRAW.randbytes(90)))
DIGEST = der(0x30, der(0x30, OID, der(5)), der(4, DRAW.randbytes(64)))
counted = lambda data: len(data).to_bytes(4) + data
SSH = b"openssh-key-v1\0" + counted(b"none") * 2 + counted(b"") + (1).to_bytes(4) + counted(DRAW.randbytes(51)) + counted(DRAW.randbytes(96))
text64 = lambda data: base64.b64encode(data).decode()
url64 = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")


def kinds(text):
    return [k for k, _, _ in secret_spans(text)]


def test_private_keys_are_found_in_every_encoding():
    for key in (RSA, CURVE, WRAPPED, ENCRYPTED, SSH):
        whole = text64(key)
        lines = "\n".join(textwrap.wrap(whole, 64))
        for shown, raw in ((whole, whole), (lines, lines), (lines.replace("\n", "\\n"), lines.replace("\n", "\\n")), (url64(key), url64(key))):
            text = f"héllo -----BEGIN KEY-----\n{shown}\nThe end"
            (kind, start, stop), *more = secret_spans(text)
            assert (kind, more) == ("private_key", []) and text[start:stop] == raw
        text = f"dump {key.hex().upper()} end"
        assert [(k, text[a:b]) for k, a, b in secret_spans(text)] == [("private_key", key.hex().upper())]


def test_runs_that_do_not_parse_are_left_alone():
    wrong_inside = RSA[:8] + bytes([RSA[8] ^ 1]) + RSA[9:]
    for data in (PUBLIC, DIGEST, RSA[:-1], SSH[:-1], wrong_inside, DRAW.randbytes(300), b"plain words, nothing else at all here, " * 3):
        assert kinds(text64(data)) == [] and kinds(data.hex().upper()) == []


def test_signed_tokens_need_a_header_with_an_algorithm():
    token = lambda header: ".".join(url64(x) for x in (header, b'{"sub": "x"}', DRAW.randbytes(32)))
    good = token(json.dumps({"alg": "HS256", "typ": "JWT"}).encode())
    assert secret_spans(f"é {good}.") == [("signed_token", 2, 2 + len(good))]
    for header in (b'{"typ": "JWT", "x": 1}', b'{"alg": 5, "x": "yz"}', b'{"alg": "HS256"', b'{"a":' + b"[" * 50_000):
        assert kinds(token(header)) == []
    assert kinds("eyes.and.ears eyJhbGciOi.x.y") == []


def test_secrets_inside_encoded_text():
    inner = f"-----BEGIN PRIVATE KEY-----\n{text64(WRAPPED)}\n-----END PRIVATE KEY-----\n"
    assert kinds(text64(inner.encode())) == ["encoded_secret"]
    first, *digits = kinds(inner.encode().hex().upper())
    assert first == "encoded_secret" and set(digits) <= {"hex"}  # stretches without A to F look lower-case too


def slow_spans(text):
    """What shows by its look, straight from the patterns with every match of any length."""
    out = []
    pattern = r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    out += [(m.start(), 0, m.end()) for m in re.finditer(pattern, text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(out)]


def test_visible_secrets_against_plain_patterns(spark):
    parts = ["token", "SECRET", "paſsword", "Password", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "AKIAKIA", "ABCD1234", "deadbeef01", "0123456789abcdef" * 2, "é", "x.y-z", "\n"]
    texts = [*ODD_TEXTS, *("".join(DRAW.choices(parts, k=DRAW.randint(1, 30))) for _ in range(800))]
    found = collected(secret_scan.find_secrets(documents(spark, texts)).withColumn("listed", secret_scan.listed(F.col("spans"))))
    for k, text in enumerate(texts):
        want = slow_spans(text or "")
        assert [(s["kind"], s["start"], s["stop"]) for s in found[k]["spans"]] == want
        assert found[k]["listed"] == ",".join(f"{k}:{a}:{b}" for k, a, b in want)
    assert sum(map(len, map(slow_spans, texts[len(ODD_TEXTS) :]))) > 300


def test_long_texts_repeated_rows_and_empty_tables(spark):
    text = "A" * 2_000_000 + " token=abcdefgh1 " + "0f" * 500_000 + " é" * 200_000
    rows = spark.createDataFrame([(None, text), (None, text), (1, None)], "doc_id long, text string")
    found = secret_scan.find_secrets(rows).collect()
    assert sorted([s["kind"] for s in r["spans"]] for r in found) == [[], ["assign", "hex"], ["assign", "hex"]]
    assert secret_scan.find_secrets(rows.limit(0)).count() == 0
