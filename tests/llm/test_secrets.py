"""Secret scans. Every key, password and token here is made up for the test."""

import hashlib
import random
import re

import pytest

from ebbflow.llm import secrets

SCHEMA = "doc_id long, text string, row string, spans string"
PLAIN = {
    "assign": r"""(?a:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
}


def plain_spans(text):
    """Spans of the fixed forms, one match after the other."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0):
            secret = m[2] if kind == "assign" else m[0]
            if len(secret) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def made_up(seed, alphabet, n):
    return "".join(random.Random(seed).choices(alphabet, k=n))


HEX, BASE64 = "0123456789abcdef", secrets.ENCODINGS["base64"][1]
TEXTS = [
    None, "", "nothing here", f"é😀 password = '{made_up(1, BASE64, 12)}' and token: short, {made_up(2, HEX, 40)}",
    f"{made_up(3, HEX, 32)}", f"{made_up(3, HEX, 31)} AKIA{made_up(4, 'ABCDEFGH234', 16)} AKIA123",
    "token=secret=abcdefghij", "token: secret: abcdefghijk", f"API_KEY=\"{made_up(5, HEX, 64)}\" apikey: xxxxxxxxxx",
    "PassWD:aaaaaaaa,secret=bbbbbbbb;toKen=cccccccc", ("word " * 40_000) + f"secret={made_up(6, BASE64, 30)}",
    " ".join(made_up(n, HEX, 32 + n % 5) for n in range(3000)),
    "passwords=abcdefghijkl", "ſecret=abcdefghijk toKen=abcdefghijk",
]


def test_fixed_forms_equal_one_match_after_the_other(spark):
    docs = spark.createDataFrame([(n, text, "x", "x") for n, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x", "x")], SCHEMA)
    rows = secrets.find_secrets(docs).select("doc_id", secrets.listed(secrets.F.filter(
        "spans", lambda s: s["order"] < 3)).alias("spans")).collect()
    assert len(rows) == len(TEXTS) + 1
    for doc_id, spans in rows:
        assert spans == ",".join(plain_spans(TEXTS[doc_id])), TEXTS[doc_id][:80]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_ordinary_ones(spark):
    alphabets = [BASE64, secrets.ENCODINGS["base36"][1], secrets.ENCODINGS["HEX"][1], secrets.ENCODINGS["base32"][1]]
    keys = [made_up(n, alphabets[n % 4], 48 + n % 30) for n in range(200)]
    words = ["report", "final", "user", "The", "Internet", "settings", "server", "2024", "archive", "test", "data", "View"]
    ordinary = [random.Random(n).choice("_-/").join(random.Random(n).choices(words, k=7)) for n in range(400)]
    ordinary += ["0123456789" * 4, "A" * 60, "abcdefghijklmnopqrstuvwxyz0123456789", "9" * 40, "-" * 70, "ABAB" * 12]
    docs = spark.createDataFrame([(n, f"see {text} .", "x", "x") for n, text in enumerate(keys + ordinary)], SCHEMA)
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.spans}
    assert len(found & set(range(200))) >= 190
    assert len(found - set(range(200))) <= 0.05 * len(found)


def test_short_strings_need_more_evidence(spark):
    def steps(n):
        rows = spark.createDataFrame([(made_up(s, BASE64, n),) for s in range(50)], "text string")
        return [r[0] for r in rows.select(secrets.random_evidence(secrets.F.col("text"))).collect()]

    assert sorted(steps(20))[25] < sorted(steps(40))[25] < sorted(steps(80))[25]


@pytest.mark.parametrize("text, digest", [("", hashlib.sha256(b"").hexdigest()), (
    "token=abcdefgh", hashlib.sha256(b"assign:0:14").hexdigest())])
def test_digest_of_places(spark, tmp_path, text, digest):
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row, = secrets.documents_with_secrets(spark, str(tmp_path)).collect()
    assert row.base_sha256 == digest and row.n_assign == len(text) // 14
