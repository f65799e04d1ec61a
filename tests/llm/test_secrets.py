"""Secrets against a plain scan, and behind long or deeply nested layers."""

from __future__ import annotations

import base64
import bz2
import gzip
import random
import re
import time

from orderlens.llm import secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"


def packed(text: str, pack=gzip.compress) -> str:
    return base64.b64encode(pack(text.encode())).decode()


def test_open_secrets_match_a_plain_scan():
    value, draw = "[A-Za-z0-9+/_.=-]", random.Random(4)
    words = re.compile("(?i:pass(?:word|wd)|secret|token|api_?key)")
    parts = ["password", "PassWd", "token", "secret", "apikey", "API_key", "ſecret", "toKen", " ", " ", ":", "=", '"', "'", "abc",
             "abcdefgh", "0123456789abcdef", "AKIA", "ABCDEF012345", "AB", "\n", ".", "é"]
    for _ in range(3000):
        text, found, at = "".join(draw.choices(parts, k=draw.randint(1, 14))), [], 0
        while at < len(text):
            m = words.match(text, at)
            rest = m and m[0].isascii() and re.compile(f"[\"']?\x20*[:=]\x20*[\"']?({value}+)").match(text, m.end())
            if rest:
                found += [("assign", at, rest.end())] * (len(rest[1]) >= 8)
            at = rest.end() if rest else at + 1
        for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
            found += [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        assert secrets.plain_spans(text) == found, text


def test_secret_far_inside_nested_layers():
    draw = random.Random(1)
    # Hard to compress, so the inner run itself is millions of characters long.
    noise = " ".join(f"{draw.getrandbits(60):x}" for _ in range(220_000))
    inner = packed(f"{noise} {KEY} end")
    assert len(inner) > 2_000_000
    for pack in (gzip.compress, bz2.compress):
        text = f"see {packed(f'note {inner} end', pack)} there"
        assert secrets.hidden_spans(text) == {("access", 4, len(text) - 6)}
    far = "word, " * 900_000 + KEY
    assert {s[0] for s in secrets.hidden_spans("x " + packed(packed(far)))} == {"access"}
    assert {s[0] for s in secrets.hidden_spans("x " + packed("é" * (secrets.BLOCK - 7) + KEY))} == {"access"}


def test_deeply_escaped_text_takes_one_pass():
    began = time.process_time()
    for text in ("%" + "25" * 100_000 + "41", "\\" + "u005c" * 50_000 + "u0041", "%" + "5Cu0025" * 50_000 + "41"):
        assert secrets.hidden_spans(f"{text}KIA{KEY[4:]} x") == {("access", 0, len(text) + len(KEY) - 1)}
    assert time.process_time() - began < 3
    assert secrets.hidden_spans("password%25253Dabcdefgh1 %C3%28 %E9") == {("assign", 0, 24)}
