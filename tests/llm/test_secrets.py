"""Learned credential formats on texts made up here. All credentials are random strings drawn for the test."""

import math
import random
import re
import string

import pytest

from stagedoor.llm import secrets

WORDS = "the quick report of a server was sent to mail3.example.com and internationalisation-notes by 4111222233334444".split()
OTHER = string.ascii_letters + string.digits


def text_with(draw, secret=""):
    words = draw.choices(WORDS, k=30) + ["-".join(draw.choices(["alpha", "Beta", "gamma", "delta7"], k=4))]
    words.insert(draw.randrange(30), secret)
    return " ".join(words)


@pytest.mark.parametrize("hidden", [1, 5, 20, 100, 1000])
def test_hidden_credentials_are_found_however_many_there_are(spark, hidden):
    draw = random.Random(hidden)
    value = lambda: "".join(draw.choices(OTHER, k=32))
    announced = [text_with(draw, f"token={value()}") for _ in range(200)]
    values = [value() for _ in range(hidden)]
    texts = announced + [text_with(draw, v) for v in values] + [text_with(draw) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs, secrets.learn_formats(docs)).collect()}
    held = range(len(announced), len(announced) + hidden)
    caught = [i for i in held if found[i] == f"assign:{texts[i].index(values[i - 200])}:{texts[i].index(values[i - 200]) + 32}"]
    assert len(caught) >= 0.9 * hidden
    assert not any(found[i] for i in range(held.stop, len(texts)))


def test_every_example_counts(spark):
    draw = random.Random(3)
    keys = {"AKIA" + "".join(draw.choices(string.ascii_uppercase + string.digits, k=16)) for _ in range(5000)}
    plain = ["-".join(draw.choices(["alpha", "Beta", "gamma", "delta7", "EPSILON"], k=5)) + f"-{i}" for i in range(6000)]
    docs = spark.createDataFrame([(f"{key} {run}",) for key, run in zip([*keys, *[""] * 1000], plain)], "text string")
    formats = secrets.learn_formats(docs)
    # All keys begin with an A; ten more are counted as unseen.
    assert formats.kinds[1].steps[0]["A"][0] == pytest.approx(math.log2(5000 / 5010))
    leads = sorted((max(0, math.ceil(formats.lead(run)[0])) for run in plain), reverse=True)
    assert formats.ahead == 20 + leads[len(plain) // 2000]


def plain_scan(text):
    """The fixed patterns applied one by one, as plainly as they are stated."""
    key = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(key, text, re.A | re.I) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, kind, end in sorted(found)]


def test_announced_credentials_equal_a_plain_scan():
    draw = random.Random(6)
    parts = ["password", "PASSWD", "api_key", "ApiKey", "token", "ſecret", "'", '"', " ", ":", "=", "\n", "é", "x" * 7, "ab12",
             "AKIA", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "deadbeef" * 3, "short"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert secrets.announced(text) == plain_scan(text), text
