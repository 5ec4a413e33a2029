"""Personal data against the plain patterns. Every address and number is made up for the test."""
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from postsearch.llm.personal_data import found_in, luhn, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
                    "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}
            if good[kind]():
                spans.append((kind, *match.span()))
    return spans


def base_spans(text):
    return [span[:3] for span in personal_spans(text) if span[0] in PLAIN]


@pytest.mark.parametrize("alphabet", ["a.@-", "01.", "ab@.@%é ", "+1(). -9", "4 -1@.5+a"])
def test_random_texts(alphabet):
    rng = random.Random(alphabet)
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_no_longer(spark):
    texts = ["0" * 5000 + ".1.1.1", "a" * 1_000_000 + "@", "@a.b" * 200_000, "a@" * 400_000, "+1" + "(" * 1_000_000, "9" * 1_000_000]
    began = time.process_time()
    found = [base_spans(text) for text in texts]
    assert time.process_time() - began < 10
    assert found[0] == [("ip", 0, 5006)] and found[1] == []
    rows = spark.createDataFrame([(t,) for t in [*texts[:2], None, "", texts[0]]], "text string")
    counts = [len(r[0]) for r in rows.select(found_in(F.col("text"))).collect()]
    assert counts == [1, 0, 0, 0, 1]
    assert rows.limit(0).select(found_in(F.col("text"))).count() == 0
