"""Lenient integer repair on randomly generated number texts, against exact decimal arithmetic."""

import random

import pytest
from pyspark.sql import functions as F

from cardlake.functions.numbers import lenient_integer
from tests import model


def _texts(seed, n=3000):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        sign = rnd.choice(["", "", "-", "+"])
        whole = "".join(rnd.choice("0123456789") for _ in range(rnd.choice([0, 1, 3, 10, 16, 19, 20, 25])))
        frac = "".join(rnd.choice("09" if rnd.random() < 0.3 else "0123456789") for _ in range(rnd.choice([0, 1, 5, 18, 19, 25])))
        text = sign + whole + ("." + frac if frac or rnd.random() < 0.2 else "")
        if rnd.random() < 0.4:
            text += rnd.choice("eE") + rnd.choice(["", "+", "-"]) + str(rnd.choice([0, 1, 2, 5, 15, 18, 19, 20, 25, 400]))
        if rnd.random() < 0.1:
            text = " " + text + "\t"
        out.append(text)
    out += ["", "nan", "NaN", "inf", "-Infinity", "abc", "1d", "-", ".", "1e", "0x10", "1_000",
            "1.9999999999999999999999999", "-7.99999999999999999999", "99999999999999999999999e-4",
            "0.99999999999999999999e1", "9223372036854775807.9999999999999999999", "1e-9999999999",
            "0e99999999999", "12345678901234567890123456789e-10"]
    return out


@pytest.mark.parametrize("via_double", [False, True])
def test_random_texts(spark, via_double):
    texts = _texts(7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    li = lenient_integer(F.col("t"), via_double)
    got = {r.i: (r.v, r.o) for r in df.select("i", li["value"].alias("v"), li["overflow"].alias("o")).collect()}
    bad = [(t, got[i], model.lenient(t, via_double)) for i, t in enumerate(texts) if got[i] != model.lenient(t, via_double)]
    assert bad == []
