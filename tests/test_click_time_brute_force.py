"""The click-time validator against a brute-force Python check on many
generated near-valid strings (seeded, so the test is reproducible)."""

import datetime as dt
import random
import re

from clickyield.functions import click_time

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$")


def _expected(text: str):
    m = SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7) or ""
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None


def _candidates(n: int, seed: int = 7):
    rng = random.Random(seed)
    for _ in range(n):
        parts = [
            f"{rng.choice([1, 999, 2024, 2026, 9999]):04d}",
            f"{rng.randint(0, 13):02d}",
            f"{rng.randint(0, 32):02d}",
            f"{rng.randint(0, 25):02d}",
            f"{rng.randint(0, 61):02d}",
            f"{rng.randint(0, 61):02d}",
        ]
        sep = rng.choice([" ", "T", "t", "  "])
        frac = rng.choice(["", "", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))])
        yield f"{parts[0]}-{parts[1]}-{parts[2]}{sep}{parts[3]}:{parts[4]}:{parts[5]}{frac}"


def test_validator_agrees_with_python(spark):
    texts = sorted(set(_candidates(3000)))
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = {r.ts: r.t for r in df.select("ts", click_time("ts").alias("t")).collect()}
    mismatches = [(t, got[t], _expected(t)) for t in texts if got[t] != _expected(t)]
    assert mismatches == []
    assert sum(v is not None for v in got.values()) > 100
