"""Drift of model inputs against comparing the shares of every value."""

from __future__ import annotations

import math
import random

from churnyard.operators.drift import input_drift
from churnyard.operators.scoring import CATEGORICAL_INPUTS, NUMERIC_INPUTS

SCHEMA = ", ".join([f"{c} long" for c in NUMERIC_INPUTS] + [f"{c} string" for c in CATEGORICAL_INPUTS])


def _rows(draw, size, shift):
    numbers = lambda: [draw.choice([None, draw.randint(-3, 5) + shift, draw.randint(0, 10**6) * (1 + shift)]) for _ in NUMERIC_INPUTS[1:]]
    return [(None, *numbers(), *[draw.choice([None, "a", "A", "", "b" * (1 + shift)]) for _ in CATEGORICAL_INPUTS]) for _ in range(size)]


def _wanted(a, b):
    a, b = [x for x in a if x is not None], [x for x in b if x is not None]
    if not a or not b:
        return None
    if isinstance(a[0], str):
        return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_equals_comparing_all_shares(spark):
    draw = random.Random(10)
    old, new = _rows(draw, 150, 0), _rows(draw, 90, 1)
    found = {r.feature: r for r in input_drift(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()}
    back = {r.feature: r.drift for r in input_drift(spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA)).collect()}
    assert len(found) == 13
    for i, feature in enumerate([*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]):
        a, b = [r[i] for r in old], [r[i] for r in new]
        wanted, row = _wanted(a, b), found[feature]
        assert math.isclose(row.baseline_null_share, a.count(None) / len(a)) and math.isclose(row.current_null_share, b.count(None) / len(b))
        assert (row.drift is None and back[feature] is None) if wanted is None else math.isclose(row.drift, wanted, abs_tol=1e-12) and math.isclose(back[feature], wanted, abs_tol=1e-12)


def test_an_empty_set_has_no_shares(spark):
    rows = spark.createDataFrame(_rows(random.Random(1), 5, 0), SCHEMA)
    found = input_drift(rows.limit(0), rows).collect()
    assert len(found) == 13 and all(r.baseline_null_share is None and r.drift is None for r in found)
