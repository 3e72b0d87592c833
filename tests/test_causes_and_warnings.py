"""Causes, localizer calibration and early warnings on small made-up runs, against plain arithmetic."""

from __future__ import annotations

import math
import random

import pytest

from trackfold.config import EARLY_FEATURES
from trackfold.operators import causes, early_models


def test_a_condition_common_in_a_troubled_category_is_no_cause(spark):
    # Category "bad": half its runs fail whatever the condition; "good": none does. Most bad runs have it.
    rows = [("bad", k % 2 == 0, k < 8) for k in range(10)] + [("good", False, k < 2) for k in range(10)]
    runs = spark.createDataFrame([(*r, None) for r in rows], "category string, fails boolean, dark boolean, odd boolean")
    got = {r["condition"]: r for r in causes.adjusted_causes(runs, ["fails"], ["dark", "odd"]).collect()}
    assert (got["dark"]["n_with"], got["dark"]["n_without"]) == (10, 10)
    assert got["dark"]["crude_difference"] == pytest.approx(0.4 - 0.1)
    assert got["dark"]["adjusted_difference"] == pytest.approx(0.0)
    assert tuple(got["odd"])[2:] == (0, 0, None, None)
    assert causes.adjusted_causes(runs.limit(0), ["fails"], ["dark"]).count() == 1


def test_saved_early_models_warn_as_the_fitted_ones(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rng = random.Random(5)
    rows = []
    for k in range(60):
        values = [rng.gauss(0, 1) if n else None for n in range(len(EARLY_FEATURES))]  # the first is never known
        values[1] = 3.0  # constant
        values[2] = None if k % 7 == 0 else values[2]
        rows.append(("s", k, *values, int(values[3] + rng.gauss(0, 0.3) > 0)))
    data = spark.createDataFrame(rows, "scenario string, run_id int, " + ", ".join(f"{n} double" for n in EARLY_FEATURES)
                                 + ", label_stuck int")
    models = early_models.fit_early_models(data, ["stuck"])
    pre, model = models["stuck"]
    vectors = VectorAssembler(inputCols=list(EARLY_FEATURES), outputCol="features").transform(pre.apply(data))
    want = {r[0]: r[1] for r in model.transform(vectors).select("run_id", vector_to_array("probability")[1]).collect()}
    got = early_models.warnings(data, early_models.saved_form(spark, models)).collect()
    assert {r["run_id"]: r["probability"] for r in got} == pytest.approx(want)
    assert sum(r["warned"] == bool(rows[r["run_id"]][-1]) for r in got) > 50
    assert early_models.warnings(data, early_models.saved_form(spark, {})).count() == 0
