"""Serving a trained model: answers against plain rescoring, restarts of the stream, and the release gate."""

from __future__ import annotations

import pytest

from churnkit import schema as S
from churnkit.operators import training as tr
from churnkit.operators.features import engineer_features
from churnkit.plans import train_jobs
from churnkit.plans.evaluation import GateRefused
from churnkit.plans.registry import means_of
from churnkit.streaming.scoring import accepted_requests

SMALL = tr.TreeParams(n_estimators=6, max_depth=3, learning_rate=0.4)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def version(spark, tables_dir, store):
    return train_jobs.trained_version(spark, tables_dir, SMALL, store=store)


def rescored(spark, model, rows: list[dict], means: dict) -> list[tuple]:
    """Probability and contributions of each row, from one table of all variants."""
    variants = [{**{f: float(row[f]) for f in S.RAW_FEATURES}, **({name: means[name]} if name else {}), "row": i, "name": name or ""}
                for i, row in enumerate(rows) for name in [None, *means]]
    scores = {(r["row"], r["name"]): r["churn_probability"]
              for r in tr.score(model, engineer_features(spark.createDataFrame(variants)), ["row", "name"]).collect()}
    out = []
    for i, row in enumerate(rows):
        p = scores[i, ""]
        parts = [(round(p - scores[i, f], 4), f) for f in means if abs(p - scores[i, f]) > 0.003]
        parts.sort(key=lambda part: (-abs(part[0]), S.RAW_FEATURES.index(part[1])))
        out.append((p, [(f, float(row[f]), c) for c, f in parts[:8]]))
    return out


def test_a_version_is_fitted_once(spark, tables_dir, store, version, monkeypatch):
    monkeypatch.setattr(tr, "fit_classifier", None)
    assert train_jobs.trained_version(spark, tables_dir, SMALL, store=store) == version
    assert set(means_of(version)) == set(S.RAW_FEATURES) and 0 < version["churn_rate"] < 1
