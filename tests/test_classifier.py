"""The pair classifier: held-out pairs only, probabilities in [0, 1], and an
area under the ROC curve of at least 0.9 against the truth labels."""

from __future__ import annotations

import pandas as pd
import pytest

from skymesh.plans import classifier, priors
from skymesh.plans.inputs import clean


def held_out_pairs(spark, data_dir) -> pd.DataFrame:
    """Pairs in the match box whose seed lies in an odd field, with their labels, by plain comparison."""
    rows = clean(spark, data_dir).toPandas()
    seeds = rows[(rows["catalog_id"] == 1) & (rows["field_id"] % 2 == 1)]
    later = rows[rows["catalog_id"].between(2, 5)].sort_values("ra")
    found = []
    for s in seeds.itertuples():
        near = later.iloc[later["ra"].searchsorted(s.ra - 0.0031) : later["ra"].searchsorted(s.ra + 0.0031)]
        near = near[((near["ra"] - s.ra).abs() <= 0.003) & ((near["decl"] - s.decl).abs() <= 0.003)]
        for d in near.itertuples():
            known = not pd.isna(d.object_id) and not pd.isna(s.object_id)
            found.append((d.detection_id, s.detection_id, float(d.object_id == s.object_id) if known else None))
    return pd.DataFrame(found, columns=["detection_id", "seed_id", "label"])


def area_under_curve(scored: pd.DataFrame) -> float:
    ranks = scored["probability"].rank()
    hits = scored["label"] == 1
    return (ranks[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / (hits.sum() * (~hits).sum())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_held_out_pairs_are_told_apart(spark, request, which):
    data_dir = request.getfixturevalue(which)
    priors.assign_exclusive(spark, data_dir).count()  # a match in the same session must not get in the way
    got = classifier.match_pair_classifier(spark, data_dir).toPandas()
    want = held_out_pairs(spark, data_dir)
    both = got.merge(want, on=["detection_id", "seed_id"])
    assert len(both) == len(got) == len(want)
    assert got["probability"].between(0, 1).all()
    assert area_under_curve(both.dropna(subset=["label"])) >= 0.9


def test_pairs_are_found_once(spark, tiny_dir):
    """Training and scoring read stored pairs; neither joins the detections again."""
    scored = classifier.match_pair_classifier(spark, tiny_dir)
    assert not any("detections" in name for name in scored.inputFiles())
