"""Plan checks: the box join is an equi-join (no nested-loop or Cartesian
join), no Python evaluation runs in the matching plans, and the scan of the
detections reads only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

from skymesh.operators.assign import _round
from skymesh.plans import priors
from skymesh.plans.inputs import clean


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_box_join_is_an_equi_join(spark, tiny_dir):
    text = plan_text(priors.box_join(spark, tiny_dir))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_assignment_round_stays_in_the_jvm(spark, tiny_dir):
    text = plan_text(_round(priors.prior_pairs(spark, tiny_dir), "detection_id", "cluster_id", "distance", 1))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(clean(spark, tiny_dir, "detection_id", "catalog_id", "ra", "decl"))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("mag" not in s and "remarks" not in s and "source_name" not in s for s in schema)
