"""Repeated matching passes, each warm-started from the last one's centroids.

Pass 1 is a cold match. Pass k+1 takes the centroids of pass k as clusters
without members and assigns the records again, catalog by catalog.

A pass can only give something new where its centroids differ from those of the
pass before, so later passes match just the regions of the sky
(``skymesh.operators.regions``) in which a centroid moved, came or went. After the
cold pass, regions with a single cluster are done as well, if its first member lies
in the box around its centroid: it joins again, and the rest follows as before. What
a pass reads, matches and writes is then in proportion to what still changes.

Every table of a pass is written once under the state folder, so a stopped run
resumes at the pass (and catalog step) where it stopped.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS, in_box
from skymesh.operators.matching import input_stamp, run_matching
from skymesh.operators.regions import sky_regions
from skymesh.operators.summaries import mates_agreement
from skymesh.session import Scratch, work_dir, written_once

#: Stop rule: the pass left the number of clusters as it was.
STABLE = "clusters = clusters_before"


@dataclass
class PassRun:
    """The passes of one run.

    members: per pass, the records it matched, with ``cluster_id`` (the key of
      the cluster's earliest member).
    matched: per pass, the regions it matched; ``where`` names their columns.
    reports: per pass, a row for each group that was still going: the grouping
      columns, ``pass_no``, ``records``, ``clusters``, ``clusters_before`` and
      ``n_changed`` (records whose set of cluster mates changed, null in pass 1).
      There are none without a stop rule.
    """

    where: list[str]
    members: list[DataFrame] = field(default_factory=list)
    matched: list[DataFrame] = field(default_factory=list)
    reports: list[DataFrame] = field(default_factory=list)

    def after(self, passes: int | None = None) -> DataFrame:
        """Every record with its cluster after that many passes (all by default): each region as last matched."""
        members = self.members[:passes]
        found = members[-1]
        for earlier, redone in zip(members, self.matched[1:passes]):
            found = found.unionByName(earlier.join(redone, self.where, "left_anti"))
        return found.drop("_region", "_all")


def _unsettled(members: DataFrame, clusters: DataFrame, where: list[str], key: str, radius: float) -> DataFrame:
    """Regions in which a pass from the cold match's centroids could differ from it."""
    first = members.where(F.col(key) == F.col("cluster_id")).select("cluster_id", F.col("ra").alias("_ra"), F.col("decl").alias("_decl"))
    again = in_box(F.col("_ra") - F.col("ra"), F.col("_decl") - F.col("decl"), radius)
    regions = clusters.join(first, "cluster_id").groupBy(*where).agg(F.count("*").alias("n"), F.bool_and(again).alias("again"))
    return regions.where((F.col("n") > 1) | ~F.col("again")).select(*where)


def _moved(before: DataFrame, after: DataFrame, where: list[str]) -> DataFrame:
    """Regions whose centroids differ between two tables of the same regions."""
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(2)))
    return sides.groupBy(*where, "cluster_id", "ra", "decl").agg(F.bit_or("_side").alias("_side")).where("_side < 3").select(*where).distinct()


def run_passes(
    records: DataFrame,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    max_passes: int = 1,
    stop: str | Column | None = None,
    state_dir: str | None = None,
) -> PassRun:
    """Run up to ``max_passes`` passes over ``records``.

    ``stop`` is a condition on a row of ``PassRun.reports``; each group of the
    ``by`` columns ends after the first pass in which it holds. In pass 1,
    ``clusters_before`` is the number of records of the first catalog.
    State in ``state_dir`` is used again only for the same settings and input files.
    """
    if max_passes < 1:
        raise ValueError("at least one pass is needed")
    spark = records.sparkSession
    if state_dir:
        settings = [float(radius), key, list(by), max_passes > 1, sorted(records.columns), input_stamp(records)]
        root = f"{state_dir.rstrip('/')}/passes-{hashlib.sha1(json.dumps(settings).encode()).hexdigest()[:12]}"
    else:
        root = work_dir(spark, "passes")
    once = lambda name, build: written_once(spark, f"{root}/{name}", build)

    group = list(by) or ["_all"]
    where = [*group, "_region"]
    if not by:
        records = records.withColumn("_all", F.lit(0))

    def with_regions() -> DataFrame:
        if max_passes == 1:
            return records.withColumn("_region", F.lit(0).cast("long"))
        return sky_regions(records, radius, Scratch(spark, "regions"), key=key, by=group, name="_region")

    records = once("records", with_regions)
    run = PassRun(where)
    going = None  # groups that the stop rule has not ended; all of them at first
    priors = clusters = report = None
    for n in range(1, max_passes + 1):
        if n == 1:
            part, regions = records, None
        else:
            moved = _unsettled(run.members[0], clusters, where, key, radius) if n == 2 else _moved(priors, clusters, where)
            if going is not None:
                moved = moved.join(going, group, "left_semi")
            regions = once(f"regions-{n:03d}", lambda: moved)
            if stop is None and regions.isEmpty():
                break
            part = records.join(regions, where, "left_semi")
            priors = once(f"priors-{n:03d}", lambda: clusters.join(regions, where, "left_semi"))
        match = run_matching(part, radius, key=key, by=where, priors=priors, state_dir=f"{root}/pass-{n:03d}")
        live = match.clusters.where("n_members > 0").withColumnRenamed("first_member", "cluster_id")
        clusters = once(f"clusters-{n:03d}", lambda: live.select("cluster_id", "ra", "decl", *where))
        members = match.members.drop("step")
        named = members.withColumnRenamed("ckey", "cluster_id") if n == 1 else members.join(live.select("ckey", "cluster_id"), "ckey").drop("ckey")
        run.members.append(once(f"members-{n:03d}", lambda: named))
        run.matched.append(regions)
        if stop is None:
            continue
        report = once(f"report-{n:03d}", lambda: _report(run, n, report, going, clusters, priors, group, key))
        run.reports.append(report)
        going = report.where(~F.coalesce(F.expr(stop) if isinstance(stop, str) else stop, F.lit(False))).select(*group)
        if going.isEmpty():
            break
    return run


def _report(run: PassRun, n: int, last: DataFrame | None, going: DataFrame | None, clusters: DataFrame, priors: DataFrame | None, group: list[str], key: str) -> DataFrame:
    """Pass ``n`` by group, from the last report and what the pass matched."""
    found = clusters.groupBy(*group).agg(F.count("*").alias("_now"))
    if last is None:
        first = F.col("catalog_id") == run.members[0].agg(F.min("catalog_id")).scalar()
        counts = run.members[0].groupBy(*group).agg(F.count("*").alias("records"), F.count_if(first).alias("clusters_before"))
        return counts.join(found, group).select(*group, F.lit(n).alias("pass_no"), "records", F.col("_now").alias("clusters"), "clusters_before", F.lit(None).cast("long").alias("n_changed"))
    old = priors.groupBy(*group).agg(F.count("*").alias("_old"))
    before = PassRun(run.where, run.members[:-1], run.matched[:-1]).after().select(key, "cluster_id")
    changed = mates_agreement(run.members[-1], before, key, group).select(*group, "n_changed")
    rows = last.join(going, group, "left_semi")
    for part in (found, old, changed):
        rows = rows.drop("n_changed").join(part, group, "left") if "n_changed" in part.columns else rows.join(part, group, "left")
    rows = rows.fillna(0, ["_now", "_old", "n_changed"])
    now = F.col("clusters") + F.col("_now") - F.col("_old")
    return rows.select(*group, F.lit(n).alias("pass_no"), "records", now.alias("clusters"), F.col("clusters").alias("clusters_before"), "n_changed")


def match_epochs(
    records: DataFrame,
    epochs: int,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    state_dir: str | None = None,
) -> DataFrame:
    """Exactly ``epochs`` passes; records plus ``cluster_id``."""
    return run_passes(records, radius, key=key, by=by, max_passes=epochs, state_dir=state_dir).after()


def match_until_stable(
    records: DataFrame,
    max_epochs: int = 20,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    state_dir: str | None = None,
) -> DataFrame:
    """Passes until the cluster count of each group stops changing (at most
    ``max_epochs``); records plus ``cluster_id`` and the group's ``passes``."""
    run = run_passes(records, radius, key=key, by=by, max_passes=max_epochs, stop=STABLE, state_dir=state_dir)
    if not by:
        return run.after().withColumn("passes", F.lit(len(run.members)))
    passes = run.reports[0]
    for later in run.reports[1:]:
        passes = passes.unionByName(later)
    return run.after().join(passes.groupBy(*by).agg(F.max("pass_no").alias("passes")), list(by))
