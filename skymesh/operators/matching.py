"""Constrained clustering of detections: at most one detection per catalog.

Catalogs are processed one at a time in ascending ``catalog_id``. In each
step the current cluster centroids are frozen, the step's detections are
range-joined to them on the match grid, and the candidate pairs are settled
by greedy one-to-one assignment (closest pairs first, ties by cluster then
detection). Detections left without a cluster found new ones; then every
cluster that gained a member moves to the unweighted mean of its members.

Each step is a handful of joins and aggregations partitioned on grid cells
or keys; nothing is collected but the list of catalog ids. Centroids are kept
as running sums added in catalog order, so they do not depend on how Spark
partitions the work. With ``state_dir`` every finished step is written as a
table and a stopped run resumes after the last finished step.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.functions.spatial import DEFAULT_RADIUS, planar_distance, ra_difference
from skymesh.operators.assign import assign_in_box
from skymesh.operators.boxjoin import box_join
from skymesh.operators.isolated import MOST_CATALOGS, isolated_groups
from skymesh.session import Scratch, path_exists, work_dir

#: Records in the box of an average record from which a match takes the closest pairs first.
CROWDED = 8

#: Where the stored records keep the prior centroids; 0 is for records that the steps match, 1 for those without rivals.
PRIOR = 2


@dataclass
class Matching:
    """Everything one matching pass produced.

    members: the input record columns plus ``ckey`` (cluster key) and
      ``step`` (1-based catalog step that placed the record).
    clusters: ``ckey``, ``ra``, ``decl`` (centroid), ``n_members``,
      ``first_member`` (key of the earliest member) and the grouping columns;
      clusters still without members are included with ``n_members`` 0.
    accepted: pairs taken by assignment: ``catalog_id``, key, ``ckey``,
      ``distance``, ``round``.
    candidates: every candidate pair of every step: ``catalog_id``, key,
      ``ckey``, ``distance``; found again when read, not stored.
    """

    members: DataFrame
    clusters: DataFrame
    accepted: DataFrame
    candidates: DataFrame


def catalog_ids(records: DataFrame, seed_catalog: int | None = None) -> list[int]:
    """Distinct catalog ids in ascending order, the seed catalog first (one small aggregate)."""
    rows = records.select("catalog_id").distinct().collect()
    return sorted((int(r[0]) for r in rows), key=lambda c: (c != seed_catalog, c))


def _reaches(records: DataFrame, radius: float) -> list[float]:
    """Distances to settle before ``radius`` (see ``assign_in_box``): none, unless a box holds
    more than a few records on average. They are counted on tiles far wider than the box."""
    tile = max(2.0, 4 * radius)
    counts = records.groupBy(F.floor(F.col("ra") / tile), F.floor(F.col("decl") / tile)).agg(F.count("*").cast("double").alias("n"))
    around = counts.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    near = around * (2 * radius / tile) ** 2
    found: list[float] = []
    while near > CROWDED:
        near /= 16
        found.insert(0, (found[0] if found else radius) / 4)
    return found


def _cluster_state(
    clusters: DataFrame | None,
    gains: DataFrame,
    key: str,
    by: Sequence[str],
    wrap_ra: bool,
    warm: bool,
) -> DataFrame:
    """Fold one step's new members into the cluster state.

    ``gains`` has one row per cluster that gained a member in the step
    (``ckey``, the member's key, ra, decl and grouping columns). What
    ``_with_centroids`` can tell from the rest is null: the position of clusters
    with members and, in a cold pass, the first member.
    """
    g = gains.select(
        "ckey",
        F.col(key).alias("_gkey"),
        F.col("ra").alias("_gra"),
        F.col("decl").alias("_gdecl"),
        *[F.col(b).alias(f"_g_{b}") for b in by],
    )
    if clusters is None:
        j = g
        for c, t in [
            ("ra", "double"),
            ("decl", "double"),
            ("n_members", "long"),
            ("ref_ra", "double"),
            ("sum_dra", "double"),
            ("sum_decl", "double"),
            ("first_member", "long"),
        ]:
            j = j.withColumn(c, F.lit(None).cast(t))
        for b in by:
            j = j.withColumn(b, F.col(f"_g_{b}"))
    else:
        empty = F.col("n_members") == 0
        known = {"ra": F.when(empty, F.col("ra")), "decl": F.when(empty, F.col("decl"))}
        if not warm:
            known["first_member"] = F.lit(None).cast("long")
        j = clusters.withColumns(known).join(g, "ckey", "full_outer")
    gained = F.col("_gra").isNotNull()
    ref = F.coalesce(F.col("ref_ra"), F.col("_gra")) if wrap_ra else F.lit(0.0)
    add = F.when(gained, ra_difference(F.col("_gra"), ref, wrap_ra)).otherwise(0.0)
    n = F.coalesce(F.col("n_members"), F.lit(0)) + F.when(gained, 1).otherwise(0)
    sum_dra = F.coalesce(F.col("sum_dra"), F.lit(0.0)) + add
    sum_decl = F.coalesce(F.col("sum_decl"), F.lit(0.0)) + F.when(
        gained, F.col("_gdecl")
    ).otherwise(0.0)
    j = j.select(
        "ckey",
        n.cast("long").alias("_n"),
        F.when(F.col("n_members") > 0, F.col("ref_ra")).otherwise(ref).alias("_ref"),
        sum_dra.alias("_sdra"),
        sum_decl.alias("_sdecl"),
        F.col("ra").alias("_pra"),
        F.col("decl").alias("_pdecl"),
        F.coalesce(F.col("first_member"), F.col("_gkey")).alias("first_member"),
        *[F.coalesce(F.col(b), F.col(f"_g_{b}")).alias(b) for b in by],
    )
    return j.select(
        "ckey",
        F.when(F.col("_n") == 0, F.col("_pra")).alias("ra"),
        F.when(F.col("_n") == 0, F.col("_pdecl")).alias("decl"),
        F.col("_n").alias("n_members"),
        F.col("_ref").alias("ref_ra"),
        F.col("_sdra").alias("sum_dra"),
        F.col("_sdecl").alias("sum_decl"),
        F.col("first_member") if warm else F.lit(None).cast("long").alias("first_member"),
        *by,
    )


def _with_centroids(state: DataFrame, wrap_ra: bool, warm: bool) -> DataFrame:
    """A written cluster state with every cluster's position and first member."""
    has = F.col("n_members") > 0
    mean_ra = F.col("sum_dra") / F.col("n_members")
    if wrap_ra:
        mean_ra = F.pmod(F.col("ref_ra") + mean_ra, F.lit(360.0))
    return state.withColumns(
        {
            "ra": F.when(has, mean_ra).otherwise(F.col("ra")),
            "decl": F.when(has, F.col("sum_decl") / F.col("n_members")).otherwise(F.col("decl")),
            "first_member": F.col("first_member") if warm else F.col("ckey"),
        }
    )


def prior_state(priors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cluster state for given centroids without members.

    ``priors`` needs ``cluster_id``, ``ra``, ``decl`` and the grouping
    columns. Keys are ``struct(id, origin)`` with origin 0, so they never
    collide with clusters founded later in the pass (origin 1).
    """
    return priors.select(
        F.struct(F.col("cluster_id").cast("long").alias("id"), F.lit(0).alias("origin")).alias("ckey"),
        F.col("ra").cast("double").alias("ra"),
        F.col("decl").cast("double").alias("decl"),
        F.lit(0).cast("long").alias("n_members"),
        F.lit(None).cast("double").alias("ref_ra"),
        F.lit(0.0).alias("sum_dra"),
        F.lit(0.0).alias("sum_decl"),
        F.lit(None).cast("long").alias("first_member"),
        *by,
    )


def _finished(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` was written completely: its job
    committed and left the ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def input_stamp(table: DataFrame | None) -> str:
    """A digest of the files a table is read from: path, size and time of
    change of each, so a new delivery under an old name gives another one."""
    if table is None:
        return ""
    context = table.sparkSession.sparkContext
    found = []
    for name in sorted(table.inputFiles()):
        path = context._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def run_matching(
    records: DataFrame,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    wrap_ra: bool = False,
    priors: DataFrame | None = None,
    grown_from: DataFrame | None = None,
    seed_catalog: int | None = None,
    state_dir: str | None = None,
    state_label: str = "",
    distance: Callable[[Column, Column], Column] = planar_distance,
    full_rounds: bool = False,
) -> Matching:
    """One matching pass over ``records``.

    ``records`` needs ``key`` (unique), ``catalog_id``, ``ra``, ``decl`` and
    the ``by`` columns; other columns are carried into ``members``. Only
    records and clusters that agree on every ``by`` column can match.
    ``priors`` starts the pass from memberless clusters (a warm start); they
    keep their position until they gain a member. Cluster keys are the
    founding record's key in a cold pass and ``struct(id, origin)`` in a warm
    one. ``grown_from`` is the ``clusters`` table of an earlier cold pass over
    other catalogs with the same settings: the pass goes on from there, as if it
    had just finished those catalogs. ``seed_catalog`` is processed first,
    whatever its id. ``distance`` maps (dra, ddecl) to the distance that ranks
    candidates; the box stays the same. A custom function must be
    deterministic; its name is part of the state folder's key. On a crowded sky,
    close pairs are settled in rounds of their own; with ``full_rounds`` every round
    looks at all candidates, so that ``accepted`` tells how far evictions go.

    A pass first joins the records that have no rivals (see ``skymesh.operators.isolated``),
    which is most of them on a sparse sky; the steps match the others. Passes that wrap right
    ascension or go on from an earlier match take all records through the steps.

    The records are written once, partitioned by catalog, so each step reads
    only its own catalog's files. Every step writes its tables into its own folder and the cluster
    state last. With ``state_dir`` the folders are named by the settings and
    the step, so a run started again with the same ``state_dir`` skips the
    steps whose cluster state is complete and continues after them. State is
    only used again for the same input: the files of records and priors must
    have the same names, sizes and times of change. Filters over the same
    files aren't seen; runs that differ in them need a ``state_label`` each.
    """
    spark = records.sparkSession
    by = list(by)
    warm = priors is not None
    split = not (grown_from is not None or wrap_ra or full_rounds)
    params = json.dumps(
        {
            "radius": float(radius),
            "key": key,
            "by": by,
            "wrap_ra": bool(wrap_ra),
            "warm": warm,
            "distance": f"{distance.__module__}.{distance.__qualname__}",
            "seed_catalog": seed_catalog,
            "inputs": [input_stamp(t) for t in (records, priors, grown_from)] if state_dir else [],
            "columns": sorted(records.columns),
            "label": state_label,
            "full_rounds": full_rounds,
            "split": split,
        },
        sort_keys=True,
    )
    if state_dir:
        root = f"{state_dir.rstrip('/')}/match-{hashlib.sha1(params.encode()).hexdigest()[:12]}"
    else:
        root = work_dir(spark, "match")
    rec_path = f"{root}/records"
    if not (state_dir and _finished(spark, rec_path)):
        if split:
            found = isolated_groups(records, radius, key=key, by=by, seed_catalog=seed_catalog, priors=priors)
            place = F.when(F.col("_prior").isNotNull(), PRIOR).otherwise(F.col("_ckey").isNotNull().cast("int"))
            found.withColumn("_split", place).write.mode("overwrite").partitionBy("_split", "catalog_id").parquet(rec_path)
        else:
            records.write.mode("overwrite").partitionBy("catalog_id").parquet(rec_path)
    recs = stored = spark.read.schema(_stored_schema(records, split)).parquet(rec_path)
    if split:
        recs = stored.where(F.col("_split") < PRIOR)
    catalogs = catalog_ids(recs, seed_catalog)
    isolated = None
    if split and 0 < len(catalogs) <= MOST_CATALOGS:
        isolated, recs = stored.where("_split = 1"), stored.where("_split = 0")
        if warm:
            placed = stored.where(F.col("_split") == PRIOR)
            priors = placed.where("_ckey is null").select(F.col("_prior").alias("cluster_id"), "ra", "decl", *by)
    recs = recs.select(*records.columns)
    to_match = set(catalogs if isolated is None else catalog_ids(recs))
    reaches = [] if full_rounds or distance is not planar_distance else _reaches(recs, radius)

    clusters = prior_state(priors, by) if warm else grown_from
    member_parts: list[DataFrame] = []
    accepted_parts: list[DataFrame] = []
    candidate_parts: list[DataFrame] = []
    for step, cat in enumerate(catalogs, start=1):
        if cat not in to_match:
            continue
        step_recs = recs.where(F.col("catalog_id") == cat)
        folder = f"{root}/step-{step:03d}-catalog-{cat}"
        if state_dir and _finished(spark, f"{folder}/clusters"):
            if clusters is None:
                accepted = None
            else:
                accepted = spark.read.parquet(f"{folder}/*-round-*")
                accepted = accepted.where(F.col("round") > 0)
            clusters_next = _with_centroids(spark.read.parquet(f"{folder}/clusters"), wrap_ra, warm)
        else:
            scratch = Scratch(spark, "step", folder)
            accepted, clusters_next = _match_step(
                step_recs, clusters, key, by, radius, wrap_ra, warm, scratch, distance, reaches
            )
        members = _step_members(step_recs, accepted, key, warm).withColumn("step", F.lit(step))
        member_parts.append(members)
        if accepted is not None:
            accepted_parts.append(
                accepted.select(F.lit(cat).alias("catalog_id"), key, "ckey", "distance", "round")
            )
            candidates = box_join(step_recs, clusters, radius, left_key=key, right_key="ckey", by=by, wrap_ra=wrap_ra, distance=distance)
            candidate_parts.append(
                candidates.select(F.lit(cat).alias("catalog_id"), key, "ckey", "distance")
            )
        clusters = clusters_next

    if isolated is not None:
        steps = F.create_map(*[F.lit(x) for step, cat in enumerate(catalogs, start=1) for x in (cat, step)])
        member_parts.append(isolated.select(*records.columns, _isolated_key(warm).alias("ckey"), steps[F.col("catalog_id")].alias("step")))
        joined = _isolated_pairs(isolated.unionByName(placed.where("_ckey is not null")) if warm else isolated, key, seed_catalog, distance, warm)
        accepted_parts.append(joined.withColumn("round", F.lit(1)))
        candidate_parts.append(joined)
        alone = _isolated_clusters(isolated, by, warm)
        clusters = alone if clusters is None else clusters.unionByName(alone)

    ckey_type = "struct<id: bigint, origin: int>" if warm else "bigint"
    empty = spark.createDataFrame(
        [], f"catalog_id int, {key} bigint, ckey {ckey_type}, distance double"
    )
    if not member_parts:
        # No records at all: an empty result with the usual columns.
        member_parts = [
            recs.withColumn("ckey", F.lit(None).cast(ckey_type)).withColumn("step", F.lit(0))
        ]
    if clusters is None:
        clusters = spark.createDataFrame(
            [],
            f"ckey {ckey_type}, ra double, decl double, n_members bigint, ref_ra double, "
            "sum_dra double, sum_decl double, first_member bigint",
        )
        for b in by:
            clusters = clusters.withColumn(b, F.lit(None).cast(recs.schema[b].dataType))
    return Matching(
        members=_union(member_parts),
        clusters=clusters,
        accepted=_union(accepted_parts or [empty.withColumn("round", F.lit(0))]),
        candidates=_union(candidate_parts or [empty]),
    )


def _stored_schema(records: DataFrame, split: bool) -> T.StructType:
    schema = T.StructType(list(records.schema))
    return schema.add("_prior", "long").add("_ckey", "long").add("_prior_of", "long").add("_n", "long").add("_sum_ra", "double").add("_sum_decl", "double").add("_split", "integer") if split else schema


def _isolated_key(warm: bool) -> Column:
    """The key of an isolated group's cluster: its prior, or the record that founds it."""
    if not warm:
        return F.col("_ckey")
    return F.struct(F.coalesce("_prior_of", "_ckey").alias("id"), F.col("_prior_of").isNull().cast("int").alias("origin"))


def _isolated_clusters(isolated: DataFrame, by: Sequence[str], warm: bool) -> DataFrame:
    """The clusters of isolated groups, with the columns of the cluster state."""
    return isolated.where("_n is not null").select(
        _isolated_key(warm).alias("ckey"),
        (F.col("_sum_ra") / F.col("_n")).alias("ra"),
        (F.col("_sum_decl") / F.col("_n")).alias("decl"),
        F.col("_n").alias("n_members"),
        F.lit(0.0).alias("ref_ra"),
        F.col("_sum_ra").alias("sum_dra"),
        F.col("_sum_decl").alias("sum_decl"),
        F.col("_ckey").alias("first_member"),
        *by,
    )


def _isolated_pairs(isolated: DataFrame, key: str, seed_catalog: int | None, distance: Callable[[Column, Column], Column], warm: bool) -> DataFrame:
    """Each record that joined an isolated group, with its distance to the centroid of those before it, or to the prior."""
    order = Window.partitionBy("_ckey").orderBy(F.col("catalog_id") != F.lit(seed_catalog), "catalog_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    record = F.col("_prior").isNull()

    def offset(c: str) -> Column:
        prior = F.max(F.when(~record, F.col(c))).over(before)
        return F.col(c) - F.coalesce(F.avg(F.when(record, F.col(c))).over(before), prior)

    offsets = isolated.withColumns({"_dra": offset("ra"), "_ddecl": offset("decl")}).where(record & F.col("_dra").isNotNull())
    return offsets.select("catalog_id", key, _isolated_key(warm).alias("ckey"), distance(F.col("_dra"), F.col("_ddecl")).alias("distance"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _founder(key: str, warm: bool) -> Column:
    if warm:
        return F.struct(F.col(key).cast("long").alias("id"), F.lit(1).alias("origin"))
    return F.col(key).cast("long")


def _step_members(step_recs: DataFrame, accepted: DataFrame | None, key: str, warm: bool) -> DataFrame:
    """The step's records with their cluster key: the accepted cluster, or
    a new cluster named after the record."""
    if accepted is None:
        return step_recs.withColumn("ckey", _founder(key, warm))
    return step_recs.join(
        accepted.select(key, F.col("ckey").alias("_acc")), key, "left"
    ).withColumn("ckey", F.coalesce(F.col("_acc"), _founder(key, warm))).drop("_acc")


def _match_step(
    step_recs: DataFrame,
    clusters: DataFrame | None,
    key: str,
    by: Sequence[str],
    radius: float,
    wrap_ra: bool,
    warm: bool,
    scratch: Scratch,
    distance: Callable[[Column, Column], Column] = planar_distance,
    reaches: Sequence[float] = (),
):
    """Match one catalog's records to the frozen clusters; returns
    (accepted, new cluster state)."""
    accepted = None
    if clusters is not None:
        accepted = assign_in_box(
            step_recs,
            clusters,
            radius,
            left_key=key,
            right_key="ckey",
            by=by,
            wrap_ra=wrap_ra,
            distance=distance,
            reaches=reaches,
            scratch=scratch,
        )
    members = _step_members(step_recs, accepted, key, warm)
    path = f"{scratch.path}/clusters"
    _cluster_state(clusters, members, key, by, wrap_ra, warm).write.mode("overwrite").parquet(path)
    return accepted, _with_centroids(scratch.spark.read.parquet(path), wrap_ra, warm)


def match_catalogs(
    records: DataFrame,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    wrap_ra: bool = False,
    seed_catalog: int | None = None,
    state_dir: str | None = None,
    distance: Callable[[Column, Column], Column] = planar_distance,
) -> DataFrame:
    """Cold cross-match: ``records`` plus ``cluster_id``, the key of the
    record that founded its cluster. The records of ``seed_catalog`` (the
    smallest id if not given) found the first clusters."""
    m = run_matching(
        records, radius, key=key, by=by, wrap_ra=wrap_ra, seed_catalog=seed_catalog, state_dir=state_dir, distance=distance
    )
    return m.members.withColumnRenamed("ckey", "cluster_id").drop("step")


def refine_clusters(
    records: DataFrame,
    priors: DataFrame,
    radius: float = DEFAULT_RADIUS,
    *,
    key: str = "detection_id",
    by: Sequence[str] = (),
    wrap_ra: bool = False,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Warm-start pass from ``priors`` (``cluster_id``, ``ra``, ``decl``).

    Returns ``(members, clusters)``. Members carry ``cluster_id``, the key of
    the cluster's member with the smallest catalog_id, and ``prior_id``, the
    prior cluster it grew from (null for new clusters). Clusters that never
    gained a member are dropped.
    """
    m = run_matching(
        records,
        radius,
        key=key,
        by=by,
        wrap_ra=wrap_ra,
        priors=priors,
        state_dir=state_dir,
    )
    live = m.clusters.where(F.col("n_members") > 0).select(
        "ckey",
        F.col("first_member").alias("cluster_id"),
        F.when(F.col("ckey.origin") == 0, F.col("ckey.id")).alias("prior_id"),
        "ra",
        "decl",
        "n_members",
        *by,
    )
    members = m.members.join(
        live.select("ckey", "cluster_id", "prior_id"), "ckey", "inner"
    ).drop("ckey", "step")
    return members, live.drop("ckey")


def ambiguity(records: DataFrame, radius: float = DEFAULT_RADIUS, *, key: str = "detection_id", by: Sequence[str] = ()) -> DataFrame:
    """How crowded a cold match is: the sum, mean and normalised count of
    candidates beyond the first per record, in one row, or one for each group
    of the ``by`` columns, which are then matched on their own.

    Seed records (the first catalog) count the seed records in their box,
    themselves included; later records count the cluster centroids in their
    box as they stood when their catalog's step began. A record with no
    candidate adds -1. mean = sum / records; normalised =
    sum / ((clusters - 1) * records); zero denominators give null.
    """
    from skymesh.operators.quality import ratio

    by = list(by)
    run = run_matching(records, radius, key=key, by=by)
    members = run.members
    first = members.agg(F.min("catalog_id")).scalar()
    seeds = members.where(F.col("catalog_id") == first).select(key, "ra", "decl", *by)
    seed_pairs = box_join(seeds, seeds, radius, left_key=key, right_key=key, right_as="_other", by=by)
    later = run.candidates.join(members.select(key, *by), key) if by else run.candidates
    pairs = seed_pairs.select(*by).withColumn("_pair", F.lit(1)).unionByName(later.select(*by).withColumn("_pair", F.lit(1)))
    counted = members.select("ckey", *by).unionByName(pairs, allowMissingColumns=True)
    totals = counted.groupBy(*by).agg(
        F.sum("_pair").alias("_pairs"), F.count_if(F.col("_pair").isNull()).alias("records"), F.count_distinct("ckey").alias("clusters")
    )
    s = (F.coalesce("_pairs", F.lit(0)) - F.col("records")).cast("long")
    return totals.select(
        *by,
        s.alias("ambiguity_sum"),
        ratio(s, F.col("records")).alias("ambiguity_mean"),
        ratio(s, (F.col("clusters") - 1) * F.col("records")).alias("ambiguity_normalised"),
    )


def select_catalog(records: DataFrame, catalog_id: int) -> DataFrame:
    """One catalog's records, the input of one catalog step."""
    return records.where(F.col("catalog_id") == catalog_id)


def seed_clusters(records: DataFrame, seed_catalog: int = 1, *, key: str = "detection_id") -> DataFrame:
    """One memberless cluster at every record of the seed catalog, or of
    the smallest catalog present when the seed catalog has no records:
    cluster_id (the record's key), ra, decl and n_members = 0."""
    seed = records.agg(
        F.coalesce(
            F.max(F.when(F.col("catalog_id") == seed_catalog, F.col("catalog_id"))),
            F.min("catalog_id"),
        )
    ).scalar()
    return select_catalog(records, seed).select(
        F.col(key).cast("long").alias("cluster_id"), "ra", "decl", F.lit(0).cast("long").alias("n_members")
    )
