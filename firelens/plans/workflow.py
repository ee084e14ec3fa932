"""The end-to-end workflow: raw archive to clean table, reports, risk model,
final exports, map sample and dashboard datasets.

Every step writes its outputs under one output root and later steps read
those written tables back rather than recomputing their inputs, which both
cuts lineage (a lost executor recomputes from the last written table) and
keeps each raw scan to one pass. All parameters default to the standard
study settings and can be overridden.

Output layout under ``root``:

- ``clean/``            clean detection table (Parquet)
- ``rejected/``         quarantined raw rows with their reason (Parquet)
- ``audit/``            cleaning audit, one row (Parquet)
- ``reports/<name>.csv``  the seven exploratory reports
- ``model/``            scored points (Parquet), stored model state
- ``results/<name>.csv``  cluster summary and model metrics
- ``final/<name>.csv``    the ten published results
- ``sample/sample.csv`` and ``sample/table`` the map sample
- ``dashboard/<name>``  the five dashboard datasets (Parquet)
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import schema as S
from firelens.functions import grid
from firelens.operators import clean as C
from firelens.operators import dashboard as DB
from firelens.operators import features as FE
from firelens.operators import reports as R
from firelens.operators import risk as RK
from firelens.operators import sampling as SA
from firelens.plans import risk_model as RM
from firelens.session import join_path, path_exists
from firelens.sources.reports import count_rows, read_report, report_path, write_report
from firelens.sources.tables import read_clean

EXPLORATORY = [
    "overall_summary",
    "yearly_report",
    "monthly_report",
    "daynight_report",
    "confidence_report",
    "top_days",
    "grid_hotspots",
]
MODEL_RESULTS = ["risk_profile", "risk_points", "model_metrics"]
FINAL = EXPLORATORY + MODEL_RESULTS
DASHBOARD = ["headline", "seasonal_series", "daynight_share", "tier_counts", "map_points"]


@dataclass(frozen=True)
class Parameters:
    """Workflow parameters; defaults are the standard study settings."""

    lat_range: tuple[float, float] = grid.LAT_RANGE
    lon_range: tuple[float, float] = grid.LON_RANGE
    min_frp: float = 0.0
    grid_decimals: int = 1
    top_days: int = 10
    top_cells: int = 30
    k: int = 3
    seed: int = 42
    sample_size: int = 50_000
    tiers: tuple[str, ...] = RK.TIERS
    season_years: tuple[int, ...] = field(default=(2023, 2024, 2025))
    strict: bool = False


def _counts(spark: SparkSession, rows: list[tuple[str, int | None]], key: str, extra: str | None = None) -> DataFrame:
    fields = [T.StructField(key, T.StringType())]
    if extra:
        fields.append(T.StructField(extra, T.StringType()))
    fields.append(T.StructField("rows", T.LongType()))
    return spark.createDataFrame(rows, T.StructType(fields))


# Ingest ----------------------------------------------------------------------------------------


def ingest_clean_detections(raw: DataFrame, root: str, params: Parameters = Parameters()) -> DataFrame:
    """Write the clean table, the quarantine and the audit; return the stored clean table."""
    spark = raw.sparkSession
    box = dict(lat_range=params.lat_range, lon_range=params.lon_range, min_frp=params.min_frp)
    # The audit is observed while the clean table and the quarantine are written: no extra scan.
    kept, removed = Observation("rows_kept"), Observation("rows_removed")
    (
        C.clean_detections(raw, strict=params.strict, **box)
        .observe(kept, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .parquet(join_path(root, "clean"))
    )
    (
        C.rejected_rows(raw, **box)
        .observe(removed, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .parquet(join_path(root, "rejected"))
    )
    n_kept, n_removed = int(kept.get["n"]), int(removed.get["n"])
    spark.createDataFrame(
        [(n_kept + n_removed, n_kept, n_removed)], "rows_in bigint, rows_kept bigint, rows_removed bigint"
    ).coalesce(1).write.mode("overwrite").parquet(join_path(root, "audit"))
    return read_clean(spark, join_path(root, "clean"))


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    return read_clean(spark, join_path(root, "clean"))


# Exploratory reports ---------------------------------------------------------------------------


def exploratory_frames(groups: DataFrame, params: Parameters = Parameters()) -> dict[str, DataFrame]:
    return R.exploratory_from_groups(groups, params.top_days, params.top_cells)


def export_exploratory_reports(clean: DataFrame, root: str, params: Parameters = Parameters()) -> DataFrame:
    """Write the seven reports as single CSV files; return (report, rows written).

    All seven come from one grouping-sets aggregation of the clean table
    (one scan), kept in memory while the small reports are written.
    """
    spark = clean.sparkSession
    folder = join_path(root, "reports")
    groups = R.report_groups(clean, params.grid_decimals).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, frame in exploratory_frames(groups, params).items():
            rows.append((name, write_report(frame, folder, name)))
    finally:
        groups.unpersist()
    return _counts(spark, rows, "report")


# Risk model ------------------------------------------------------------------------------------


def train_and_export_model(clean: DataFrame, root: str, params: Parameters = Parameters()) -> DataFrame:
    """Fit the risk model and write scored points, cluster summary and metrics.

    Scored points are written in parallel as Parquet and read back, which
    cuts the lineage for everything downstream. Summary and metrics are CSV files.
    """
    spark = clean.sparkSession
    inputs = FE.model_input(clean)
    model = RM.fit_risk_model(inputs, k=params.k, seed=params.seed, tiers=params.tiers)
    model.save(spark, join_path(root, "model", "state"))
    points_path = join_path(root, "model", "points")
    RK.scored_points(model.score(inputs)).write.mode("overwrite").parquet(points_path)
    points = spark.read.schema(S.SCORED_POINT).parquet(points_path)
    results = join_path(root, "results")
    write_report(RK.risk_profile(model.profile(spark), model.ranking(spark)), results, "risk_profile")
    write_report(RM.metrics_frame(spark, params.k, RM.silhouette_score(model, inputs)), results, "model_metrics")
    return points


def stored_points(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.SCORED_POINT).parquet(join_path(root, "model", "points"))


# Final exports ---------------------------------------------------------------------------------


def _source_of(root: str, name: str) -> str:
    folder = "reports" if name in EXPLORATORY else "results"
    return report_path(join_path(root, folder), name)


def publish_final(spark: SparkSession, root: str, names: list[str] = FINAL) -> DataFrame:
    """Publish each result as ``final/<name>.csv``; a missing one is reported, not fatal.

    Small reports are copied. The scored points are written straight to their final name.
    """
    final = join_path(root, "final")
    published, counts = [], {}
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        if name == "risk_points":
            if path_exists(spark, join_path(root, "model", "points")):
                counts[name] = write_report(stored_points(spark, root), final, name, large=True)
            continue
        source = _source_of(root, name)
        if not path_exists(spark, source):
            continue
        src = jvm.org.apache.hadoop.fs.Path(source)
        dst = jvm.org.apache.hadoop.fs.Path(report_path(final, name))
        jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, True, conf)
        published.append(name)
    counts |= count_rows(spark, final, published)
    out = [(n, "published", counts[n]) if n in counts else (n, "missing", None) for n in names]
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(out, schema)


# Map sample and dashboard ----------------------------------------------------------------------


def write_sample(points: DataFrame, root: str, params: Parameters = Parameters()) -> DataFrame:
    """Draw the map sample, store it (Parquet and one CSV file) and return the stored table."""
    spark = points.sparkSession
    folder = join_path(root, "sample")
    SA.sample_exact(points, params.sample_size, params.seed).write.mode("overwrite").parquet(join_path(folder, "table"))
    sample = spark.read.schema(S.SCORED_POINT).parquet(join_path(folder, "table"))
    write_report(sample, folder, "sample")
    return sample


def stored_sample(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.SCORED_POINT).parquet(join_path(root, "sample", "table"))


def dashboard_frames(
    clean: DataFrame, points: DataFrame, sample: DataFrame, palette: DataFrame, silhouette: float | None,
    params: Parameters = Parameters(),
) -> dict[str, DataFrame]:
    return {
        "headline": DB.headline(R.overall_summary(clean), silhouette),
        "seasonal_series": R.seasonal_series(clean, params.season_years),
        "daynight_share": R.daynight_share(clean),
        "tier_counts": DB.tier_counts(points, palette),
        "map_points": DB.map_points(sample, palette),
    }


def refresh_dashboard(
    clean: DataFrame, points: DataFrame, sample: DataFrame, palette: DataFrame, root: str, silhouette: float | None,
    params: Parameters = Parameters(),
) -> DataFrame:
    """Store the five dashboard datasets under ``dashboard/<name>``; return (dataset, rows)."""
    spark = clean.sparkSession
    out = []
    for name, frame in dashboard_frames(clean, points, sample, palette, silhouette, params).items():
        path = join_path(root, "dashboard", name)
        seen = Observation(f"rows_{name}")
        frame.coalesce(1).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        out.append((name, int(seen.get["rows"])))
    return _counts(spark, out, "dataset")


def stored_silhouette(spark: SparkSession, root: str) -> float | None:
    metrics = read_report(spark, join_path(root, "results"), "model_metrics").first()
    return None if metrics is None else metrics["silhouette_score"]


# Everything ------------------------------------------------------------------------------------


def stage_counts_of(spark: SparkSession, raw_rows: int, root: str) -> DataFrame:
    clean = stored_clean(spark, root).count()
    model_rows = stored_points(spark, root).count()
    sample_rows = stored_sample(spark, root).count()
    return spark.createDataFrame(
        [("raw", raw_rows), ("clean", clean), ("model_input", model_rows), ("sample", sample_rows)],
        "stage string, rows bigint",
    )


def run_all(raw: DataFrame, palette: DataFrame, root: str, params: Parameters = Parameters()) -> DataFrame:
    """Run every step in order and return the stage counts (raw, clean, model_input, sample)."""
    spark = raw.sparkSession
    clean = ingest_clean_detections(raw, root, params)
    export_exploratory_reports(clean, root, params)
    points = train_and_export_model(clean, root, params)
    publish_final(spark, root)
    sample = write_sample(points, root, params)
    refresh_dashboard(clean, points, sample, palette, root, stored_silhouette(spark, root), params)
    audit = spark.read.parquet(join_path(root, "audit")).first()
    return stage_counts_of(spark, audit["rows_in"], root)


def dashboard_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, "dashboard", name))

