"""Job entry points: each takes a session and the folder holding the input tables.

These are the named jobs a scheduler or notebook calls. Each reads the tables
it needs from ``tables_dir`` (one Parquet table per name, with its declared
schema), runs the operators of this library and returns the result as a lazy
DataFrame. Jobs that write outputs put them in a fresh run folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firelens.operators import approx as AP
from firelens.operators import clean as C
from firelens import schema as S
from firelens.operators import dashboard as DB
from firelens.operators import density as DN
from firelens.operators import events as EV
from firelens.operators import feed as FD
from firelens.operators import landing as L
from firelens.operators import features as FE
from firelens.operators import nearest as NE
from firelens.operators import profile as PR
from firelens.operators import reports as R
from firelens.operators import reproducible as RP
from firelens.operators import risk as RK
from firelens.operators import spacetime as ST
from firelens.operators import zones as Z
from firelens.plans import daily_update as DU
from firelens.plans import drift as DR
from firelens.plans import forecast as FC
from firelens.plans import landing_ingest as LI
from firelens.plans import model_selection as MS
from firelens.plans import scoring as SC
from firelens.plans import tables as TB
from firelens.plans import workflow as WF
from firelens.plans import stages as SG
from firelens.plans import risk_model as RM
from firelens.session import join_path, run_folder, table_path
from firelens.sources.reports import read_report, write_report
from firelens.sources.tables import read_detections, read_detections_csv, read_table
from firelens.sources.views import preview, sql_over
from firelens.streaming import feed_ingest as FI
from firelens.streaming import fire_starts as FS
from firelens.streaming import kmeans as SK
from firelens.streaming import monitors as MO


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_detections(read_detections(spark, tables_dir))


# Cleaning --------------------------------------------------------------------------------------


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean detections, derived on the fly (no write)."""
    return _clean(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning removes, unchanged, with the first rule each fails."""
    return C.rejected_rows(read_detections(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and removed by cleaning, in one pass."""
    return C.cleaning_audit(read_detections(spark, tables_dir))


def dedupe_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows with the number of copies of each."""
    return C.dedupe_detections(read_detections(spark, tables_dir))


def hour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct acquisition time: its HHMM padding, derived hour, validity and row count."""
    return C.hour_check(_clean(spark, tables_dir))


# Exploratory reports ---------------------------------------------------------------------------


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: clean detections, date range, mean brightness, mean and maximum FRP."""
    return R.overall_summary(_clean(spark, tables_dir))


def yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detections, mean brightness and mean FRP per year."""
    return R.yearly_report(_clean(spark, tables_dir))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detections, mean brightness and mean FRP per year and month."""
    return R.monthly_report(_clean(spark, tables_dir))


def daynight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detections and means per raw day/night code, with a period label."""
    return R.daynight_report(_clean(spark, tables_dir))


def confidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detections and means per raw confidence code, with a label."""
    return R.confidence_report(_clean(spark, tables_dir))


def top_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten acquisition dates with the most clean detections."""
    return R.top_days(_clean(spark, tables_dir))


def grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty 0.1-degree grid cells with the most clean detections."""
    return R.grid_hotspots(_clean(spark, tables_dir))


def hotspots_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest grid cells of each year."""
    return R.hotspots_by_year(_clean(spark, tables_dir))


def top_days_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest acquisition dates of each year."""
    return R.top_days_by_year(_clean(spark, tables_dir))


def monthly_daynight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly detections split into day, night and unknown periods."""
    return R.monthly_daynight(_clean(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and mean FRP by derived hour and period."""
    return R.hourly_profile(_clean(spark, tables_dir))


def daynight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean detections per day, night and unknown period."""
    return R.daynight_share(_clean(spark, tables_dir))


def seasonal_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts with one column per year (2023-2025)."""
    return R.seasonal_series(_clean(spark, tables_dir))


def frp_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per doubling FRP bin, with each bin's daytime share."""
    return R.frp_histogram(_clean(spark, tables_dir))


# Space-time views ------------------------------------------------------------------------------


def cell_month_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections, mean and maximum FRP per grid cell and month."""
    return ST.cell_month_cube(_clean(spark, tables_dir))


def cell_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid cell: first and last date, active days and the longest run of consecutive days."""
    return ST.cell_persistence(_clean(spark, tables_dir))


def cell_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per grid cell and year beside the year before."""
    return ST.cell_year_change(_clean(spark, tables_dir))


def rolling_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free daily series of clean detections with a trailing seven-day total."""
    return ST.rolling_daily_counts(_clean(spark, tables_dir))


def fire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections that touch in space and time as single fires, each with its dates, start, size and highest FRP."""
    return EV.fire_events(_clean(spark, tables_dir))


def significant_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells with the score that tells whether vegetation fires cluster there more than chance explains."""
    return DN.significant_hotspots(_clean(spark, tables_dir))


def adaptive_map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells that hold all detections, small where these are dense and large where they are sparse."""
    return DN.adaptive_map_cells(_clean(spark, tables_dir))


def zone_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid cell's detections, mean brightness and FRP, and its risk tier among all cells."""
    return Z.zone_risk_tiers(_clean(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, non-finite and distinct values and the range of every raw column."""
    return PR.column_profile(read_detections(spark, tables_dir))


TYPE_AND_YEAR = "SELECT type, year, count(*) AS detections, max(frp) AS max_frp FROM clean_detections GROUP BY type, year"


def sql_over_clean(spark: SparkSession, tables_dir: str, query: str = TYPE_AND_YEAR) -> DataFrame:
    """Any SQL query over the clean rows, which it reads as ``clean_detections``; by default counts by source type and year."""
    return sql_over(_clean(spark, tables_dir), query)


# Risk model ------------------------------------------------------------------------------------

SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


def _model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.model_input(_clean(spark, tables_dir))


def _fitted(spark: SparkSession, tables_dir: str):
    inputs = _model_input(spark, tables_dir)
    return inputs, RM.fit_risk_model(inputs)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, model = _fitted(spark, tables_dir)
    return RK.scored_points(model.score(inputs))


def _stored_scored(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Scored points written once under ``root`` and read back, so later passes read Parquet."""
    path = join_path(root, "points")
    _scored(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(S.SCORED_POINT).parquet(path)


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-case rows for the risk model: six features, date, time parts and raw codes."""
    return _model_input(spark, tables_dir)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-input rows with z-scores of the six features."""
    return FE.standardized_features(_model_input(spark, tables_dir))


def kmeans_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-input rows with z-scores and the index of their nearest k-means centre."""
    inputs, model = _fitted(spark, tables_dir)
    return model.assign(model.standardize(inputs))


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted centres in standardised units, one row per cluster and feature."""
    _, model = _fitted(spark, tables_dir)
    return model.centers_frame(spark)


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of clusters and squared-Euclidean silhouette of the fit."""
    inputs, model = _fitted(spark, tables_dir)
    return RM.metrics_frame(spark, model.k, RM.silhouette_score(model, inputs))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean position, brightness, FRP, confidence and day share per cluster."""
    _, model = _fitted(spark, tables_dir)
    return model.profile(spark)


def risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters ranked by rounded mean FRP and named High, Medium and Low."""
    _, model = _fitted(spark, tables_dir)
    return model.ranking(spark)


def risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster profile with each cluster's risk tier."""
    _, model = _fitted(spark, tables_dir)
    return RK.risk_profile(model.profile(spark), model.ranking(spark))


def risk_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored points: every model-input row with its cluster and risk tier."""
    return _scored(spark, tables_dir)


def scored_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 scored points by date, hour, position and measures, to check clusters and tiers by eye."""
    order = ["acq_date", "hour", "latitude", "longitude", "brightness", "frp", "confidence", "daynight"]
    return preview(_scored(spark, tables_dir), S.SCORED_POINT_COLUMNS, 20, order)


def monthly_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and mean FRP per month and risk tier."""
    return RK.monthly_risk_mix(_scored(spark, tables_dir))


def cell_risk_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid cell: detections, High points and the dominant risk tier."""
    return RK.cell_risk_map(_scored(spark, tables_dir))


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per risk tier, in the palette's tier order."""
    return DB.tier_counts(_scored(spark, tables_dir), read_table(spark, tables_dir, "tier_palette"))


def dashboard_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the map sample of the scored points and store it as one CSV file (and Parquet)."""
    root = run_folder(spark, "map-sample")
    return WF.write_sample(_stored_scored(spark, tables_dir, root), root)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-sample points with their tier's display colour."""
    root = run_folder(spark, "map-points")
    sample = WF.write_sample(_stored_scored(spark, tables_dir, root), root)
    return DB.map_points(sample, read_table(spark, tables_dir, "tier_palette"))


def headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard header: counts, date range, FRP figures and the model's silhouette."""
    clean = _clean(spark, tables_dir)
    inputs = FE.model_input(clean)
    model = RM.fit_risk_model(inputs)
    return DB.headline(R.overall_summary(clean), RM.silhouette_score(model, inputs))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at the raw, clean, model-input and map-sample stages."""
    return SG.stage_counts(read_detections(spark, tables_dir), SAMPLE_SIZE)


def reproducible_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic integer k-means on quantised z-scores (k = 3, 10 iterations)."""
    return RP.reproducible_kmeans(FE.standardized_features(_model_input(spark, tables_dir)))


def silhouette_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette and cost of k-means fits for k = 2..8."""
    return MS.silhouette_by_k(_model_input(spark, tables_dir))


# Near-real-time feed ---------------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nrt_detections")


def _feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated clean feed in raw form (the batch form of the stream ingest)."""
    return FD.feed_table(_feed(spark, tables_dir))


def _archive_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.valid_rows(read_detections(spark, tables_dir))


def feed_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against delivered rows per feed batch, with a status."""
    return FD.batch_reconciliation(read_table(spark, tables_dir, "feed_batches"), _feed(spark, tables_dir))


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquisition date: how late feed rows arrive after the satellite pass."""
    return FD.feed_latency(_feed(spark, tables_dir))


def feed_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates of the feed's window with no feed rows, or far fewer than the archive suggests."""
    return FD.coverage_gaps(FD.clean_feed(_feed_rows(spark, tables_dir)), _clean(spark, tables_dir))


def nrt_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquisition date: feed detections the archive supersedes and their FRP difference."""
    return FD.superseded(_feed_rows(spark, tables_dir), _archive_valid(spark, tables_dir))


def nrt_archive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the clean feed into a stored clean archive table, twice (the second merge inserts nothing)."""
    path = run_folder(spark, "merged-archive")
    TB.write_merge_target(_archive_valid(spark, tables_dir), path)
    feed_rows = _feed_rows(spark, tables_dir)
    TB.merge_into(spark, path, feed_rows)
    TB.merge_into(spark, path, feed_rows)
    return spark.read.parquet(path)


def merged_grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid hotspots over the archive merged with the newer feed detections."""
    merged = FD.merge_feed_into_archive(_archive_valid(spark, tables_dir), _feed_rows(spark, tables_dir))
    return R.merged_grid_hotspots(merged)


def score_new_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the archive, store the model, reload it and score the clean feed without refitting."""
    inputs = _model_input(spark, tables_dir)
    path = run_folder(spark, "risk-model")
    RM.fit_risk_model(inputs).save(spark, path)
    model = RM.RiskModel.load(spark, path)
    return SC.score_feed(model, FD.clean_feed(_feed_rows(spark, tables_dir)))


def cluster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch, how far clusters that learn from the feed have moved from the archive's, to decide when to refit."""
    model = RM.fit_risk_model(_model_input(spark, tables_dir), with_silhouette=False)
    complete = FD.clean_feed(_feed_rows(spark, tables_dir)).dropna(how="any", subset=S.MODEL_INPUT_COLUMNS)
    return DR.cluster_drift(model, model.standardize(complete))


# Stored tables and landing files ---------------------------------------------------------------


def nearest_heat_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed detection with the nearest volcano, industrial or offshore heat source of the archive."""
    return NE.nearest_heat_source(FD.clean_feed(_feed_rows(spark, tables_dir)), _clean(spark, tables_dir))


def daily_feed_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every day's feed deliveries into the merged table; one row per day says what became of its rows."""
    return DU.update(_feed(spark, tables_dir), read_detections(spark, tables_dir), run_folder(spark, "daily-update"))


def monthly_fire_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the cells that burn in each month of the latest year, learned from the years before."""
    return FC.monthly_fire_forecast(_clean(spark, tables_dir), run_folder(spark, "forecast"))


def partitioned_clean_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean archive by year and month, then replace the months the feed covers."""
    path = run_folder(spark, "clean-by-month")
    TB.write_partitioned(_clean(spark, tables_dir), path, FD.ARCHIVE)
    feed_clean = C.clean_detections(_feed(spark, tables_dir).select(*S.RAW_COLUMNS))
    TB.write_partitioned(feed_clean, path, FD.FEED)
    return TB.partition_summary(spark, path)


def csv_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines parsed by header name into typed raw detection rows."""
    return L.landing_rows(read_table(spark, tables_dir, "landing_lines"))


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines that do not parse, with file, line number and text."""
    return L.landing_quarantine(read_table(spark, tables_dir, "landing_lines"))


def landing_to_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take delivered CSV lines to the clean table in one run and return the rows appended to it."""
    return LI.landing_to_clean(spark, read_table(spark, tables_dir, "landing_lines"), run_folder(spark, "landed-clean"))


def incremental_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landing files in batches, stopping after one batch and then resuming to the end."""
    lines = read_table(spark, tables_dir, "landing_lines")
    target = run_folder(spark, "landing")
    LI.ingest_landing(spark, lines, target, files_per_batch=25, max_batches=1)
    return LI.ingest_landing(spark, lines, target)


# Streaming -------------------------------------------------------------------------------------


def _ingest_feed_stream(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Drain the feed table of ``tables_dir`` through the streaming ingest; returns the feed table path."""
    table = join_path(root, "feed_table")
    source = FI.feed_stream(spark, table_path(tables_dir, "nrt_detections"))
    FI.run_feed_ingest(spark, source, table, join_path(root, "checkpoints", "ingest"))
    return table


def nrt_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a de-duplicated clean feed table and return that table."""
    root = run_folder(spark, "feed-stream")
    table = _ingest_feed_stream(spark, tables_dir, root)
    return FI.read_feed_table(spark, table)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date feed counts and FRP figures kept up to date by a streaming aggregation."""
    root = run_folder(spark, "feed-daily")
    table = _ingest_feed_stream(spark, tables_dir, root)
    out = join_path(root, "daily_counts")
    MO.start_daily_counts(FI.table_stream(spark, table), table, out, join_path(root, "checkpoints", "daily")).awaitTermination()
    return MO.read_daily_counts(spark, out)


def hotspot_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per date and grid cell when its feed detections reach 25."""
    root = run_folder(spark, "feed-alerts")
    table = _ingest_feed_stream(spark, tables_dir, root)
    out = join_path(root, "alerts")
    MO.start_alerts(FI.table_stream(spark, table), table, out, join_path(root, "checkpoints", "alerts")).awaitTermination()
    return MO.read_alerts(spark, out, FI.read_stored(spark, table))


def new_fire_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where the feed sees fire after 30 days without any, kept up to date as the feed arrives."""
    root = run_folder(spark, "fire-starts")
    table = _ingest_feed_stream(spark, tables_dir, root)
    days, out = join_path(root, "archive_days"), join_path(root, "starts")
    FS.burning_days(_clean(spark, tables_dir)).write.parquet(days)
    FS.start_fire_starts(FI.table_stream(spark, table), table, days, out, join_path(root, "checkpoints", "starts")).awaitTermination()
    return FS.read_starts(spark, out)


def streaming_kmeans_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label feed detections with tiers of clusters that keep learning from the feed."""
    root = run_folder(spark, "feed-clusters")
    model = RM.fit_risk_model(_model_input(spark, tables_dir))
    table = _ingest_feed_stream(spark, tables_dir, root)
    SK.start_streaming_clusters(
        FI.table_stream(spark, table), model, root, join_path(root, "checkpoints", "clusters")
    ).awaitTermination()
    return SK.read_labels(spark, root)


# Approximate summaries -------------------------------------------------------------------------


def approx_distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: exact detections and an estimate of the distinct grid cells."""
    return AP.approx_distinct_cells(_clean(spark, tables_dir))


def frp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: approximate median, 90th and 99th FRP percentiles."""
    return AP.frp_quantiles(_clean(spark, tables_dir))


def approx_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest grid cells found with bounded-memory counting."""
    return AP.approx_hotspots(_clean(spark, tables_dir))


# Written workflow steps ------------------------------------------------------------------------


def _raw_and_palette(spark: SparkSession, tables_dir: str):
    return read_detections(spark, tables_dir), read_table(spark, tables_dir, "tier_palette")


def ingest_clean_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table with its quarantine and audit; return the stored clean table."""
    root = run_folder(spark, "ingest")
    return WF.ingest_clean_detections(read_detections(spark, tables_dir), root)


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the clean table, quarantine and audit of downloaded CSV files, each read by its own header line.

    ``path`` names a file or folder, or a pattern for several. Returns the stored clean table.
    """
    return WF.ingest_clean_detections(read_detections_csv(spark, path), run_folder(spark, "csv-ingest"))


def exploratory_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven reports as one CSV file each; return the rows written per report."""
    root = run_folder(spark, "reports")
    clean = WF.ingest_clean_detections(read_detections(spark, tables_dir), root)
    return WF.export_exploratory_reports(clean, root)


def risk_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the risk model, write scored points, cluster summary and metrics; return the scored points."""
    root = run_folder(spark, "risk-model")
    clean = WF.ingest_clean_detections(read_detections(spark, tables_dir), root)
    return WF.train_and_export_model(clean, root)


def final_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ten exported results under final names; report published and missing ones."""
    root = run_folder(spark, "final-export")
    clean = WF.ingest_clean_detections(read_detections(spark, tables_dir), root)
    WF.export_exploratory_reports(clean, root)
    WF.train_and_export_model(clean, root)
    return WF.publish_final(spark, root)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the five dashboard datasets; return the rows stored per dataset."""
    root = run_folder(spark, "dashboard")
    raw, palette = _raw_and_palette(spark, tables_dir)
    clean = WF.ingest_clean_detections(raw, root)
    WF.export_exploratory_reports(clean, root)
    points = WF.train_and_export_model(clean, root)
    sample = WF.write_sample(points, root)
    return WF.refresh_dashboard(clean, points, sample, palette, root, WF.stored_silhouette(spark, root))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole workflow into a fresh folder and return its stage counts.

    Running it again into the same folder replaces every output and returns the same counts.
    """
    root = run_folder(spark, "workflow")
    raw, palette = _raw_and_palette(spark, tables_dir)
    return WF.run_all(raw, palette, root)


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export grid hotspots as one CSV file and load it back by name with its declared schema."""
    root = run_folder(spark, "roundtrip")
    write_report(R.grid_hotspots(_clean(spark, tables_dir)), root, "grid_hotspots")
    return read_report(spark, root, "grid_hotspots")
