"""Feed de-duplication, merge and supersession, and the streaming jobs against batch results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comparison import same_rows
from firelens import schema as S
from firelens.operators import clean as C
from firelens.operators import feed as FD
from firelens.plans import tables as TB
from firelens.sources.tables import read_table
from firelens.streaming import feed_ingest as FI
from firelens.streaming import monitors as MO


def _key(v):
    return "<null>" if v is None else v


def _brute_feed_table(records):
    """Earliest received valid row per identity, in plain Python."""
    best = {}
    for r in records:
        ident = tuple(_key(r[c]) for c in S.IDENTITY)
        order = (r["received_at"], r["batch_id"])
        if ident not in best or order < best[ident][0]:
            best[ident] = (order, r)
    return best


def test_feed_table_keeps_earliest_copy(spark, odd):
    feed = read_table(spark, odd, "nrt_detections")
    valid = [r.asDict() for r in C.valid_rows(feed).collect()]
    best = _brute_feed_table(valid)
    got = FD.feed_table(feed).collect()
    assert len(got) == len(best)
    for r in got:
        ident = tuple(_key(r[c]) for c in S.IDENTITY)
        assert (r["received_at"], r["batch_id"]) == best[ident][0]


def test_merge_inserts_only_new_identities_and_is_idempotent(spark, odd, tmp_path):
    archive = C.valid_rows(read_table(spark, odd, "detections"))
    feed_rows = FD.feed_table(read_table(spark, odd, "nrt_detections"))
    path = str(tmp_path / "merged")
    TB.write_merge_target(archive, path)
    inserted = TB.merge_into(spark, path, feed_rows)
    assert TB.merge_into(spark, path, feed_rows) == 0
    merged = spark.read.parquet(path)
    assert merged.count() == archive.count() + inserted
    keys = {tuple(_key(r[c]) for c in S.IDENTITY) for r in archive.select(*S.IDENTITY).collect()}
    feed_keys = [tuple(_key(r[c]) for c in S.IDENTITY) for r in feed_rows.select(*S.IDENTITY).collect()]
    assert inserted == sum(1 for k in feed_keys if k not in keys)
    batch_merge = FD.merge_feed_into_archive(archive, feed_rows)
    ok, why = same_rows([tuple(r) for r in batch_merge.collect()], [tuple(r) for r in merged.collect()])
    assert ok, why


def test_superseded_counts(spark, odd):
    archive = C.valid_rows(read_table(spark, odd, "detections"))
    feed_rows = FD.feed_table(read_table(spark, odd, "nrt_detections"))
    mins = defaultdict(lambda: None)
    for r in archive.collect():
        k = tuple(_key(r[c]) for c in S.IDENTITY)
        mins[k] = r["frp"] if mins[k] is None else min(mins[k], r["frp"])
    total = Counter()
    hits = Counter()
    for r in feed_rows.withColumn("day", F.try_to_date("acq_date", "yyyy-MM-dd")).collect():
        k = tuple(_key(r[c]) for c in S.IDENTITY)
        day = r["day"] if r["acq_date"] and len(r["acq_date"]) == 10 else None
        total[day] += 1
        hits[day] += k in mins
    got = {r["acq_date"]: (r["feed_rows"], r["superseded_rows"]) for r in FD.superseded(feed_rows, archive).collect()}
    assert got == {d: (total[d], hits[d]) for d in total}


def _split_feed_into_files(spark, folder, tables_dir):
    """Lay the feed table out as one Parquet file per delivery batch, in arrival order."""
    feed = read_table(spark, tables_dir, "nrt_detections")
    batches = [r["batch_id"] for r in feed.select("batch_id", "received_at").distinct().orderBy("received_at", "batch_id").collect()]
    paths = []
    for i, b in enumerate(batches):
        path = f"{folder}/delivery_{i:05d}"
        feed.filter(F.col("batch_id") == b).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def delivered(spark, sf01, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    return folder, _split_feed_into_files(spark, folder, sf01)


def test_stream_ingest_stop_and_restart(spark, sf01, delivered, tmp_path):
    folder, paths = delivered
    staging = tmp_path / "incoming"
    staging.mkdir()
    table, checkpoint = str(tmp_path / "feed_table"), str(tmp_path / "ck")
    import shutil

    half = len(paths) // 2
    for p in paths[:half]:
        shutil.copytree(p, staging / p.rsplit("/", 1)[1])
    FI.run_feed_ingest(spark, FI.feed_stream(spark, f"{staging}/*", files_per_trigger=1), table, checkpoint)
    first = spark.read.parquet(table).count()
    for p in paths[half:]:
        shutil.copytree(p, staging / p.rsplit("/", 1)[1])
    got = FI.run_feed_ingest(spark, FI.feed_stream(spark, f"{staging}/*", files_per_trigger=2), table, checkpoint)
    expected = FD.clean_feed(FD.feed_table(read_table(spark, sf01, "nrt_detections")))
    assert 0 < first < got.count()
    cols = ["batch_id", "received_at", *S.IDENTITY]
    ok, why = same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in expected.select(*cols).collect()])
    assert ok, why

    # Daily counts and alerts over the ingested table, compared with plain aggregation.
    daily_out = str(tmp_path / "daily")
    MO.start_daily_counts(FI.table_stream(spark, table, files_per_trigger=3), table, daily_out, str(tmp_path / "ck_daily")).awaitTermination()
    streamed = MO.read_daily_counts(spark, daily_out)
    batch = MO.daily_counts(FD.clean_feed(FI.read_stored(spark, table)))
    ok, why = same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert ok, why

    alerts_out = str(tmp_path / "alerts")
    MO.start_alerts(FI.table_stream(spark, table, files_per_trigger=2), table, alerts_out, str(tmp_path / "ck_alerts"), threshold=3).awaitTermination()
    alerts = MO.read_alerts(spark, alerts_out, FI.read_stored(spark, table), threshold=3).collect()
    rows = FD.clean_feed(FI.read_stored(spark, table)).filter(F.col("acq_date").isNotNull())
    pairs = defaultdict(list)
    for r in rows.select("acq_date", F.round("latitude", 1).alias("a"), F.round("longitude", 1).alias("b"), "received_at", "batch_id").collect():
        pairs[(r["acq_date"], r["a"], r["b"])].append((r["received_at"], r["batch_id"]))
    expected_alerts = {k: (sorted(v)[2][0], len(v)) for k, v in pairs.items() if len(v) >= 3}
    got_alerts = {(r["acq_date"], r["cell_lat"], r["cell_lon"]): (r["alert_at"], r["detections"]) for r in alerts}
    assert got_alerts == expected_alerts


def test_streaming_clusters_label_every_complete_row_repeatably(spark, sf001, tmp_path):
    from firelens import jobs
    from firelens.plans.risk_model import fit_risk_model
    from firelens.streaming import kmeans as SK

    model = fit_risk_model(jobs.model_input(spark, sf001))
    table = str(tmp_path / "feed_table")
    FI.run_feed_ingest(spark, FI.feed_stream(spark, f"{sf001}/nrt_detections.parquet"), table, str(tmp_path / "ck"))
    complete = FI.read_feed_table(spark, table).dropna(how="any", subset=S.MODEL_INPUT_COLUMNS).count()
    runs = []
    for i in range(2):
        root = str(tmp_path / f"clusters{i}")
        SK.start_streaming_clusters(FI.table_stream(spark, table), model, root, str(tmp_path / f"ck{i}")).awaitTermination()
        runs.append(SK.read_labels(spark, root))
    labels = runs[0].collect()
    assert len(labels) == complete
    assert {r["risk"] for r in labels} <= {"High", "Medium", "Low"}
    assert {r["cluster"] for r in labels} <= set(range(len(model.centers)))
    ok, why = same_rows([tuple(r) for r in labels], [tuple(r) for r in runs[1].collect()])
    assert ok, why
