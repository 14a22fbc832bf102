"""Single-pass triage of raw tables on odd made-up rows: reasons, counted copies of
bad rows, collapsed repeats of good ones, and the count law."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from rillet.sources import ingest

T = dt.datetime(2026, 2, 1, 8, 30)


def _outcomes(df):
    return {r.outcome: r.n for r in df.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_ratings_triage_keeps_every_bad_row_and_collapses_good_repeats(spark):
    # Made-up rating events with every kind of defect.
    rows = [(1, 10, 4, T), (1, 10, 4, T), (1, 10, 5, T + dt.timedelta(days=1)),  # repeat, re-rating
            (2, 11, None, T), (2, 11, None, T),                                    # null rating twice
            (3, 12, 6, T), (None, 12, 3, T), (4, None, 3, None), (5, 13, 3, None), (6, 14, 0, None)]
    raw = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at timestamp")
    out = ingest.triage(raw, ingest.rating_rules()).cache()
    assert _outcomes(out) == {"clean": 2, "quarantine": 7}
    bad = out.where("outcome = 'quarantine'").collect()
    reasons = sorted(r.reason for r in bad)
    assert reasons == sorted(["rating not in 1..5"] * 4 + ["user_id missing", "movie_id missing", "rated_at missing"])
    assert {r.copies for r in bad} == {1}
    bad_zero = out.where("raw.rating = 0").first()
    assert bad_zero.reason == "rating not in 1..5" and bad_zero.user_id is None
    clean = sorted(tuple(r) for r in out.where("outcome = 'clean'").select("user_id", "movie_id", "rating", "copies").collect())
    assert clean == [(1, 10, 4, 2), (1, 10, 5, 1)]
    assert sum(r.copies for r in out.collect()) == len(rows)


def test_purchases_keep_repeats_and_round_to_cents(spark):
    # Made-up order lines: a repeated line, a refund and a missing amount.
    rows = [(1, 100, 2.675), (1, 100, 2.675), (2, 101, -3.5), (3, 102, None)]
    raw = spark.createDataFrame(rows, "customer_id bigint, order_id bigint, amount float")
    out = ingest.triage(raw, ingest.purchase_rules())
    clean = sorted((r.customer_id, r.amount) for r in out.where("outcome = 'clean'").collect())
    assert clean == [(1, decimal.Decimal("2.67")), (1, decimal.Decimal("2.67")), (2, decimal.Decimal("-3.50"))]
    bad = out.where("outcome = 'quarantine'").collect()
    assert [(r.reason, r.raw.customer_id) for r in bad] == [("amount missing", 3)]


def test_readings_reject_case_and_space_variants_and_false_dates(spark):
    # Made-up observations: valid ones, a repeat, and each kind of defect.
    rows = [("S1", 20260105, "TMIN", -12.0), ("S1", 20260105, "TMIN", -12.0), ("S1", 20260105, "tmin", -3.0),
            ("S1", 20260105, "TMAX ", 40.0), ("S2", 20230229, "PRCP", 1.0), ("S2", 20260101, "SNOW", None)]
    raw = spark.createDataFrame([(*r, None, None, "X", None) for r in rows],
                                "station_id string, obs_date int, kind string, value float, m_flag string, "
                                "q_flag string, s_flag string, obs_time string")
    out = ingest.triage(raw, ingest.reading_rules())
    clean = out.where("outcome = 'clean'").collect()
    assert [(r.station_id, r.obs_date, r.kind) for r in clean] == [("S1", dt.date(2026, 1, 5), "TMIN")]
    reasons = sorted(r.reason for r in out.where("outcome = 'quarantine'").collect())
    assert reasons == ["kind not an element code", "kind not an element code",
                       "obs_date not a calendar date", "value missing"]


def test_adjacency_triage_gives_edges_and_one_row_per_bad_line(spark):
    # Made-up adjacency lines.
    lines = spark.createDataFrame([(1, "1 2 2 3"), (2, "4"), (3, "5 x"), (4, ""), (5, " 6\t7 ")],
                                  "line_id bigint, line string")
    out = ingest.triage_adjacency(lines)
    edges = sorted((r.src, r.dst, r.line_id) for r in out.where("outcome = 'clean'").collect())
    assert edges == sorted([(1, 2, 1), (1, 2, 1), (1, 3, 1), (4, None, 2), (6, 7, 5)],
                           key=lambda t: (t[0], t[1] or 0))
    bad = sorted((r.raw.line_id, r.raw.line) for r in out.where("outcome = 'quarantine'").collect())
    assert bad == [(3, "5 x"), (4, "")]
    parsed, quarantine = ingest.parse_adjacency(lines)
    assert sorted(map(tuple, parsed.collect()), key=repr) == \
        sorted(map(tuple, out.where("outcome = 'clean'").select("src", "dst", "line_id").collect()), key=repr)
    assert quarantine.count() == 2


def test_jobs_write_to_a_named_output_and_never_replace_it(spark, data_root):
    import os
    import tempfile

    import pytest
    from pyspark.errors import AnalysisException

    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-out-"), "people")
    clean = ingest.run_ingest_people(spark, root, out=out)
    assert clean.count() > 0
    assert os.path.isdir(os.path.join(out, "outcome=clean"))
    with pytest.raises(AnalysisException):
        ingest.run_ingest_people(spark, root, out=out)
