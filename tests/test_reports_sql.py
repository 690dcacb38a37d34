"""Reports on the smallest raw tables compared with their reference SQL (DuckDB)."""

import math
import os

import duckdb
import pytest

from lakeform.jobs import files, reports

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "lakeform", "jobs", "sql")
TABLES = ["landing_listing", "loan_applications", "scholarships", "weather_readings", "exam_items", "exam_candidates",
          "course_quality", "transit_routes", "device_pings", "loan_fact_rows", "quality_fact_rows", "dimension_files"]

CASES = {
    "files_route": files.files_route,
    "files_snapshot_winner": files.files_snapshot_winner,
    "duplicate_content_files": files.duplicate_content_files,
    "loans_by_state_year": reports.loans_by_state_year,
    "top_courses_by_applications": reports.top_courses_by_applications,
    "exam_grading": reports.exam_grading,
    "item_difficulty": reports.item_difficulty,
    "weather_missing_hours": reports.weather_missing_hours,
    "routes_change_history": reports.routes_change_history,
    "fact_orphan_keys": reports.fact_orphan_keys,
    "conform_reject_report": reports.conform_reject_report,
    "upsert_student_loans": reports.upsert_student_loans,
    "financing_share_histogram": reports.financing_share_histogram,
    "institution_score_rank": reports.institution_score_rank,
    "loans_scholarships_by_institution": reports.loans_scholarships_by_institution,
    "scholarships_by_institution_year": reports.scholarships_by_institution_year,
    "loan_score_income_regression": reports.loan_score_income_regression,
    "exam_attendance_by_state": reports.exam_attendance_by_state,
    "exam_scores_by_municipality": reports.exam_scores_by_municipality,
    "essay_total_check": reports.essay_total_check,
    "score_by_income_bracket": reports.score_by_income_bracket,
    "school_type_score_gap": reports.school_type_score_gap,
    "candidate_duplicates": reports.candidate_duplicates,
    "course_quality_trend": reports.course_quality_trend,
    "idd_band_distribution": reports.idd_band_distribution,
    "quality_vs_loans_by_institution": reports.quality_vs_loans_by_institution,
    "weather_rolling_precip_24h": reports.weather_rolling_precip_24h,
    "weather_temperature_anomalies": reports.weather_temperature_anomalies,
    "routes_latest_catalog": reports.routes_latest_catalog,
    "dimension_key_issues": reports.dimension_key_issues,
    "fact_loans_enriched": reports.fact_loans_enriched,
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def test_quantiles_within_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = reports.loan_income_quantiles_approx(spark, root).collect()
    loans = reports._loans(spark, root).select("UF_RESIDENCIA", "RENDA_MENSAL_BRUTA_PER_CAPITA").collect()
    by_uf = {}
    for r in loans:
        if r[1] is not None:
            by_uf.setdefault(r[0], []).append(r[1])
    for r in rows:
        vals = sorted(by_uf.get(r.UF_RESIDENCIA, []))
        assert r.n == len(vals)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            if not vals:
                assert v is None
                continue
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v)
            assert math.floor((q - 0.01) * len(vals)) <= at_or_below
            assert at_or_below >= 1


def test_distinct_estimate_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r.COD_EMEC_DA_IES: r.students for r in reports.distinct_students_per_institution_approx(spark, root).collect()}
    exact = {}
    for r in reports._loans(spark, root).select("COD_EMEC_DA_IES", "ID_DO_ESTUDANTE").collect():
        if r[0] is not None:
            exact.setdefault(r[0], set())
            if r[1] is not None:
                exact[r[0]].add(r[1])
    for k, s in exact.items():
        assert abs(est[k] - len(s)) <= 0.1 * len(s)


def test_contract_model_scores_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = reports.loan_contract_model(spark, root).collect()
    n = reports._loans(spark, root).count()
    assert len(out) == n
    assert len({(r.source_key, r.line_no) for r in out}) == n
    assert all(0.0 <= r.p_contracted <= 1.0 for r in out)
    test = [r for r in out if r.split == "test"]
    assert test
    base = max(sum(r.label for r in test), len(test) - sum(r.label for r in test)) / len(test)
    accuracy = sum(r.label == r.prediction for r in test) / len(test)
    assert accuracy >= base - 0.1


def test_location_clusters_cover_valid_pings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = reports.ping_location_clusters(spark, root).collect()
    valid = reports._pings(spark, root).where("lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0").count()
    assert sum(r.pings for r in out) == valid


def test_irt_estimates_match_direct_computation(spark, data_dir):
    import numpy as np

    root = os.path.join(data_dir, "sf0.001")
    out = {(r.area, r.booklet, r.position, r.language): r for r in reports.irt_item_calibration(spark, root).collect()}
    from lakeform.operators.exams import AREAS

    rows = reports._exams(spark, root).collect()
    per_item = {}
    for row in rows:
        for area, (_, b, _, a, k) in AREAS.items():
            ans, key, booklet = row[a], row[k], row[b]
            if ans is None or key is None or booklet is None:
                continue
            n = min(len(ans), len(key))
            total = sum(ans[i] == key[i] for i in range(n))
            for i in range(n):
                lang = row["COD_LINGUAGEM_PROVA"] if area == "LC" and i < 5 else None
                per_item.setdefault((area, booklet, i + 1, lang), []).append((float(ans[i] == key[i]), float(total - (ans[i] == key[i]))))
    assert set(per_item) == set(out)
    for item, pairs in per_item.items():
        x, t = np.array(pairs).T
        r = out[item]
        assert math.isclose(r.p_correct, x.mean(), rel_tol=1e-9)
        if 0 < x.mean() < 1 and t.var() > 0:
            assert math.isclose(r.point_biserial, np.corrcoef(x, t)[0, 1], rel_tol=1e-6, abs_tol=1e-9)


def test_exam_deciles_within_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from lakeform.operators.exams import AREAS, score

    got = reports.exam_score_quantiles_approx(spark, root).collect()
    exams = reports._exams(spark, root)
    values = {}
    for area, (_, _, s, _, _) in AREAS.items():
        values[area] = sorted(r[0] for r in exams.select(score(s)).collect() if r[0] is not None)
    assert len(got) == 4 * 9
    for area in AREAS:
        rows = sorted((r for r in got if r.area == area), key=lambda r: r.q)
        vals = values[area]
        assert all(r.n == len(vals) for r in rows)
        assert [r.score for r in rows] == sorted(r.score for r in rows)
        for r in rows:
            assert r.score in vals
            at_or_below = sum(1 for x in vals if x <= r.score)
            assert math.floor((r.q - 0.01) * len(vals)) <= at_or_below <= math.ceil((r.q + 0.01) * len(vals)) + vals.count(r.score)


def test_station_hour_devices_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from pyspark.sql import functions as F

    est = {(r.station, r.hour_start): (r.pings, r.devices) for r in reports.distinct_devices_per_station_hour_approx(spark, root).collect()}
    p = reports._pings(spark, root).where(F.col("station").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("time")) / 3600) * 3600)
    exact = {(r.station, r.h): (r.pings, r.devices) for r in p.groupBy("station", hour.alias("h")).agg(
        F.count("*").alias("pings"), F.count_distinct("person_id").alias("devices")).collect()}
    assert set(est) == set(exact)
    for k, (pings, devices) in exact.items():
        assert est[k][0] == pings
        assert est[k][1] >= 1 and abs(est[k][1] - devices) <= 0.15 * devices
