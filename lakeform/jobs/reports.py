"""Reports over the raw landing tables under ``root``: each reads, conforms and aggregates.

Every function takes ``(spark, root)`` where ``root`` holds the raw tables
(``<root>/<table>.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.functions.columns import lenient_integer
from lakeform.jobs.loan_fact import build_loan_fact, labels_without_id, write_fact_file
from lakeform.jobs.merge import merge_history_files, upsert_files
from lakeform.jobs.quarantine import load_with_quarantine
from lakeform.jobs.release import release_loans
from lakeform.operators import conformance, devices, exams, loans, models, quality, transit, warehouse, weather
from lakeform.operators import files as files_ops
from lakeform.operators.places import education_access
from lakeform.plans.catalog import contract_for
from lakeform.sinks.fs import work_folder
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import PathTarget
from lakeform.sources.raw import DEFAULT_RUN_DATE, KEY_COLUMNS, RAW_TABLE, conformed, read_raw


def _loans(spark, root):
    return conformed(spark, root, "FIES")


def _exams(spark, root):
    return conformed(spark, root, "ENEM_MICRODADOS")


def loans_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Applications, contracted ones and mean income per head, per residence state and year."""
    return loans.loans_by_state_year(_loans(spark, root))


def financing_share_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Applications by financed percentage, with their share of the year."""
    return loans.financing_share_histogram(_loans(spark, root))


def top_courses_by_applications(spark: SparkSession, root: str) -> DataFrame:
    """The ten courses with most applications in each selection year."""
    return loans.top_courses_by_applications(_loans(spark, root))


def institution_score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Institutions ranked each year by their applicants' mean exam score."""
    return loans.institution_score_rank(_loans(spark, root))


def loans_scholarships_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Loan applications next to scholarship grants per institution and year."""
    return loans.loans_scholarships_by_institution(_loans(spark, root), conformed(spark, root, "PROUNI"))


def scholarships_by_institution_year(spark: SparkSession, root: str) -> DataFrame:
    """Scholarship grants per institution, year and type, with distance-learning ones."""
    return loans.scholarships_by_institution_year(conformed(spark, root, "PROUNI"))


def loan_score_income_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per state, least-squares line of mean exam score on log income per head."""
    return loans.loan_score_income_regression(_loans(spark, root))


def loan_income_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of income per head, per state."""
    return loans.loan_income_quantiles_approx(_loans(spark, root))


def distinct_students_per_institution_approx(spark: SparkSession, root: str) -> DataFrame:
    """Applications and approximate distinct students per institution."""
    return loans.distinct_students_per_institution_approx(_loans(spark, root))


def exam_grading(spark: SparkSession, root: str) -> DataFrame:
    """Correct answers per candidate and area."""
    return exams.exam_grading(_exams(spark, root))


def exam_attendance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Present, absent and eliminated candidates per test state and area."""
    return exams.exam_attendance_by_state(_exams(spark, root))


def exam_scores_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Mean and best score per test municipality and area."""
    return exams.exam_scores_by_municipality(_exams(spark, root))


def essay_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Essays whose total differs from the sum of the five competence scores."""
    return exams.essay_total_check(_exams(spark, root))


def score_by_income_bracket(spark: SparkSession, root: str) -> DataFrame:
    """Mean mathematics and essay scores by family-income answer."""
    return exams.score_by_income_bracket(_exams(spark, root))


def school_type_score_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean score by test state and school type, and the gap to public schools."""
    return exams.school_type_score_gap(_exams(spark, root))


def exam_score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of each area's scores."""
    return exams.exam_score_quantiles_approx(_exams(spark, root))


def candidate_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Registration numbers occurring in more than one raw row."""
    columns = [f.name for f in contract_for("ENEM_MICRODADOS").fields]
    return exams.candidate_duplicates(_exams(spark, root), columns)


def item_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct responses per item, joined to the item bank."""
    return exams.item_difficulty(_exams(spark, root), conformed(spark, root, "ENEM_ITENS_PROVA"))


def course_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each course's continuous quality score."""
    return quality.course_quality_trend(conformed(spark, root, "IDD"))


def idd_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quality bands per year and evaluation area, with their share."""
    return quality.idd_band_distribution(conformed(spark, root, "IDD"))


def quality_vs_loans_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Yearly course-quality results per institution next to its loan applications."""
    return quality.quality_vs_loans_by_institution(conformed(spark, root, "IDD"), _loans(spark, root))


def _weather(spark, root):
    return conformed(spark, root, "INMET_SP")


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain, temperature extremes, humidity and hours reported per station."""
    return weather.weather_daily_summary(_weather(spark, root))


def weather_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Absent, empty and repeated hourly readings per station and day."""
    return weather.weather_missing_hours(_weather(spark, root))


def weather_rolling_precip_24h(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 24-hour precipitation per station at every reported hour."""
    return weather.weather_rolling_precip_24h(_weather(spark, root))


def weather_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hourly maximum temperatures more than three deviations from their station-month mean."""
    return weather.weather_temperature_anomalies(_weather(spark, root))


def weather_hourly_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every station, with missing temperature, humidity and pressure interpolated."""
    return weather.weather_hourly_filled(_weather(spark, root))


def education_access_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Exam candidates, loans, grants and course quality of every municipality, however its name is written."""

    def places(table: DataFrame, state: str, municipality: str, *more: Column) -> DataFrame:
        return table.select(F.col(state).alias("state"), F.col(municipality).alias("municipality"), *more)

    return education_access(
        places(read_raw(spark, root, "exam_candidates"), "SG_UF_PROVA", "NO_MUNICIPIO_PROVA"),
        places(_loans(spark, root), "UF_RESIDENCIA", "MUNICIPIO_RESIDENCIA"),
        places(conformed(spark, root, "PROUNI"), "UF_BENEFICIARIO", "MUNICIPIO_BENEFICIARIO"),
        places(conformed(spark, root, "IDD"), "SIGLA_UF", "MUNICIPIO_CURSO", F.col("IDD_CONTINUO").alias("score")),
    )


def loan_microdata_release(spark: SparkSession, root: str) -> DataFrame:
    """Loan applications without identities, as released: rare combinations of personal traits are withheld."""
    tables = PathTarget(work_folder(spark, "loan-release"))
    release_loans(_loans(spark, root), tables, "FIES_RELEASE")
    return tables.read(spark, "FIES_RELEASE")


def build_fact_student_loans(spark: SparkSession, root: str) -> DataFrame:
    """The student-loan fact built from the applications; it is also written as a file for the warehouse load."""
    folder = work_folder(spark, "loan-fact")
    tables = PathTarget(f"{folder}/tables")
    tables.replace(build_loan_fact(_loans(spark, root), loaded_dimensions(spark, root)), "FACT")
    fact = tables.read(spark, "FACT")
    write_fact_file(fact, f"{folder}/landing/fatos/fat_fies.csv")
    tables.replace(labels_without_id(fact, _loans(spark, root)), "LABELS_WITHOUT_ID")
    return fact.select("source_key", "line_no", *[c for c in fact.columns if c.startswith("id_")])


def routes_latest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every route with its attributes in the latest snapshot holding it.

    Snapshot files are upserted into a persistent route table keyed by
    ID_ROTA (the latest snapshot wins); a file already merged is skipped.
    """
    rows = transit.snapshot_rows(conformed(spark, root, "ROUTES_SPTRANS"), read_raw(spark, root, "landing_listing"))
    folder = work_folder(spark, "route-catalog")
    tables, ledger = PathTarget(f"{folder}/tables"), Ledger(f"{folder}/ledger")
    table = upsert_files(spark, rows, tables, "ROUTES_CURRENT", ledger, ["ID_ROTA"],
                         ["snapshot_time", "source_key"], DEFAULT_RUN_DATE)
    newest = table.agg(F.max("snapshot_time")).first()[0]
    return table.select(
        "ID_ROTA", *transit.ATTRIBUTES, F.col("source_key").alias("snapshot_key"),
        (F.col("snapshot_time") == F.lit(newest)).alias("active"),
    )


def routes_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 validity intervals of route attributes, merged snapshot by snapshot.

    Each snapshot file, in time order, is merged into a persistent history
    table: unchanged routes stay open, changed or vanished ones close at the
    snapshot's time, new versions open there.
    """
    rows = transit.snapshot_rows(conformed(spark, root, "ROUTES_SPTRANS"), read_raw(spark, root, "landing_listing"))
    # One row per snapshot file: a few per year, collected to drive the merge order.
    times = [(r.source_key, r.snapshot_time) for r in rows.select("source_key", "snapshot_time").distinct().collect()]
    folder = work_folder(spark, "route-history")
    tables, ledger = PathTarget(f"{folder}/tables"), Ledger(f"{folder}/ledger")
    history = merge_history_files(spark, rows, times, tables, "ROUTES_HISTORY", ledger, "ID_ROTA",
                                  transit.ATTRIBUTES, DEFAULT_RUN_DATE)
    return history.select("ID_ROTA", *transit.ATTRIBUTES, "valid_from", "valid_to")


def _pings(spark, root):
    return devices.parsed(read_raw(spark, root, "device_pings"))


def device_latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Last known ping of every device."""
    return devices.device_latest_position(_pings(spark, root))


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per device, split at gaps over 30 minutes."""
    return devices.device_sessions(_pings(spark, root))


def station_ping_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pings and distinct devices per station in five-minute windows."""
    return devices.station_ping_windows(_pings(spark, root))


def low_battery_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert each time a device's battery drops below 15 percent."""
    return devices.low_battery_alerts(_pings(spark, root))


def device_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance per device and UTC day."""
    return devices.device_daily_distance(_pings(spark, root))


def station_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Uninterrupted stays of each device at each station."""
    return devices.station_dwell_time(_pings(spark, root))


def device_pings_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Pings without retransmissions: one row per device and time."""
    return devices.device_pings_dedup(_pings(spark, root))


def distinct_devices_per_station_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pings and approximate distinct devices per station and hour."""
    return devices.distinct_devices_per_station_hour_approx(_pings(spark, root))


def station_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Moves of devices between stations as a weighted directed graph."""
    return devices.station_transition_counts(_pings(spark, root))


def _winners(spark: SparkSession, root: str) -> dict[str, str]:
    """Winning key of every replaced table: at most one row per replace target, so collected."""
    lst = read_raw(spark, root, "landing_listing")
    return {r.target: r.object_key for r in files_ops.files_snapshot_winner(lst).collect()}


def loaded_fact(spark: SparkSession, root: str, target: str = "FAT_FIES") -> DataFrame:
    """The fact table as the warehouse holds it: the winning file, conformed.

    The winning key is a literal filter, pushed down to the Parquet scan.
    """
    key = _winners(spark, root).get(target)
    rows = conformed(spark, root, target).where(F.col("source_key") == F.lit(key))
    return rows.drop("source_key", "line_no")


def loaded_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """All loaded dimensions in one scan, as (table_name, id, label).

    Every dimension has the same shape (id to bigint, label untouched), so the
    winning files are read together, selected by a pushed-down key filter.
    """
    win = {t: k for t, k in _winners(spark, root).items() if t.startswith("DM_")}
    raw = read_raw(spark, root, "dimension_files").where(F.col("source_key").isin(list(win.values())))
    table = None
    for t, k in sorted(win.items()):
        cond = F.col("source_key") == F.lit(k)
        table = F.when(cond, F.lit(t)) if table is None else table.when(cond, F.lit(t))
    return raw.select(
        table.alias("table_name"),
        lenient_integer(F.col("id_text"), "bigint").alias("id"),
        F.col("label_text").alias("label"),
    )


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loaded loan-fact key values missing from their loaded dimension."""
    return warehouse.fact_orphan_keys(loaded_fact(spark, root), loaded_dimensions(spark, root))


def dimension_key_issues(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated ids in each loaded dimension."""
    return warehouse.dimension_key_issues(loaded_dimensions(spark, root))


def fact_loans_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The loaded loan fact with readable dimension labels."""
    return warehouse.fact_loans_enriched(loaded_fact(spark, root), loaded_dimensions(spark, root))


# Targets whose numeric casts are audited.
AUDITED = ["FIES", "PROUNI", "IDD", "ENEM_MICRODADOS", "ROUTES_SPTRANS", "FAT_FIES", "FAT_IDD"]


def conform_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per target and numeric column: rows, raw NULLs, raw blanks and values the casts rejected."""
    parts = [
        conformance.reject_counts(read_raw(spark, root, RAW_TABLE[t]), contract_for(t), DEFAULT_RUN_DATE,
                                  keep=KEY_COLUMNS)
        for t in AUDITED
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_bad_loans(spark: SparkSession, root: str) -> DataFrame:
    """Student-loan rows with numeric fields that did not parse, and which fields failed.

    Clean rows are appended to the lake and the loan table; quarantined rows,
    with their raw values, go to a quarantine table, which is returned.
    """
    folder = work_folder(spark, "loan-quarantine")
    tables = PathTarget(f"{folder}/tables")
    load_with_quarantine(read_raw(spark, root, "loan_applications"), contract_for("FIES"), DEFAULT_RUN_DATE,
                         f"{folder}/lake", tables, "FIES_QUARANTINE")
    return tables.read(spark, "FIES_QUARANTINE").select("source_key", "line_no", "failed")


LOAN_KEY = ["ANO_PROCESSO_SELETIVO", "SEMESTRE_PROCESSO_SELETIVO", "ID_DO_ESTUDANTE"]


def upsert_student_loans(spark: SparkSession, root: str) -> DataFrame:
    """Current state per selection year, semester and student: the latest arrival wins.

    Rows are merged file by file into a persistent table under the session's
    checkpoint folder; a file already merged is never merged again.
    """
    lst = read_raw(spark, root, "landing_listing")
    arrivals = files_ops.first_listings(lst).select(
        F.col("object_key").alias("source_key"), F.col("first_listed_at").alias("arrival")
    )
    rows = conformed(spark, root, "FIES").join(arrivals, "source_key", "left")
    folder = work_folder(spark, "loan-state")
    tables, ledger = PathTarget(f"{folder}/tables"), Ledger(f"{folder}/ledger")
    state = upsert_files(spark, rows, tables, "FIES_CURRENT", ledger, LOAN_KEY,
                         ["arrival", "source_key", "line_no"], DEFAULT_RUN_DATE)
    return state.select(*LOAN_KEY, "source_key", "line_no", "versions")


def station_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by PageRank over device transitions."""
    return devices.station_pagerank(_pings(spark, root))


def loan_contract_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic-regression scores of a contracted loan for every application, with its split."""
    return models.loan_contract_model(_loans(spark, root))


def ping_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of valid ping positions: centre, pings and devices."""
    return models.ping_location_clusters(_pings(spark, root))


def irt_item_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Estimated discrimination and difficulty of every exam item, next to the bank's parameters."""
    return exams.irt_item_calibration(_exams(spark, root), conformed(spark, root, "ENEM_ITENS_PROVA"))
