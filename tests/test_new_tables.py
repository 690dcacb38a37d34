"""Filled weather hours, places, the loan release and the loan fact, on small rows made up for the tests."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from lakeform.functions.parsing import place_name
from lakeform.jobs.load import load_replace
from lakeform.jobs.loan_fact import BY_LABEL, build_loan_fact, labels_without_id, write_fact_file
from lakeform.jobs.release import release_loans
from lakeform.operators.places import education_access
from lakeform.operators.weather import weather_hourly_filled
from lakeform.plans.catalog import contract_for
from lakeform.plans.contract import contract_schema
from lakeform.sinks.tables import PathTarget


def test_gaps_longer_than_a_stretch_are_filled(spark):
    start = datetime(2020, 1, 1)

    def row(key, line, station, hour, temp, humidity="50", pressure=None):
        at = start + timedelta(hours=hour)
        return (f"inmet/INMET_SE_SP_{station}_x.csv", line, at.strftime("%Y/%m/%d"), at.strftime("%H00 UTC"), temp, humidity, pressure)

    rows = [
        row("a", 2, "S1", 0, " 10,0 "), row("a", 3, "S1", 1, "-9999"), row("a", 4, "S1", 4000, "4010"), row("a", 5, "S1", 4000, "8010,0", "junk"),
        row("a", 6, "S1", 4001, None, None), row("b", 2, "S2", 5, "7", "1", "900"), row("b", 3, "S2", 7, None, "3", "902,0"),
        ("short.csv", 2, "2020/01/01", "0000 UTC", "1", "1", "1"), ("inmet/INMET_SE_SP_S3_x.csv", 2, "no day", "0000 UTC", "1", "1", "1"),
    ]
    weather = spark.createDataFrame(rows, "source_key string, line_no long, DATA string, HORA_UTC string, TEMPERATURA_MAX string, UMIDADE_RELATIVA_AR string, PRESSAO_ATMOSFERICA_NIVEL_ESTACAO string")
    seconds = F.unix_seconds("hour_ts").alias("at")
    got = {(r.station, (r["at"] - 1577836800) // 3600): tuple(r)[2:] for r in weather_hourly_filled(weather).select("station", seconds, "temp_max", "humidity", "pressure", "filled").collect()}
    assert len(got) == 4002 + 3
    assert got["S1", 0] == (10.0, 50.0, None, 0)
    assert got["S1", 1] == (12.0, 50.0, None, 1) and got["S1", 2000] == (4010.0, None, None, 1)
    assert got["S1", 4000] == (8010.0, None, None, 0) and got["S1", 4001] == (None, None, None, 0)
    assert got["S2", 6] == (None, 2.0, 901.0, 2) and got["S2", 7] == (None, 3.0, 902.0, 0)


def test_places_match_whatever_their_accents(spark):
    spellings = ["São  João", " SÃO JOÃO ", "sa\u0303o joa\u0303o", "Sao Joao"]
    names = spark.createDataFrame([(x,) for x in [*spellings, " ", None, "Ångström\u0301"]], "x string").select(place_name(F.col("x")).alias("x"))
    assert [r.x for r in names.collect()] == ["SAO JOAO"] * 4 + [None, None, "ANGSTROM"]
    at = lambda *names: spark.createDataFrame([("sp", n) for n in names], "state string, municipality string")
    quality = spark.createDataFrame([("SP", "São João", 2.0), ("SP", "sao joao", 4.0), ("SP", "SAO JOAO", None), ("SP", "Itu", None), (None, "Itu", 9.0)], "state string, municipality string, score double")
    got = {r.municipality: tuple(r)[2:] for r in education_access(at(spellings[0], spellings[2]), at(*spellings[1:]), at("itu", None, ""), quality).collect()}
    assert got == {"SAO JOAO": (2, 3, 0, 3.0, 1.5), "ITU": (0, 0, 1, None, None)}


def loans(spark, rows):
    """Conformed loan applications from (source_key, line_no, values); all other columns are NULL."""
    schema = contract_schema(contract_for("FIES"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    full = [(k, n, *(values.get(f.name) for f in schema)) for k, n, values in rows]
    return spark.createDataFrame(full, f"source_key string, line_no long, {kinds}")


def test_rare_traits_are_withheld_and_nothing_names_a_student(spark, scratch):
    person = lambda k, state, born: {"UF_RESIDENCIA": state, "SEXO_DO_ESTUDANTE": "F", "DATA_NASCIMENTO": born, "ID_DO_ESTUDANTE": k, "MEDIA_NOTA_ENEM": 649.9, "MUNICIPIO_RESIDENCIA": "Itu"}
    rows = [("f", k, person(k, None, "31/12/1999")) for k in range(5)] + [("f", 9, person(None, None, "1990-01-01")), ("f", 10, person(1, None, "01/02/1995"))]
    rows += [("f", 20 + k, person(k % 4, "SP", "01/01/2001")) for k in range(8)] + [("f", 40, person(77, None, "31/02/1999"))]
    tables = PathTarget(scratch)
    report = release_loans(loans(spark, rows), tables, "RELEASE")
    assert (report.released, report.withheld) == (7, 9)
    released = tables.read(spark, "RELEASE")
    assert released.columns == ["UF_RESIDENCIA", "SEXO_DO_ESTUDANTE", "ETNIA_COR", "birth_decade", "ANO_PROCESSO_SELETIVO", "AREA_CONHECIMENTO", "SITUACAO_INSCRICAO_FIES", "score_band"]
    assert {tuple(r) for r in released.collect()} == {(None, "F", None, 1990, None, None, None, 600)}


def test_the_fact_finds_its_ids_and_loads(spark, scratch):
    dims = spark.createDataFrame(
        [("DM_ESTADO", 1, "SP"), ("DM_ESTADO", 1, " sp "), ("DM_ESTADO", 2, "RJ"), ("DM_ESTADO", 3, "rj"), ("DM_ESTADO", None, "SP"), ("DM_TIPO_ESCOLA", 7, "Pública"), ("DM_TURNO", 5, "Noturno")],
        "table_name string, id long, label string",
    )
    applications = loans(spark, [
        ("a", 2, {"UF_RESIDENCIA": "Sp", "UF_DA_IES": "RJ", "TIPO_ESCOLA_ENSINO_MEDIO": "Escola pública", "TURNO_CURSO": "Noturno ", "COD_CURSO": 11, "COD_EMEC_DA_IES": 12, "RENDA_FAMILIAR_MENSAL_BRUTA": 1.5}),
        ("a", 3, {"UF_RESIDENCIA": "", "TURNO_CURSO": "Manhã", "DATA_NASCIMENTO": " 01/01/2000"}), ("b", 2, {"TURNO_CURSO": "Manhã"}), ("b", 2, {}),
    ])
    fact = build_loan_fact(applications, dims)
    got = sorted(fact.select("source_key", "line_no", "id_uf_residencia", "id_uf_intituicao", "id_tipo_escola", "id_turno", "id_curso", "id_intituicao").collect(), key=str)
    assert tuple(got[0]) == ("a", 2, 1, None, 7, 5, 11, 12) and tuple(got[1])[2:] == (None,) * 6 and len(got) == 4
    ids = [r.id_fies for r in fact.where("source_key = 'a'").collect()]
    assert len(set(ids)) == 2 and min(ids) > 0
    missing = {(r.fact_column, r.label, r.rows) for r in labels_without_id(fact.where("source_key = 'a'"), applications).collect()}
    assert missing == {("id_uf_intituicao", "RJ", 1), ("id_turno", "Manhã", 1)}

    write_fact_file(fact, f"{scratch}/landing/fatos/fat_fies.csv")
    tables = PathTarget(f"{scratch}/tables")
    load_replace(spark, f"{scratch}/landing", "fatos/fat_fies.csv", contract_for("FAT_FIES"), date(2024, 3, 15), tables)
    names = [f.name for f in contract_for("FAT_FIES").fields]
    assert sorted(map(str, tables.read(spark, "FAT_FIES").select(*names).collect())) == sorted(map(str, fact.select(*names).collect()))
    assert {name for name, _, _ in BY_LABEL} <= set(names)
