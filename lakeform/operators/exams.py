"""Exam candidate analytics over the conformed ``ENEM_MICRODADOS`` table.

The four exam areas (CN, CH, LC, MT) sit side by side in each candidate row;
per-area reports unpivot them with an inline ``stack`` that is pipelined into
partial aggregation, so nothing wider than one row is materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeform.functions.columns import lenient_double, lenient_integer, trimmed

# Conformed column of each area's presence, booklet, score, answers and answer key.
AREAS = {
    "CN": ("COD_PRESENCA_PROVA_CIENCIA_NATUREZA", "COD_TIPO_PROVA_CIENCIA_NATUREZA", "NOTA_PROVA_CIENCIA_NATUREZA",
           "RESPOSTAS_CIENCIA_NATUREZA", "GABARITO_CIENCIA_NATUREZA"),
    "CH": ("COD_PRESENCA_CIENCIAS_HUMANAS", "COD_TIPO_PROVA_CIENCIAS_HUMANAS", "NOTA_PROVA_CIENCIAS_HUMANAS",
           "RESPOSTAS_CIENCIAS_HUMANAS", "GABARITO_CIENCIAS_HUMANAS"),
    "LC": ("COD_PRESENCA_LINGUAGENS_CODIGOS", "COD_TIPO_PROVA_LINGUAGENS_CODIGO", "NOTA_PROVA_LINGUAGENS_CODIGO",
           "RESPOSTAS_LINGUAGENS_CODIGOS", "GABARITO_LINGUAGENS_CODIGOS"),
    "MT": ("COD_PRESENCA_MATEMATICA", "COD_TIPO_PROVA_MATEMATICA", "NOTA_PROVA_MATEMATICA",
           "RESPOSTAS_MATEMATICA", "GABARITO_MATEMATICA"),
}


def score(c: Column | str) -> Column:
    """A score text read as a double (decimal point); NULL if absent or unreadable."""
    return lenient_double(F.col(c) if isinstance(c, str) else c)


def by_area(exams: DataFrame, *keep: str) -> DataFrame:
    """One row per candidate and area: area, presence, booklet, score, answers, key."""
    entries = [
        F.struct(
            F.lit(a).alias("area"),
            F.col(p).alias("presence"),
            F.col(b).alias("booklet"),
            score(s).alias("score"),
            F.col(r).alias("answers"),
            F.col(k).alias("answer_key"),
        )
        for a, (p, b, s, r, k) in AREAS.items()
    ]
    return exams.select(*keep, F.inline(F.array(*entries)))


def matches(answers: Column, key: Column) -> Column:
    """Positions where both strings carry the same character, up to the shorter one."""
    n = F.least(F.length(answers), F.length(key))
    hits = F.aggregate(
        F.sequence(F.lit(1), n),
        F.lit(0),
        lambda acc, i: acc + F.when(F.substring(answers, i, 1) == F.substring(key, i, 1), 1).otherwise(0),
    )
    return F.when(answers.isNull() | key.isNull(), F.lit(None).cast("int")).when(n == 0, F.lit(0)).otherwise(hits)


def exam_grading(exams: DataFrame) -> DataFrame:
    """Correct answers per candidate and area (answer string against the booklet's key)."""
    return exams.select(
        "source_key",
        "line_no",
        F.col("NUMERO_INSCRICAO").alias("inscricao"),
        *[
            matches(F.col(r), F.col(k)).cast("int").alias(f"correct_{a.lower()}")
            for a, (_, _, _, r, k) in AREAS.items()
        ],
    )


def exam_attendance_by_state(exams: DataFrame) -> DataFrame:
    p = F.col("presence")
    return by_area(exams, "SIGLA_UF_PROVA").groupBy("SIGLA_UF_PROVA", "area").agg(
        F.count("*").alias("enrolled"),
        F.count(F.when(p == 1, 1)).alias("present"),
        F.count(F.when(p == 0, 1)).alias("absent"),
        F.count(F.when(p == 2, 1)).alias("eliminated"),
        F.count(F.when(p.isNull() | ~p.isin(0, 1, 2), 1)).alias("other"),
    )


def exam_scores_by_municipality(exams: DataFrame) -> DataFrame:
    return (
        by_area(exams, "COD_MUNICIPIO_PROVA")
        .where(F.col("score").isNotNull())
        .groupBy("COD_MUNICIPIO_PROVA", "area")
        .agg(
            F.count("*").alias("candidates"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )


def essay_total_check(exams: DataFrame) -> DataFrame:
    total = score("NOTA_REDACAO")
    comp = sum((F.col(f"NOTA_COMPETENCIA_{i}") for i in range(1, 6)), F.lit(0).cast("bigint"))
    checked = exams.where(F.col("COD_STATUS_REDACAO") == 1).select(
        "source_key", "line_no", F.col("NUMERO_INSCRICAO").alias("inscricao"),
        total.alias("total"), comp.alias("comp_sum"),
    )
    bad = F.col("total").isNull() | F.col("comp_sum").isNull() | (F.col("total") != F.col("comp_sum"))
    return checked.where(bad)


def score_by_income_bracket(exams: DataFrame) -> DataFrame:
    math_, essay = score("NOTA_PROVA_MATEMATICA"), score("NOTA_REDACAO")
    return exams.groupBy(F.col("Q006").alias("income_bracket")).agg(
        F.count("*").alias("candidates"),
        F.count(math_).alias("math_n"),
        F.avg(math_).alias("mean_math"),
        F.count(essay).alias("essay_n"),
        F.avg(essay).alias("mean_essay"),
    )


PUBLIC_SCHOOL = 2


def school_type_score_gap(exams: DataFrame) -> DataFrame:
    """Mean of the four area scores by test state and school type, with the gap to public schools."""
    scores = [score(s) for _, (_, _, s, _, _) in AREAS.items()]
    all_present = scores[0].isNotNull() & scores[1].isNotNull() & scores[2].isNotNull() & scores[3].isNotNull()
    mean4 = (scores[0] + scores[1] + scores[2] + scores[3]) / 4.0
    groups = (
        exams.where(all_present)
        .groupBy("SIGLA_UF_PROVA", "TIPO_ESCOLA")
        .agg(F.count("*").alias("candidates"), F.avg(mean4).alias("mean_score"))
    )
    public = groups.where(F.col("TIPO_ESCOLA") == PUBLIC_SCHOOL).select(
        F.col("SIGLA_UF_PROVA").alias("uf"), F.col("mean_score").alias("public_mean")
    )
    joined = groups.join(public, groups.SIGLA_UF_PROVA.eqNullSafe(public.uf), "left")
    return joined.select(
        "SIGLA_UF_PROVA", "TIPO_ESCOLA", "candidates", "mean_score",
        (F.col("mean_score") - F.col("public_mean")).alias("gap"),
    )


def exam_score_quantiles_approx(exams: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of each area's scores (rank error <= 1/accuracy of the count)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = (
        by_area(exams)
        .groupBy("area")
        .agg(F.count("score").alias("n"), F.percentile_approx("score", qs, accuracy).alias("v"))
    )
    return g.select(
        "area",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("score"))),
        "n",
    ).select("area", "q", "n", "score")


def candidate_duplicates(exams: DataFrame, columns: list[str]) -> DataFrame:
    """Registration numbers in two or more rows; identical when all conformed columns agree.

    Equality of all rows is tested as min(row) == max(row) over the group, a
    partial aggregate, instead of collecting the rows.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return (
        exams.where(F.col("NUMERO_INSCRICAO").isNotNull())
        .groupBy(F.col("NUMERO_INSCRICAO").alias("inscricao"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("source_key").alias("files"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
        )
        .where(F.col("rows") >= 2)
        .select("inscricao", "rows", "files", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


FOREIGN_LANGUAGE_POSITIONS = 5


def item_difficulty(exams: DataFrame, items: DataFrame) -> DataFrame:
    """Share of correct responses per area, booklet, position and language, with the bank's item.

    Responses are generated per position and aggregated map-side, so the
    shuffle carries one partial count per item and task.
    """
    resp = by_area(exams, F.col("COD_LINGUAGEM_PROVA").alias("lang")).where(
        F.col("answers").isNotNull() & F.col("answer_key").isNotNull() & F.col("booklet").isNotNull()
    )
    n = F.least(F.length("answers"), F.length("answer_key"))
    pos = resp.select(
        "area", F.col("booklet").cast("bigint").alias("booklet"), "lang", "answers", "answer_key",
        F.explode(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))).alias("position"),
    )
    language = F.when(
        (F.col("area") == "LC") & (F.col("position") <= FOREIGN_LANGUAGE_POSITIONS), F.col("lang")
    )
    hit = F.substring("answers", F.col("position"), 1) == F.substring("answer_key", F.col("position"), 1)
    stats = pos.groupBy("area", "booklet", "position", language.alias("language")).agg(
        F.count("*").alias("responses"), F.count(F.when(hit, 1)).alias("correct")
    )
    bank = items.select(
        trimmed(F.col("SG_AREA")).alias("i_area"),
        lenient_integer(F.col("COD_PROVA"), "bigint").alias("i_booklet"),
        lenient_integer(F.col("COD_POSICAO"), "int").alias("i_position"),
        trimmed(F.col("COD_TIPO_LINGUA")).alias("i_language"),
        lenient_integer(F.col("COD_ITEM"), "bigint").alias("item"),
        (trimmed(F.col("ITEN_ABANDONO")) == "1").alias("aban"),
    ).groupBy("i_area", "i_booklet", "i_position", "i_language").agg(
        F.min("item").alias("item"), F.max(F.coalesce("aban", F.lit(False))).alias("abandoned")
    )
    cond = (
        (stats.area == bank.i_area)
        & (stats.booklet == bank.i_booklet)
        & (stats.position == bank.i_position)
        & stats.language.eqNullSafe(bank.i_language)
    )
    return stats.join(bank, cond, "left").select(
        "area", "booklet", "position", "language", "responses", "correct",
        (F.col("correct") / F.col("responses")).alias("p_correct"),
        "item",
        F.coalesce("abandoned", F.lit(False)).alias("abandoned"),
    )


def irt_item_calibration(exams: DataFrame, items: DataFrame) -> DataFrame:
    """Item parameters estimated from every candidate's answers, next to the item bank's.

    Per item (area, booklet, position, language) the responses give the share
    correct p and the point-biserial correlation between answering it correctly
    and the candidate's number correct in that area's other items. With z the
    standard normal quantile of p (approximated as logit(p) / 1.702) and f(z)
    the normal density, the biserial correlation is
    r = point-biserial * sqrt(p (1 - p)) / f(z). It converts to two-parameter
    normal-ogive estimates by the classical relations a = r / sqrt(1 - r^2) and
    b = -z / r. As the number correct measures ability with some error, a comes
    out a little low and b a little far from 0. Everything is a sum over
    responses, so the per-item state is a handful of numbers aggregated
    map-side.
    """
    resp = by_area(exams, F.col("COD_LINGUAGEM_PROVA").alias("lang")).where(
        F.col("answers").isNotNull() & F.col("answer_key").isNotNull() & F.col("booklet").isNotNull()
    )
    resp = resp.withColumn("total", matches(F.col("answers"), F.col("answer_key")).cast("double"))
    n = F.least(F.length("answers"), F.length("answer_key"))
    pos = resp.select(
        "area", F.col("booklet").cast("bigint").alias("booklet"), "lang", "answers", "answer_key", "total",
        F.explode(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))).alias("position"),
    )
    language = F.when((F.col("area") == "LC") & (F.col("position") <= FOREIGN_LANGUAGE_POSITIONS), F.col("lang"))
    x = (F.substring("answers", F.col("position"), 1) == F.substring("answer_key", F.col("position"), 1)).cast("double")
    # The item itself does not count in the total that it is compared with.
    pos = pos.withColumn("x", x).withColumn("total", F.col("total") - F.col("x"))
    x = F.col("x")
    sums = pos.groupBy("area", "booklet", "position", language.alias("language")).agg(
        F.count("*").alias("responses"),
        F.sum(x).alias("sx"),
        F.sum("total").alias("st"),
        F.sum(F.col("total") * F.col("total")).alias("stt"),
        F.sum(x * F.col("total")).alias("sxt"),
    )
    cnt, sx, st, stt, sxt = (F.col(c) for c in ["responses", "sx", "st", "stt", "sxt"])
    p = sx / cnt
    var_t = stt / cnt - (st / cnt) * (st / cnt)
    cov = sxt / cnt - p * (st / cnt)
    point_biserial = F.when((var_t > 0) & (p > 0) & (p < 1), cov / F.sqrt(var_t * p * (1 - p)))
    z = F.log(F.try_divide(p, 1 - p)) / 1.702
    r = point_biserial * F.sqrt(p * (1 - p)) * math.sqrt(2 * math.pi) * F.exp(z * z / 2)
    est = sums.select(
        "area", "booklet", "position", "language", "responses", p.alias("p_correct"), point_biserial.alias("point_biserial"),
        F.when(F.abs(r) < 1, r / F.sqrt(1 - r * r)).alias("a_est"),
        F.when((r > 0) & (p > 0) & (p < 1), -z / r).alias("b_est"),
    )
    bank = items.select(
        trimmed(F.col("SG_AREA")).alias("i_area"),
        lenient_integer(F.col("COD_PROVA"), "bigint").alias("i_booklet"),
        lenient_integer(F.col("COD_POSICAO"), "int").alias("i_position"),
        trimmed(F.col("COD_TIPO_LINGUA")).alias("i_language"),
        F.struct(
            lenient_integer(F.col("COD_ITEM"), "bigint").alias("item"),
            lenient_double(F.col("NUM_PARAMETRO_A")).alias("bank_a"),
            lenient_double(F.col("NUM_PARAMETRO_B")).alias("bank_b"),
            lenient_double(F.col("NUM_PARAMETRO_C")).alias("bank_c"),
        ).alias("b"),
    ).groupBy("i_area", "i_booklet", "i_position", "i_language").agg(F.min("b").alias("b"))
    cond = (
        (est.area == bank.i_area)
        & (est.booklet == bank.i_booklet)
        & (est.position == bank.i_position)
        & est.language.eqNullSafe(bank.i_language)
    )
    return est.join(bank, cond, "left").select(
        "area", "booklet", "position", "language", "b.item", "responses", "p_correct", "point_biserial",
        "a_est", "b_est", "b.bank_a", "b.bank_b", "b.bank_c",
    )
