"""Publishing loan applications without identities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.functions.columns import trimmed
from lakeform.sinks.tables import TableTarget

#: Personal traits by which somebody could be recognised.
TRAITS = ["UF_RESIDENCIA", "SEXO_DO_ESTUDANTE", "ETNIA_COR", "birth_decade"]
#: What is released besides the traits.
RELEASED = ["ANO_PROCESSO_SELETIVO", "AREA_CONHECIMENTO", "SITUACAO_INSCRICAO_FIES", "score_band"]
#: Students who have to share their traits, at least.
LEAST_STUDENTS = 5


@dataclass
class ReleaseReport:
    released: int
    withheld: int


def releasable(loans: DataFrame, least: int = LEAST_STUDENTS) -> DataFrame:
    """The rows whose traits at least ``least`` different students share, with coarse values only.

    A NULL trait counts as a value of its own. Rows without a student id may be
    released but don't help a group to its number.
    """
    born = trimmed("DATA_NASCIMENTO")
    year = F.year(F.coalesce(F.try_to_date(born, "dd/MM/yyyy"), F.try_to_date(born, "yyyy-MM-dd")))
    rows = loans.withColumn("birth_decade", (F.floor(year / 10) * 10).cast("int"))
    rows = rows.withColumn("score_band", (F.floor(F.col("MEDIA_NOTA_ENEM") / 50) * 50).cast("int"))
    shared = rows.groupBy(*TRAITS).agg(F.count_distinct("ID_DO_ESTUDANTE").alias("_students")).where(F.col("_students") >= least)
    of_group = shared.select(*[F.col(t).alias(f"_{t}") for t in TRAITS])
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    return rows.select(*TRAITS, *RELEASED).join(of_group, same, "left_semi")


def release_loans(loans: DataFrame, tables: TableTarget, table: str, least: int = LEAST_STUDENTS) -> ReleaseReport:
    """Replace the released ``table``, which lies apart from the identified data, and count what was withheld."""
    tables.replace(releasable(loans, least), table)
    released = tables.read(loans.sparkSession, table).count()
    return ReleaseReport(released, loans.count() - released)
