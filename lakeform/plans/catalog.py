"""The 25 column contracts and their landing routes.

Input headers, output names (spelling mistakes included: they are the
published schema), conversion kinds, dialects, lake folders and table names
below are the values the downstream tables were built with. Routes are tried
in the order of ``CONTRACTS``: first folder-and-token match wins.
"""

from __future__ import annotations

from lakeform.plans.contract import Contract, Dialect, Field

LATIN1_SEMICOLON = Dialect("ISO-8859-1", ";")
UTF8_SEMICOLON = Dialect("UTF-8", ";")
UTF8_COMMA = Dialect("UTF-8", ",")


def _fields(rows: list[tuple[str, str, str]]) -> tuple[Field, ...]:
    return tuple(Field(src, name, kind) for src, name, kind in rows)


# Student-loan applications: input header, output name, conversion.
STUDENT_LOANS = _fields([
    ("Ano do processo seletivo", "ANO_PROCESSO_SELETIVO", "bigint"),
    ("Semestre do processo seletivo", "SEMESTRE_PROCESSO_SELETIVO", "bigint"),
    ("ID do estudante", "ID_DO_ESTUDANTE", "bigint"),
    ("Sexo", "SEXO_DO_ESTUDANTE", "text"),
    ("Data de Nascimento", "DATA_NASCIMENTO", "text"),
    ("UF de residência", "UF_RESIDENCIA", "text"),
    ("Municipio de residência", "MUNICIPIO_RESIDENCIA", "text"),
    ("Etnia/Cor", "ETNIA_COR", "text"),
    ("Pessoa com deficiência?", "PESSOAL_COM_DEFICIENCIA", "text"),
    ("Tipo de escola no ensino médio", "TIPO_ESCOLA_ENSINO_MEDIO", "text"),
    ("Ano conclusão ensino médio", "ANO_CONCLUSAO_ENSINO_MEDIO", "bigint"),
    ("Concluiu curso superior?", "IS_CONCLUIU_CURSO_SUPERIOR", "text"),
    ("Professor rede pública ensino?", "IS_PROFESSOR_REDE_PUBLICA_ENSINO", "text"),
    ("Nº de membros Grupo Familiar", "QTDE_MEMBROS_GRUPO_FAMILIAR", "bigint"),
    ("Renda familiar mensal bruta", "RENDA_FAMILIAR_MENSAL_BRUTA", "comma_double"),
    ("Renda mensal bruta per capita", "RENDA_MENSAL_BRUTA_PER_CAPITA", "comma_double"),
    ("Região grupo de preferência", "REGIAO_GRUPO_DE_PREFERENCIA", "text"),
    ("UF", "UF", "text"),
    ("Cod.Microrregião", "COD_MICROREGIAO", "bigint"),
    ("Microrregião", "MICROREGIAO", "text"),
    ("Cod.Mesorregião", "COD_MESORREGIAO", "bigint"),
    ("Mesorregião", "MESORREGIAO", "text"),
    ("Conceito de curso do GP", "CONCEITO_CURSO_DO_GP", "bigint"),
    ("Área do conhecimento", "AREA_CONHECIMENTO", "text"),
    ("Subárea do conhecimento", "SUBAREA_CONHECIMENTO", "text"),
    ("Cod. do Grupo de preferência", "COD_GRUPO_PREFERENCIA", "bigint"),
    ("Nota Corte Grupo Preferência", "NOTA_CORTE_GRUPO_PREFERENCIA", "comma_double"),
    ("Opções de cursos da inscrição", "OPCOES_CURSOS_DA_INSCRICAO", "bigint"),
    ("Nome mantenedora", "NOME_MANTENEDORA", "text"),
    ("Natureza Jurídica Mantenedora", "NATUREZA_JURIDICA_MANTENEDORA", "text"),
    ("CNPJ da mantenedora", "CNPJ_MANTENEDORA", "text"),
    ("Código e-MEC da Mantenedora", "COD_EMEC_MANTENEDORA", "bigint"),
    ("Nome da IES", "NOME_DA_IES", "text"),
    ("Código e-MEC da IES", "COD_EMEC_DA_IES", "bigint"),
    ("Organização Acadêmica da IES", "ORGANIZACAO_ACADEMICA_DA_IES", "text"),
    ("Município da IES", "MUNICIPIO_DA_IES", "text"),
    ("UF da IES", "UF_DA_IES", "text"),
    ("Nome do Local de oferta", "NOME_DO_LOCAL_DE_OFERTA", "text"),
    ("Código do Local de Oferta", "COD_LOCAL_DE_OFERTA", "bigint"),
    ("Munícipio do Local de Oferta", "MUNICIPIO_DO_LOCAL_DE_OFERTA", "text"),
    ("UF do Local de Oferta", "UF_DO_LOCAL_DE_OFERTA", "text"),
    ("Código do curso", "COD_CURSO", "bigint"),
    ("Nome do curso", "NOME_CURSO", "text"),
    ("Turno", "TURNO_CURSO", "text"),
    ("Grau", "GRAU_CURSO", "text"),
    ("Conceito", "COD_CONCEITO", "bigint"),
    ("Média nota Enem", "MEDIA_NOTA_ENEM", "comma_double"),
    ("Ano do Enem", "ANO_DO_ENEM", "bigint"),
    ("Redação", "NOTA_REDACAO", "bigint"),
    ("Matemática e suas Tecnologias", "NOTA_MATEMATICA_E_SUAS_TECNOLOGIAS", "comma_double"),
    ("Linguagens, Códigos e suas Tec", "NOTA_LINGUAGENS_E_CODICOS_E_SUAS_TECNOLOGIAS", "comma_double"),
    ("Ciências Natureza e suas Tec", "NOTA_CIENCIA_NATUREZA_E_SUAS_TECNOLOGIAS", "comma_double"),
    ("Ciências Humanas e suas Tec", "NOTA_CIENCIA_HUMANAS_E_SUAS_TECNOLOGIAS", "comma_double"),
    ("Situação Inscrição Fies", "SITUACAO_INSCRICAO_FIES", "text"),
    ("Percentual de financiamento", "PERCENTUAL_DE_FINANCIAMENTO", "comma_double"),
    ("Semestre do financiamento", "SEMESTRE_DO_FINANCIAMENTO", "text"),
    ("Qtde semestre financiado", "QTDE_SEMESTRE_FINANCIADO", "bigint"),
])

# Scholarship grants.
SCHOLARSHIPS = _fields([
    ("ANO_CONCESSAO_BOLSA", "ANO_CONCESSAO_BOLSA", "bigint"),
    ("CODIGO_EMEC_IES_BOLSA", "CODIGO_EMEC_IES_BOLSA", "bigint"),
    ("NOME_IES_BOLSA", "NOME_IES_BOLSA", "text"),
    ("TIPO_BOLSA", "TIPO_BOLSA", "text"),
    ("MODALIDADE_ENSINO_BOLSA", "MODALIDADE_ENSINO_BOLSA", "text"),
    ("NOME_CURSO_BOLSA", "NOME_CURSO_BOLSA", "text"),
    ("NOME_TURNO_CURSO_BOLSA", "NOME_TURNO_CURSO_BOLSA", "text"),
    ("CPF_BENEFICIARIO", "CPF_BENEFICIARIO", "text"),
    ("SEXO_BENEFICIARIO", "SEXO_BENEFICIARIO", "text"),
    ("RACA_BENEFICIARIO", "RACA_BENEFICIARIO", "text"),
    ("DATA_NASCIMENTO", "DATA_NASCIMENTO", "text"),
    ("BENEFICIARIO_DEFICIENTE_FISICO", "IS_BENEFICIARIO_DEFICIENTE_FISICO", "text"),
    ("REGIAO_BENEFICIARIO", "REGIAO_BENEFICIARIO", "text"),
    ("UF_BENEFICIARIO", "UF_BENEFICIARIO", "text"),
    ("MUNICIPIO_BENEFICIARIO", "MUNICIPIO_BENEFICIARIO", "text"),
])

# Hourly automatic weather-station readings; measures keep text form.
WEATHER = _fields([
    ("Data", "DATA", "text"),
    ("Hora UTC", "HORA_UTC", "point_text"),
    ("PRECIPITAÇÃO TOTAL, HORÁRIO (mm)", "PRECIPTACAO_TOTAL", "point_text"),
    ("PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)", "PRESSAO_ATMOSFERICA_NIVEL_ESTACAO", "point_text"),
    ("PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)", "PRESSAO_ATMOSFERICA_MAX", "point_text"),
    ("PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)", "PRESSAO_ATMOSFERICA_MIN", "point_text"),
    ("RADIACAO GLOBAL (Kj/m²)", "RADIACAO_GLOBAL", "point_text"),
    ("TEMPERATURA DO PONTO DE ORVALHO (°C)", "TEMPERATURA_PONTO_ORVALHO", "point_text"),
    ("TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)", "TEMPERATURA_MAX", "point_text"),
    ("TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)", "TEMPERATURA_MIN", "point_text"),
    ("TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)", "TEMPERATURA_ORVALHO_MAX", "point_text"),
    ("UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)", "UMIDADE_RELATIVA_MAX", "text"),
    ("UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)", "UMIDADE_RELATIVA_MIN", "text"),
    ("UMIDADE RELATIVA DO AR, HORARIA (%)", "UMIDADE_RELATIVA_AR", "text"),
    ("VENTO, DIREÇÃO HORARIA (gr) (° (gr))", "VENTO_DIRECAO_HORARIA", "text"),
    ("VENTO, RAJADA MAXIMA (m/s)", "VENTO_REJADA_MAXIMA", "point_text"),
    ("VENTO, VELOCIDADE HORARIA (m/s)", "VELOCIDADE_VENTO", "point_text"),
])

# Exam item bank; everything stays text.
EXAM_ITEMS = _fields([
    ("CO_POSICAO", "COD_POSICAO", "text"),
    ("SG_AREA", "SG_AREA", "text"),
    ("CO_ITEM", "COD_ITEM", "text"),
    ("TX_GABARITO", "DESC_GABARITO", "text"),
    ("CO_HABILIDADE", "COD_HABILIDADE", "text"),
    ("IN_ITEM_ABAN", "ITEN_ABANDONO", "text"),
    ("TX_MOTIVO_ABAN", "DESC_MOTIVO_ABANDONO", "text"),
    ("NU_PARAM_A", "NUM_PARAMETRO_A", "text"),
    ("NU_PARAM_B", "NUM_PARAMETRO_B", "text"),
    ("NU_PARAM_C", "NUM_PARAMETRO_C", "text"),
    ("CO_PROVA", "COD_PROVA", "text"),
    ("TX_COR", "DESC_COR_PROVA", "text"),
    ("TP_LINGUA", "COD_TIPO_LINGUA", "text"),
    ("IN_ITEM_ADAPTADO", "COD_ITEM_ADPTADO", "text"),
])

# Exam candidate results; the registration number stays text (leading zeros).
EXAM_RESULTS = _fields([
    ("NU_INSCRICAO", "NUMERO_INSCRICAO", "text"),
    ("NU_ANO", "ANO", "bigint"),
    ("TP_FAIXA_ETARIA", "TP_FAIXA_ETARIA", "text"),
    ("TP_SEXO", "TP_SEXO", "text"),
    ("TP_ESTADO_CIVIL", "COD_ESTADO_CIVIL", "text"),
    ("TP_COR_RACA", "COD_COR_RACA", "int"),
    ("TP_NACIONALIDADE", "COD_NACIONALIDADE", "int"),
    ("TP_ST_CONCLUSAO", "SEMESTRE_CONCLUSAO", "int"),
    ("TP_ANO_CONCLUIU", "ANO_CONCLUSAO", "int"),
    ("TP_ESCOLA", "TIPO_ESCOLA", "int"),
    ("TP_ENSINO", "TIPO_ENSINO", "int"),
    ("IN_TREINEIRO", "IN_TREINEIRO", "int"),
    ("CO_MUNICIPIO_ESC", "COD_MUNICIPIO_ESCOLAR", "bigint"),
    ("NO_MUNICIPIO_ESC", "NOME_MUNICIPIO_ESCOLAR", "text"),
    ("CO_UF_ESC", "COD_UF_ESCOLAR", "bigint"),
    ("SG_UF_ESC", "SIGLA_UF_ESCOLAR", "text"),
    ("TP_DEPENDENCIA_ADM_ESC", "COD_TIPO_DEPENDENCIA_ADM_ESCOLAR", "int"),
    ("TP_LOCALIZACAO_ESC", "COD_LOCALIZACAO_ESCOLAR", "int"),
    ("TP_SIT_FUNC_ESC", "COD_SITUACAO_FUNCIONAMENTO_ESCOLAR", "int"),
    ("CO_MUNICIPIO_PROVA", "COD_MUNICIPIO_PROVA", "bigint"),
    ("CO_UF_PROVA", "COD_UF_PROVA", "int"),
    ("NO_MUNICIPIO_PROVA", "NOME_MUNICIPIO_PROVA", "text"),
    ("SG_UF_PROVA", "SIGLA_UF_PROVA", "text"),
    ("TP_PRESENCA_CN", "COD_PRESENCA_PROVA_CIENCIA_NATUREZA", "int"),
    ("TP_PRESENCA_CH", "COD_PRESENCA_CIENCIAS_HUMANAS", "int"),
    ("TP_PRESENCA_LC", "COD_PRESENCA_LINGUAGENS_CODIGOS", "int"),
    ("TP_PRESENCA_MT", "COD_PRESENCA_MATEMATICA", "int"),
    ("CO_PROVA_CN", "COD_TIPO_PROVA_CIENCIA_NATUREZA", "int"),
    ("CO_PROVA_CH", "COD_TIPO_PROVA_CIENCIAS_HUMANAS", "int"),
    ("CO_PROVA_LC", "COD_TIPO_PROVA_LINGUAGENS_CODIGO", "int"),
    ("CO_PROVA_MT", "COD_TIPO_PROVA_MATEMATICA", "int"),
    ("NU_NOTA_CN", "NOTA_PROVA_CIENCIA_NATUREZA", "text"),
    ("NU_NOTA_CH", "NOTA_PROVA_CIENCIAS_HUMANAS", "text"),
    ("NU_NOTA_LC", "NOTA_PROVA_LINGUAGENS_CODIGO", "text"),
    ("NU_NOTA_MT", "NOTA_PROVA_MATEMATICA", "text"),
    ("TX_RESPOSTAS_CN", "RESPOSTAS_CIENCIA_NATUREZA", "text"),
    ("TX_RESPOSTAS_CH", "RESPOSTAS_CIENCIAS_HUMANAS", "text"),
    ("TX_RESPOSTAS_LC", "RESPOSTAS_LINGUAGENS_CODIGOS", "text"),
    ("TX_RESPOSTAS_MT", "RESPOSTAS_MATEMATICA", "text"),
    ("TP_LINGUA", "COD_LINGUAGEM_PROVA", "text"),
    ("TX_GABARITO_CN", "GABARITO_CIENCIA_NATUREZA", "text"),
    ("TX_GABARITO_CH", "GABARITO_CIENCIAS_HUMANAS", "text"),
    ("TX_GABARITO_LC", "GABARITO_LINGUAGENS_CODIGOS", "text"),
    ("TX_GABARITO_MT", "GABARITO_MATEMATICA", "text"),
    ("TP_STATUS_REDACAO", "COD_STATUS_REDACAO", "bigint"),
    ("NU_NOTA_COMP1", "NOTA_COMPETENCIA_1", "bigint"),
    ("NU_NOTA_COMP2", "NOTA_COMPETENCIA_2", "bigint"),
    ("NU_NOTA_COMP3", "NOTA_COMPETENCIA_3", "bigint"),
    ("NU_NOTA_COMP4", "NOTA_COMPETENCIA_4", "bigint"),
    ("NU_NOTA_COMP5", "NOTA_COMPETENCIA_5", "bigint"),
    ("NU_NOTA_REDACAO", "NOTA_REDACAO", "text"),
] + [(f"Q{i:03d}", f"Q{i:03d}", "text") for i in range(1, 26)])

# Course quality indicator; the band stays text.
COURSE_QUALITY = _fields([
    ("Ano", "ANO", "bigint"),
    ("Código da Área", "COD_AREA", "text"),
    ("Área de Avaliação", "AREA_AVALIACAO", "text"),
    ("Grau Acadêmico", "GRAU_ACADEMICO", "text"),
    ("Código da IES", "COD_DA_IES", "bigint"),
    ("Nome da IES*", "NOME_DA_IES", "text"),
    ("Sigla da IES*", "SIGLA_DA_IES", "text"),
    ("Organização Acadêmica", "ORGANIZACAO_ACADEMICA", "text"),
    ("Categoria Administrativa", "CATEGORIA_ADMINISTRATIVA", "text"),
    ("Código do Curso", "COD_CURSO", "bigint"),
    ("Modalidade de Ensino", "MODALIDADE_DE_ENSINO", "text"),
    ("Código do Município**", "COD_MUNICIPIO", "bigint"),
    ("Município do Curso**", "MUNICIPIO_CURSO", "text"),
    ("Sigla da UF**", "SIGLA_UF", "text"),
    ("Nº de Concluintes Inscritos", "NUM_CONCLUINTES_INCRITOS", "bigint"),
    ("Nº de Concluintes Participantes", "NUM_CONCLUINTES_PARTICIPANTES", "bigint"),
    ("Nº de Concluintes Participantes com nota no Enem", "NUM_CONCLUINTES_PARTICIPANTES_COM_NOTA_ENEM", "bigint"),
    ("Proporção de Concluintes participantes com nota no Enem", "PROPORCAO_CONCLUINTES_PARTICIPANTES_COM_NOTA_ENEM", "comma_double"),
    ("Nota Bruta - IDD", "NOTA_BRUTA_IDD", "comma_double"),
    ("IDD (Contínuo)", "IDD_CONTINUO", "comma_double"),
    ("IDD (Faixa)", "IDD_FAIXA", "text"),
    ("Observação", "OBSERVACAO", "text"),
])

# Transit routes (GTFS routes file).
TRANSIT_ROUTES = _fields([
    ("route_id", "ID_ROTA", "text"),
    ("agency_id", "ID_AGENCIA", "bigint"),
    ("route_short_name", "NOME_ROTA_ID", "text"),
    ("route_long_name", "DESC_ROTA", "text"),
    ("route_type", "TIPO_ROTA", "bigint"),
    ("route_color", "COR_ROTA", "text"),
    ("route_text_color", "COR_TEXTO_ROTA", "text"),
])

# Device position pings, copied untouched.
DEVICE_PINGS = _fields([
    ("person_id", "person_id", "raw"),
    ("time", "time", "raw"),
    ("lat", "lat", "raw"),
    ("lon", "lon", "raw"),
    ("battery", "battery", "raw"),
    ("current_station", "current_station", "raw"),
])

# Student-loan warehouse fact (no trimming of text).
FACT_STUDENT_LOANS = _fields([
    ("id_fies", "id_fies", "bigint"),
    ("id_uf_residencia", "id_uf_residencia", "bigint"),
    ("id_municipio", "id_municipio", "bigint"),
    ("id_etinia", "id_etinia", "bigint"),
    ("id_tipo_escola", "id_tipo_escola", "bigint"),
    ("id_intituicao", "id_intituicao", "bigint"),
    ("id_organizacao_academica", "id_organizacao_academica", "bigint"),
    ("id_municipio_intituicao", "id_municipio_intituicao", "bigint"),
    ("id_uf_intituicao", "id_uf_intituicao", "bigint"),
    ("id_curso", "id_curso", "bigint"),
    ("id_turno", "id_turno", "bigint"),
    ("id_grau_curso", "id_grau_curso", "bigint"),
    ("is_oncluiu_curso_superior", "is_oncluiu_curso_superior", "raw"),
    ("pessoal_com_deficiencia", "pessoal_com_deficiencia", "raw"),
    ("ano_processo_seletivo", "ano_processo_seletivo", "bigint"),
    ("semestre_processo_seletivo", "semestre_processo_seletivo", "raw"),
    ("sexo_do_estudante", "sexo_do_estudante", "raw"),
    ("data_nascimento", "data_nascimento", "raw"),
    ("qtde_membros_grupo_familiar", "qtde_membros_grupo_familiar", "bigint"),
    ("renda_familiar_mensal_bruta", "renda_familiar_mensal_bruta", "double"),
    ("renda_mensal_bruta_per_capita", "renda_mensal_bruta_per_capita", "double"),
    ("media_nota_enem", "media_nota_enem", "double"),
    ("ano_do_enem", "ano_do_enem", "bigint"),
    ("nota_redacao", "nota_redacao", "double"),
    ("nota_matematica_e_suas_tecnologias", "nota_matematica_e_suas_tecnologias", "double"),
    ("nota_linguagens_e_codicos_e_suas_tecnologias", "nota_linguagens_e_codicos_e_suas_tecnologias", "double"),
    ("nota_ciencia_natureza_e_suas_tecnologias", "nota_ciencia_natureza_e_suas_tecnologias", "double"),
    ("nota_ciencia_humanas_e_suas_tecnologias", "nota_ciencia_humanas_e_suas_tecnologias", "double"),
    ("id_situacao_inscricao_fies", "id_situacao_inscricao_fies", "bigint"),
    ("percentual_de_financiamento", "percentual_de_financiamento", "double"),
    ("semestre_do_financiamento", "semestre_do_financiamento", "raw"),
    ("qtde_semestre_financiado", "qtde_semestre_financiado", "bigint"),
])

# Course-quality warehouse fact; the continuous score is cut to an integer.
FACT_COURSE_QUALITY = _fields([
    ("id_idd", "id_idd", "bigint"),
    ("id_curso", "id_curso", "bigint"),
    ("id_codigo_intituicao", "id_codigo_intituicao", "bigint"),
    ("id_municipio", "id_municipio", "bigint"),
    ("id_estado", "id_estado", "bigint"),
    ("id_organizacao_academica", "id_organizacao_academica", "bigint"),
    ("id_categoria_administrativa", "id_categoria_administrativa", "bigint"),
    ("id_grau_academico", "id_grau_academico", "bigint"),
    ("id_modalidade_de_ensino", "id_modalidade_de_ensino", "bigint"),
    ("idd_continuo", "idd_continuo", "bigint"),
    ("idd_faixa", "idd_faixa", "sentinel_bigint"),
    ("ano", "ano", "bigint"),
    ("numero_concluintes", "numero_concluintes", "bigint"),
    ("numero_participantes", "numero_participantes", "bigint"),
    ("numero_participantes_nota_enem", "numero_participantes_nota_enem", "bigint"),
    ("proporcao_concluintes", "proporcao_concluintes", "double"),
    ("nome_bruta_idd", "numero_bruto_idd", "double"),
])

# Dimensions: (name token, table, id header -> id name, label header -> label name),
# in routing order.
DIMENSIONS = [
    ("categoria_administrativa", "DM_CATEGORIA_ADMINISTRATIVA", ("id_categoria_administrativa", "id_categoria_administrativa"), ("categoria_administrativa", "categoria_administrativa")),
    ("dm_curso", "DM_CURSO", ("id_curso", "id_curso"), ("nome_curso", "nome_curso")),
    ("dm_estado", "DM_ESTADO", ("id_estado", "id_estado"), ("estado", "estado")),
    ("dm_etnia", "DM_ETNIA", ("id_etinia", "id_etnia"), ("etinia", "etnia")),
    ("dm_grau_academico", "DM_GRAU_ACADEMICO", ("id_grau_academico", "id_grau_academico"), ("grau_academico", "grau_academico")),
    ("dm_grau_curso", "DM_GRAU_CURSO", ("id_grau_curso", "id_grau_curso"), ("grau_curso", "grau_curso")),
    ("dm_instituicao_de_ensino", "DM_INSTITUICAO_ENSINO", ("id_codigo_intituicao", "id_codigo_intituicao"), ("nome_da_ies", "nome_da_ies")),
    ("dm_modalidade_de_ensino", "DM_MODALIDADE_ENSINO", ("id_modalidade_de_ensino", "id_modalidade_de_ensino"), ("modalidade_de_ensino", "modalidade_de_ensino")),
    ("dm_municipio", "DM_MUNICIPIO", ("id_municipio", "id_municipio"), ("municipio", "municipio")),
    ("dm_organizacao_academica", "DM_ORGANIZACAO_ACADEMICA", ("id_organizacao_academica", "id_organizacao_academica"), ("organizacao_academica", "organizacao_academica")),
    ("dm_regiao", "DM_REGIAO", ("id_regiao", "id_regiao"), ("regiao", "regiao")),
    ("dm_situacao", "DM_SITUACAO_INSCRICAO", ("id_situacao_inscricao_fies", "id_situacao_inscricao_fies"), ("situacao_inscricao_fies", "situacao_inscricao_fies")),
    ("dm_tipo_bolsa", "DM_TIPO_BOLSA", ("id_tipo_bolsa", "id_tipo_bolsa"), ("tipo_bolsa", "tipo_bolsa")),
    ("dm_tipo_escola", "DM_TIPO_ESCOLA", ("id_tipo_escola", "id_tipo_escola"), ("tipo_escola", "tipo_escola")),
    ("dm_turno", "DM_TURNO", ("id_turno", "id_turno"), ("turno", "turno")),
]


def _dimension(token: str, table: str, id_col: tuple[str, str], label_col: tuple[str, str]) -> Contract:
    return Contract(
        target=table,
        fields=(Field(id_col[0], id_col[1], "bigint"), Field(label_col[0], label_col[1], "raw")),
        dialect=UTF8_SEMICOLON,
        mode="replace",
        route_folder="dimensoes",
        route_token=token,
        description=f"Dimension {table}: id cast to bigint, label untouched.",
    )


CONTRACTS: list[Contract] = [
    Contract("ENEM_MICRODADOS", EXAM_RESULTS, LATIN1_SEMICOLON, "append", "enem", "MICRODADOS",
             "enem/microdados", "UTF-8", "Exam candidate results."),
    Contract("ENEM_ITENS_PROVA", EXAM_ITEMS, LATIN1_SEMICOLON, "append", "enem", "ITENS_PROVA",
             "enem/itens_prova", "UTF-8", "Exam item bank."),
    Contract("FIES", STUDENT_LOANS, LATIN1_SEMICOLON, "append", "fies", None,
             "fies", "UTF-8", "Student-loan applications."),
    Contract("INMET_SP", WEATHER, LATIN1_SEMICOLON, "append", "inmet", None,
             "inmet", "ISO-8859-1", "Hourly weather readings."),
    Contract("PROUNI", SCHOLARSHIPS, LATIN1_SEMICOLON, "append", "prouni", None,
             "prouni", "ISO-8859-1", "Scholarship grants."),
    Contract("IOT", DEVICE_PINGS, UTF8_COMMA, "append", "iot", None,
             "iot", "UTF-8", "Device position pings."),
    Contract("IDD", COURSE_QUALITY, UTF8_SEMICOLON, "append", "idd", None,
             "idd", "UTF-8", "Course quality indicator."),
    Contract("ROUTES_SPTRANS", TRANSIT_ROUTES, UTF8_COMMA, "append", "sptrans", "routes",
             "sptrans/routes", "UTF-8", "Transit routes."),
    Contract("FAT_IDD", FACT_COURSE_QUALITY, UTF8_SEMICOLON, "replace", "fatos", "fat_idd",
             None, "UTF-8", "Course-quality warehouse fact."),
    Contract("FAT_FIES", FACT_STUDENT_LOANS, UTF8_SEMICOLON, "replace", "fatos", "fat_fies",
             None, "UTF-8", "Student-loan warehouse fact."),
] + [_dimension(*d) for d in DIMENSIONS]

_BY_TARGET = {c.target: c for c in CONTRACTS}

APPEND_TARGETS = [c.target for c in CONTRACTS if c.is_append]
REPLACE_TARGETS = [c.target for c in CONTRACTS if not c.is_append]


def contract_for(target: str) -> Contract:
    """Look a contract up by its target table name."""
    return _BY_TARGET[target]
