-- Loan text fields, raw and trimmed.
SELECT source_key, line_no, 'SEXO_DO_ESTUDANTE' AS column_name, "sexo" AS raw, CAST(trim("sexo", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'DATA_NASCIMENTO' AS column_name, "data_de_nascimento" AS raw, CAST(trim("data_de_nascimento", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'UF_RESIDENCIA' AS column_name, "uf_de_residencia" AS raw, CAST(trim("uf_de_residencia", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MUNICIPIO_RESIDENCIA' AS column_name, "municipio_de_residencia" AS raw, CAST(trim("municipio_de_residencia", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'ETNIA_COR' AS column_name, "etnia_cor" AS raw, CAST(trim("etnia_cor", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'PESSOAL_COM_DEFICIENCIA' AS column_name, "pessoa_com_deficiencia" AS raw, CAST(trim("pessoa_com_deficiencia", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'TIPO_ESCOLA_ENSINO_MEDIO' AS column_name, "tipo_de_escola_no_ensino_medio" AS raw, CAST(trim("tipo_de_escola_no_ensino_medio", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'IS_CONCLUIU_CURSO_SUPERIOR' AS column_name, "concluiu_curso_superior" AS raw, CAST(trim("concluiu_curso_superior", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'IS_PROFESSOR_REDE_PUBLICA_ENSINO' AS column_name, "professor_rede_publica_ensino" AS raw, CAST(trim("professor_rede_publica_ensino", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'REGIAO_GRUPO_DE_PREFERENCIA' AS column_name, "regiao_grupo_de_preferencia" AS raw, CAST(trim("regiao_grupo_de_preferencia", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'UF' AS column_name, "uf" AS raw, CAST(trim("uf", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MICROREGIAO' AS column_name, "microrregiao" AS raw, CAST(trim("microrregiao", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MESORREGIAO' AS column_name, "mesorregiao" AS raw, CAST(trim("mesorregiao", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'AREA_CONHECIMENTO' AS column_name, "area_do_conhecimento" AS raw, CAST(trim("area_do_conhecimento", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'SUBAREA_CONHECIMENTO' AS column_name, "subarea_do_conhecimento" AS raw, CAST(trim("subarea_do_conhecimento", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOME_MANTENEDORA' AS column_name, "nome_mantenedora" AS raw, CAST(trim("nome_mantenedora", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NATUREZA_JURIDICA_MANTENEDORA' AS column_name, "natureza_juridica_mantenedora" AS raw, CAST(trim("natureza_juridica_mantenedora", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'CNPJ_MANTENEDORA' AS column_name, "cnpj_da_mantenedora" AS raw, CAST(trim("cnpj_da_mantenedora", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOME_DA_IES' AS column_name, "nome_da_ies" AS raw, CAST(trim("nome_da_ies", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'ORGANIZACAO_ACADEMICA_DA_IES' AS column_name, "organizacao_academica_da_ies" AS raw, CAST(trim("organizacao_academica_da_ies", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MUNICIPIO_DA_IES' AS column_name, "municipio_da_ies" AS raw, CAST(trim("municipio_da_ies", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'UF_DA_IES' AS column_name, "uf_da_ies" AS raw, CAST(trim("uf_da_ies", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOME_DO_LOCAL_DE_OFERTA' AS column_name, "nome_do_local_de_oferta" AS raw, CAST(trim("nome_do_local_de_oferta", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MUNICIPIO_DO_LOCAL_DE_OFERTA' AS column_name, "municipio_do_local_de_oferta" AS raw, CAST(trim("municipio_do_local_de_oferta", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'UF_DO_LOCAL_DE_OFERTA' AS column_name, "uf_do_local_de_oferta" AS raw, CAST(trim("uf_do_local_de_oferta", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOME_CURSO' AS column_name, "nome_do_curso" AS raw, CAST(trim("nome_do_curso", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'TURNO_CURSO' AS column_name, "turno" AS raw, CAST(trim("turno", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'GRAU_CURSO' AS column_name, "grau" AS raw, CAST(trim("grau", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'SITUACAO_INSCRICAO_FIES' AS column_name, "situacao_inscricao_fies" AS raw, CAST(trim("situacao_inscricao_fies", ' ') AS VARCHAR) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'SEMESTRE_DO_FINANCIAMENTO' AS column_name, "semestre_do_financiamento" AS raw, CAST(trim("semestre_do_financiamento", ' ') AS VARCHAR) AS value FROM loan_applications
