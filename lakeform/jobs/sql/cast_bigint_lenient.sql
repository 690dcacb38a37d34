-- Loan integer fields, raw and cast.
SELECT source_key, line_no, 'ANO_PROCESSO_SELETIVO' AS column_name, "ano_do_processo_seletivo" AS raw, CAST(CASE WHEN regexp_full_match("ano_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'SEMESTRE_PROCESSO_SELETIVO' AS column_name, "semestre_do_processo_seletivo" AS raw, CAST(CASE WHEN regexp_full_match("semestre_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'ID_DO_ESTUDANTE' AS column_name, "id_do_estudante" AS raw, CAST(CASE WHEN regexp_full_match("id_do_estudante", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'ANO_CONCLUSAO_ENSINO_MEDIO' AS column_name, "ano_conclusao_ensino_medio" AS raw, CAST(CASE WHEN regexp_full_match("ano_conclusao_ensino_medio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'QTDE_MEMBROS_GRUPO_FAMILIAR' AS column_name, "no_de_membros_grupo_familiar" AS raw, CAST(CASE WHEN regexp_full_match("no_de_membros_grupo_familiar", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_MICROREGIAO' AS column_name, "cod_microrregiao" AS raw, CAST(CASE WHEN regexp_full_match("cod_microrregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_MESORREGIAO' AS column_name, "cod_mesorregiao" AS raw, CAST(CASE WHEN regexp_full_match("cod_mesorregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'CONCEITO_CURSO_DO_GP' AS column_name, "conceito_de_curso_do_gp" AS raw, CAST(CASE WHEN regexp_full_match("conceito_de_curso_do_gp", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_GRUPO_PREFERENCIA' AS column_name, "cod_do_grupo_de_preferencia" AS raw, CAST(CASE WHEN regexp_full_match("cod_do_grupo_de_preferencia", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'OPCOES_CURSOS_DA_INSCRICAO' AS column_name, "opcoes_de_cursos_da_inscricao" AS raw, CAST(CASE WHEN regexp_full_match("opcoes_de_cursos_da_inscricao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_EMEC_MANTENEDORA' AS column_name, "codigo_e_mec_da_mantenedora" AS raw, CAST(CASE WHEN regexp_full_match("codigo_e_mec_da_mantenedora", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_EMEC_DA_IES' AS column_name, "codigo_e_mec_da_ies" AS raw, CAST(CASE WHEN regexp_full_match("codigo_e_mec_da_ies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_LOCAL_DE_OFERTA' AS column_name, "codigo_do_local_de_oferta" AS raw, CAST(CASE WHEN regexp_full_match("codigo_do_local_de_oferta", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_CURSO' AS column_name, "codigo_do_curso" AS raw, CAST(CASE WHEN regexp_full_match("codigo_do_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'COD_CONCEITO' AS column_name, "conceito" AS raw, CAST(CASE WHEN regexp_full_match("conceito", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'ANO_DO_ENEM' AS column_name, "ano_do_enem" AS raw, CAST(CASE WHEN regexp_full_match("ano_do_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_REDACAO' AS column_name, "redacao" AS raw, CAST(CASE WHEN regexp_full_match("redacao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("redacao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("redacao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'QTDE_SEMESTRE_FINANCIADO' AS column_name, "qtde_semestre_financiado" AS raw, CAST(CASE WHEN regexp_full_match("qtde_semestre_financiado", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM loan_applications
