-- Exam code fields, raw and cast.
SELECT source_key, line_no, 'COD_COR_RACA' AS column_name, "TP_COR_RACA" AS raw, CAST(CASE WHEN regexp_full_match("TP_COR_RACA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_COR_RACA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_COR_RACA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_NACIONALIDADE' AS column_name, "TP_NACIONALIDADE" AS raw, CAST(CASE WHEN regexp_full_match("TP_NACIONALIDADE", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_NACIONALIDADE", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_NACIONALIDADE", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'SEMESTRE_CONCLUSAO' AS column_name, "TP_ST_CONCLUSAO" AS raw, CAST(CASE WHEN regexp_full_match("TP_ST_CONCLUSAO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ST_CONCLUSAO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ST_CONCLUSAO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'ANO_CONCLUSAO' AS column_name, "TP_ANO_CONCLUIU" AS raw, CAST(CASE WHEN regexp_full_match("TP_ANO_CONCLUIU", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ANO_CONCLUIU", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ANO_CONCLUIU", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'TIPO_ESCOLA' AS column_name, "TP_ESCOLA" AS raw, CAST(CASE WHEN regexp_full_match("TP_ESCOLA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ESCOLA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ESCOLA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'TIPO_ENSINO' AS column_name, "TP_ENSINO" AS raw, CAST(CASE WHEN regexp_full_match("TP_ENSINO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ENSINO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ENSINO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'IN_TREINEIRO' AS column_name, "IN_TREINEIRO" AS raw, CAST(CASE WHEN regexp_full_match("IN_TREINEIRO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("IN_TREINEIRO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("IN_TREINEIRO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_TIPO_DEPENDENCIA_ADM_ESCOLAR' AS column_name, "TP_DEPENDENCIA_ADM_ESC" AS raw, CAST(CASE WHEN regexp_full_match("TP_DEPENDENCIA_ADM_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_DEPENDENCIA_ADM_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_DEPENDENCIA_ADM_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_LOCALIZACAO_ESCOLAR' AS column_name, "TP_LOCALIZACAO_ESC" AS raw, CAST(CASE WHEN regexp_full_match("TP_LOCALIZACAO_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_LOCALIZACAO_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_LOCALIZACAO_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_SITUACAO_FUNCIONAMENTO_ESCOLAR' AS column_name, "TP_SIT_FUNC_ESC" AS raw, CAST(CASE WHEN regexp_full_match("TP_SIT_FUNC_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_SIT_FUNC_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_SIT_FUNC_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_UF_PROVA' AS column_name, "CO_UF_PROVA" AS raw, CAST(CASE WHEN regexp_full_match("CO_UF_PROVA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_UF_PROVA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_UF_PROVA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_PRESENCA_PROVA_CIENCIA_NATUREZA' AS column_name, "TP_PRESENCA_CN" AS raw, CAST(CASE WHEN regexp_full_match("TP_PRESENCA_CN", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_CN", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_CN", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_PRESENCA_CIENCIAS_HUMANAS' AS column_name, "TP_PRESENCA_CH" AS raw, CAST(CASE WHEN regexp_full_match("TP_PRESENCA_CH", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_CH", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_CH", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_PRESENCA_LINGUAGENS_CODIGOS' AS column_name, "TP_PRESENCA_LC" AS raw, CAST(CASE WHEN regexp_full_match("TP_PRESENCA_LC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_LC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_LC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_PRESENCA_MATEMATICA' AS column_name, "TP_PRESENCA_MT" AS raw, CAST(CASE WHEN regexp_full_match("TP_PRESENCA_MT", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_MT", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_MT", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_TIPO_PROVA_CIENCIA_NATUREZA' AS column_name, "CO_PROVA_CN" AS raw, CAST(CASE WHEN regexp_full_match("CO_PROVA_CN", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_CN", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_CN", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_TIPO_PROVA_CIENCIAS_HUMANAS' AS column_name, "CO_PROVA_CH" AS raw, CAST(CASE WHEN regexp_full_match("CO_PROVA_CH", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_CH", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_CH", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_TIPO_PROVA_LINGUAGENS_CODIGO' AS column_name, "CO_PROVA_LC" AS raw, CAST(CASE WHEN regexp_full_match("CO_PROVA_LC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_LC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_LC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
UNION ALL
SELECT source_key, line_no, 'COD_TIPO_PROVA_MATEMATICA' AS column_name, "CO_PROVA_MT" AS raw, CAST(CASE WHEN regexp_full_match("CO_PROVA_MT", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_MT", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_MT", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END AS INTEGER) AS value FROM exam_candidates
