-- Reference result of upsert_student_loans over the raw tables.
WITH arrivals AS (SELECT object_key, min(listed_at) AS arrival FROM landing_listing GROUP BY 1),
l AS (SELECT (CASE WHEN regexp_full_match(ano_do_processo_seletivo, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(ano_do_processo_seletivo, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(ano_do_processo_seletivo, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS a, (CASE WHEN regexp_full_match(semestre_do_processo_seletivo, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(semestre_do_processo_seletivo, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(semestre_do_processo_seletivo, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS s, (CASE WHEN regexp_full_match(id_do_estudante, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_do_estudante, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_do_estudante, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS i, source_key, line_no, arrival FROM loan_applications LEFT JOIN arrivals ON object_key = source_key)
SELECT a AS ANO_PROCESSO_SELETIVO, s AS SEMESTRE_PROCESSO_SELETIVO, i AS ID_DO_ESTUDANTE, arg_max(source_key, (arrival, source_key, line_no)) AS source_key, arg_max(line_no, (arrival, source_key, line_no)) AS line_no, count(*) AS versions FROM l WHERE a IS NOT NULL AND s IS NOT NULL AND i IS NOT NULL GROUP BY 1, 2, 3
