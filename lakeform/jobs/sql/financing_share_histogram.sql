-- Reference result of financing_share_histogram over the raw tables.
WITH loans AS (
  SELECT (CASE WHEN regexp_full_match(ano_do_processo_seletivo, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(ano_do_processo_seletivo, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(ano_do_processo_seletivo, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ano, (CASE WHEN regexp_full_match(semestre_do_processo_seletivo, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(semestre_do_processo_seletivo, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(semestre_do_processo_seletivo, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS sem, (CASE WHEN regexp_full_match(id_do_estudante, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_do_estudante, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_do_estudante, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS estudante,
    trim(uf_de_residencia, ' ') AS uf, (CASE WHEN regexp_full_match(replace(trim(renda_mensal_bruta_per_capita, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(renda_mensal_bruta_per_capita, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS renda_pc, trim(situacao_inscricao_fies, ' ') AS situacao,
    (CASE WHEN regexp_full_match(codigo_e_mec_da_ies, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(codigo_e_mec_da_ies, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(codigo_e_mec_da_ies, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ies, (CASE WHEN regexp_full_match(codigo_do_curso, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(codigo_do_curso, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(codigo_do_curso, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS curso, trim(nome_do_curso, ' ') AS nome_curso,
    (CASE WHEN regexp_full_match(replace(trim(media_nota_enem, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(media_nota_enem, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS media, (CASE WHEN regexp_full_match(replace(trim(percentual_de_financiamento, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(percentual_de_financiamento, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS pct, source_key, line_no
  FROM loan_applications
), c AS (SELECT ano AS year, pct AS percent_financed, count(*) AS applications FROM loans GROUP BY 1, 2)
SELECT year, percent_financed, applications, applications / sum(applications) OVER (PARTITION BY year) AS share FROM c
