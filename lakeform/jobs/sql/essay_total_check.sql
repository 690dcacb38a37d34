-- Reference result of essay_total_check over the raw tables.
WITH exams AS (
  SELECT source_key, line_no, trim(NU_INSCRICAO, ' ') AS inscricao, (CASE WHEN regexp_full_match(CO_MUNICIPIO_PROVA, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CO_MUNICIPIO_PROVA, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CO_MUNICIPIO_PROVA, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS mun, trim(SG_UF_PROVA, ' ') AS uf,
    (CASE WHEN regexp_full_match(TP_ESCOLA, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_ESCOLA, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_ESCOLA, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS tipo_escola, trim(Q006, ' ') AS q006, (CASE WHEN regexp_full_match(TP_STATUS_REDACAO, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_STATUS_REDACAO, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_STATUS_REDACAO, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS status_redacao,
    (CASE WHEN regexp_full_match(NU_NOTA_COMP1, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(NU_NOTA_COMP1, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(NU_NOTA_COMP1, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS c1, (CASE WHEN regexp_full_match(NU_NOTA_COMP2, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(NU_NOTA_COMP2, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(NU_NOTA_COMP2, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS c2, (CASE WHEN regexp_full_match(NU_NOTA_COMP3, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(NU_NOTA_COMP3, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(NU_NOTA_COMP3, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS c3, (CASE WHEN regexp_full_match(NU_NOTA_COMP4, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(NU_NOTA_COMP4, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(NU_NOTA_COMP4, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS c4, (CASE WHEN regexp_full_match(NU_NOTA_COMP5, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(NU_NOTA_COMP5, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(NU_NOTA_COMP5, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS c5,
    (CASE WHEN regexp_full_match(trim(NU_NOTA_REDACAO, ' '), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(trim(NU_NOTA_REDACAO, ' '), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS redacao,
    (CASE WHEN regexp_full_match(TP_PRESENCA_CN, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_PRESENCA_CN, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_PRESENCA_CN, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS p_cn, (CASE WHEN regexp_full_match(TP_PRESENCA_CH, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_PRESENCA_CH, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_PRESENCA_CH, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS p_ch, (CASE WHEN regexp_full_match(TP_PRESENCA_LC, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_PRESENCA_LC, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_PRESENCA_LC, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS p_lc, (CASE WHEN regexp_full_match(TP_PRESENCA_MT, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(TP_PRESENCA_MT, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(TP_PRESENCA_MT, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS p_mt,
    (CASE WHEN regexp_full_match(trim(NU_NOTA_CN, ' '), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(trim(NU_NOTA_CN, ' '), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS s_cn, (CASE WHEN regexp_full_match(trim(NU_NOTA_CH, ' '), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(trim(NU_NOTA_CH, ' '), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS s_ch, (CASE WHEN regexp_full_match(trim(NU_NOTA_LC, ' '), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(trim(NU_NOTA_LC, ' '), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS s_lc, (CASE WHEN regexp_full_match(trim(NU_NOTA_MT, ' '), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(trim(NU_NOTA_MT, ' '), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS s_mt,
    trim(TX_RESPOSTAS_CN, ' ') AS r_cn, trim(TX_RESPOSTAS_CH, ' ') AS r_ch, trim(TX_RESPOSTAS_LC, ' ') AS r_lc, trim(TX_RESPOSTAS_MT, ' ') AS r_mt,
    trim(TX_GABARITO_CN, ' ') AS k_cn, trim(TX_GABARITO_CH, ' ') AS k_ch, trim(TX_GABARITO_LC, ' ') AS k_lc, trim(TX_GABARITO_MT, ' ') AS k_mt,
    (CASE WHEN regexp_full_match(CO_PROVA_CN, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CO_PROVA_CN, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CO_PROVA_CN, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS b_cn, (CASE WHEN regexp_full_match(CO_PROVA_CH, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CO_PROVA_CH, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CO_PROVA_CH, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS b_ch, (CASE WHEN regexp_full_match(CO_PROVA_LC, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CO_PROVA_LC, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CO_PROVA_LC, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS b_lc, (CASE WHEN regexp_full_match(CO_PROVA_MT, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CO_PROVA_MT, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CO_PROVA_MT, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) AS b_mt,
    trim(TP_LINGUA, ' ') AS lingua
  FROM exam_candidates
),
areas AS (
  SELECT e.*, a.area, a.presence, a.score, a.answers, a.answer_key, a.booklet FROM exams e,
  LATERAL (VALUES ('CN', p_cn, s_cn, r_cn, k_cn, b_cn), ('CH', p_ch, s_ch, r_ch, k_ch, b_ch),
                  ('LC', p_lc, s_lc, r_lc, k_lc, b_lc), ('MT', p_mt, s_mt, r_mt, k_mt, b_mt)) a(area, presence, score, answers, answer_key, booklet)
), c AS (SELECT source_key, line_no, inscricao, redacao AS total, c1 + c2 + c3 + c4 + c5 AS comp_sum FROM exams WHERE status_redacao = 1)
SELECT * FROM c WHERE total IS NULL OR comp_sum IS NULL OR total <> comp_sum
