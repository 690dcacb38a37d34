-- Reference result of course_quality_trend over the raw tables.
WITH quality AS (
  SELECT (CASE WHEN regexp_full_match(ano, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(ano, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(ano, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ano, trim(codigo_da_area, ' ') AS cod_area, (CASE WHEN regexp_full_match(codigo_da_ies, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(codigo_da_ies, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(codigo_da_ies, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ies, (CASE WHEN regexp_full_match(codigo_do_curso, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(codigo_do_curso, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(codigo_do_curso, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS curso,
    (CASE WHEN regexp_full_match(replace(trim(idd_continuo, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(idd_continuo, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS idd, trim(idd_faixa, ' ') AS faixa
  FROM course_quality
), y AS (SELECT curso AS COD_CURSO, ano AS year, avg(idd) AS idd FROM quality WHERE curso IS NOT NULL AND ano IS NOT NULL GROUP BY 1, 2)
SELECT COD_CURSO, year, idd, lag(year) OVER w AS prev_year, lag(idd) OVER w AS prev_idd, idd - lag(idd) OVER w AS delta FROM y WINDOW w AS (PARTITION BY COD_CURSO ORDER BY year)
