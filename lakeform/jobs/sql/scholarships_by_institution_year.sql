-- Reference result of scholarships_by_institution_year over the raw tables.
WITH grants AS (
  SELECT (CASE WHEN regexp_full_match(ANO_CONCESSAO_BOLSA, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(ANO_CONCESSAO_BOLSA, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(ANO_CONCESSAO_BOLSA, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ano, (CASE WHEN regexp_full_match(CODIGO_EMEC_IES_BOLSA, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(CODIGO_EMEC_IES_BOLSA, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(CODIGO_EMEC_IES_BOLSA, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ies, trim(TIPO_BOLSA, ' ') AS tipo, trim(MODALIDADE_ENSINO_BOLSA, ' ') AS modalidade
  FROM scholarships
)
SELECT ies AS institution_code, ano AS year, upper(tipo) AS scholarship_type, count(*) AS grants, count(*) FILTER (WHERE upper(modalidade) IN ('EDUCAÇÃO A DISTÂNCIA', 'EAD')) AS distance FROM grants GROUP BY 1, 2, 3
