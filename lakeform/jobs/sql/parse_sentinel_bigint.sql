-- Quality-fact band, raw and cast after removing SC.
SELECT source_key, line_no, 'idd_faixa' AS column_name, "idd_faixa" AS raw, CAST(CASE WHEN regexp_full_match(replace("idd_faixa", 'SC', ''), '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(replace("idd_faixa", 'SC', ''), '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(replace("idd_faixa", 'SC', ''), '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END AS BIGINT) AS value FROM quality_fact_rows
