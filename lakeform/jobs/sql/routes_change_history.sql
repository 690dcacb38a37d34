-- Reference result of routes_change_history over the raw tables.
WITH routes AS (
  SELECT source_key, line_no, trim(route_id, ' ') AS ID_ROTA, (CASE WHEN regexp_full_match(agency_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(agency_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(agency_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ID_AGENCIA, trim(route_short_name, ' ') AS NOME_ROTA_ID, trim(route_long_name, ' ') AS DESC_ROTA,
    (CASE WHEN regexp_full_match(route_type, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(route_type, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(route_type, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS TIPO_ROTA, trim(route_color, ' ') AS COR_ROTA, trim(route_text_color, ' ') AS COR_TEXTO_ROTA FROM transit_routes
),
snaps AS (SELECT object_key AS source_key, min(listed_at) AS snapshot_time FROM landing_listing GROUP BY 1),
rows AS (
  SELECT r.source_key, ID_ROTA, arg_max_null(ID_AGENCIA, line_no) AS ID_AGENCIA, arg_max_null(NOME_ROTA_ID, line_no) AS NOME_ROTA_ID, arg_max_null(DESC_ROTA, line_no) AS DESC_ROTA,
    arg_max_null(TIPO_ROTA, line_no) AS TIPO_ROTA, arg_max_null(COR_ROTA, line_no) AS COR_ROTA, arg_max_null(COR_TEXTO_ROTA, line_no) AS COR_TEXTO_ROTA, any_value(s.snapshot_time) AS snapshot_time
  FROM routes r JOIN snaps s ON s.source_key = r.source_key WHERE ID_ROTA IS NOT NULL GROUP BY r.source_key, ID_ROTA
),
seq AS (SELECT source_key, snapshot_time, row_number() OVER (ORDER BY snapshot_time, source_key) AS idx FROM (SELECT DISTINCT source_key, snapshot_time FROM rows)),
r AS (SELECT rows.*, idx FROM rows JOIN seq USING (source_key)),
f AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND (lag(ID_AGENCIA) OVER w IS NOT DISTINCT FROM ID_AGENCIA) AND (lag(NOME_ROTA_ID) OVER w IS NOT DISTINCT FROM NOME_ROTA_ID) AND (lag(DESC_ROTA) OVER w IS NOT DISTINCT FROM DESC_ROTA) AND (lag(TIPO_ROTA) OVER w IS NOT DISTINCT FROM TIPO_ROTA) AND (lag(COR_ROTA) OVER w IS NOT DISTINCT FROM COR_ROTA) AND (lag(COR_TEXTO_ROTA) OVER w IS NOT DISTINCT FROM COR_TEXTO_ROTA) THEN 0 ELSE 1 END AS start FROM r WINDOW w AS (PARTITION BY ID_ROTA ORDER BY idx)),
v AS (SELECT *, sum(start) OVER (PARTITION BY ID_ROTA ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM f),
runs AS (SELECT ID_ROTA, version, arg_min_null(ID_AGENCIA, idx) AS ID_AGENCIA, arg_min_null(NOME_ROTA_ID, idx) AS NOME_ROTA_ID, arg_min_null(DESC_ROTA, idx) AS DESC_ROTA, arg_min_null(TIPO_ROTA, idx) AS TIPO_ROTA, arg_min_null(COR_ROTA, idx) AS COR_ROTA, arg_min_null(COR_TEXTO_ROTA, idx) AS COR_TEXTO_ROTA, min(snapshot_time) AS valid_from, max(idx) AS last_idx FROM v GROUP BY 1, 2)
SELECT ID_ROTA, ID_AGENCIA, NOME_ROTA_ID, DESC_ROTA, TIPO_ROTA, COR_ROTA, COR_TEXTO_ROTA, valid_from, n.snapshot_time AS valid_to FROM runs LEFT JOIN seq n ON n.idx = runs.last_idx + 1
