-- Reference result of routes_latest_catalog over the raw tables.
WITH routes AS (
  SELECT source_key, line_no, trim(route_id, ' ') AS ID_ROTA, (CASE WHEN regexp_full_match(agency_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(agency_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(agency_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ID_AGENCIA, trim(route_short_name, ' ') AS NOME_ROTA_ID, trim(route_long_name, ' ') AS DESC_ROTA,
    (CASE WHEN regexp_full_match(route_type, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(route_type, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(route_type, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS TIPO_ROTA, trim(route_color, ' ') AS COR_ROTA, trim(route_text_color, ' ') AS COR_TEXTO_ROTA FROM transit_routes
),
snaps AS (SELECT object_key AS source_key, min(listed_at) AS snapshot_time FROM landing_listing GROUP BY 1),
rows AS (
  SELECT r.source_key, ID_ROTA, arg_max_null(ID_AGENCIA, line_no) AS ID_AGENCIA, arg_max_null(NOME_ROTA_ID, line_no) AS NOME_ROTA_ID, arg_max_null(DESC_ROTA, line_no) AS DESC_ROTA,
    arg_max_null(TIPO_ROTA, line_no) AS TIPO_ROTA, arg_max_null(COR_ROTA, line_no) AS COR_ROTA, arg_max_null(COR_TEXTO_ROTA, line_no) AS COR_TEXTO_ROTA, any_value(s.snapshot_time) AS snapshot_time
  FROM routes r JOIN snaps s ON s.source_key = r.source_key WHERE ID_ROTA IS NOT NULL GROUP BY r.source_key, ID_ROTA
), ranked AS (SELECT *, row_number() OVER (PARTITION BY ID_ROTA ORDER BY snapshot_time DESC, source_key DESC) AS rn FROM rows)
SELECT ID_ROTA, ID_AGENCIA, NOME_ROTA_ID, DESC_ROTA, TIPO_ROTA, COR_ROTA, COR_TEXTO_ROTA, source_key AS snapshot_key, snapshot_time = (SELECT max(snapshot_time) FROM rows) AS active FROM ranked WHERE rn = 1
