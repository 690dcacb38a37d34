-- Reference result of dimension_key_issues over the raw tables.
WITH routed AS (SELECT object_key, min(poll_id) AS poll, CASE WHEN NOT contains(object_key, '/') OR ends_with(object_key, '/') THEN NULL WHEN split_part(object_key, '/', 1) = 'enem' AND contains(regexp_extract(object_key, '[^/]*$'), 'MICRODADOS') THEN 'ENEM_MICRODADOS' WHEN split_part(object_key, '/', 1) = 'enem' AND contains(regexp_extract(object_key, '[^/]*$'), 'ITENS_PROVA') THEN 'ENEM_ITENS_PROVA' WHEN split_part(object_key, '/', 1) = 'fies' THEN 'FIES' WHEN split_part(object_key, '/', 1) = 'inmet' THEN 'INMET_SP' WHEN split_part(object_key, '/', 1) = 'prouni' THEN 'PROUNI' WHEN split_part(object_key, '/', 1) = 'iot' THEN 'IOT' WHEN split_part(object_key, '/', 1) = 'idd' THEN 'IDD' WHEN split_part(object_key, '/', 1) = 'sptrans' AND contains(regexp_extract(object_key, '[^/]*$'), 'routes') THEN 'ROUTES_SPTRANS' WHEN split_part(object_key, '/', 1) = 'fatos' AND contains(regexp_extract(object_key, '[^/]*$'), 'fat_idd') THEN 'FAT_IDD' WHEN split_part(object_key, '/', 1) = 'fatos' AND contains(regexp_extract(object_key, '[^/]*$'), 'fat_fies') THEN 'FAT_FIES' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'categoria_administrativa') THEN 'DM_CATEGORIA_ADMINISTRATIVA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_curso') THEN 'DM_CURSO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_estado') THEN 'DM_ESTADO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_etnia') THEN 'DM_ETNIA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_grau_academico') THEN 'DM_GRAU_ACADEMICO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_grau_curso') THEN 'DM_GRAU_CURSO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_instituicao_de_ensino') THEN 'DM_INSTITUICAO_ENSINO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_modalidade_de_ensino') THEN 'DM_MODALIDADE_ENSINO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_municipio') THEN 'DM_MUNICIPIO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_organizacao_academica') THEN 'DM_ORGANIZACAO_ACADEMICA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_regiao') THEN 'DM_REGIAO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_situacao') THEN 'DM_SITUACAO_INSCRICAO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_tipo_bolsa') THEN 'DM_TIPO_BOLSA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_tipo_escola') THEN 'DM_TIPO_ESCOLA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_turno') THEN 'DM_TURNO' END AS target FROM landing_listing GROUP BY object_key),
winners AS (SELECT target, arg_min(object_key, (-poll, object_key)) AS object_key FROM routed WHERE target IS NOT NULL GROUP BY target),
dims AS (SELECT w.target AS table_name, (CASE WHEN regexp_full_match(id_text, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_text, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_text, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id, label_text AS label FROM dimension_files d JOIN winners w ON w.object_key = d.source_key AND starts_with(w.target, 'DM_'))
SELECT table_name, id, count(*) AS rows, count(DISTINCT label) AS labels FROM dims GROUP BY 1, 2 HAVING id IS NULL OR count(*) > 1
