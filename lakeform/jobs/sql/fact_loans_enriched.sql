-- Reference result of fact_loans_enriched over the raw tables.
WITH routed AS (SELECT object_key, min(poll_id) AS poll, CASE WHEN NOT contains(object_key, '/') OR ends_with(object_key, '/') THEN NULL WHEN split_part(object_key, '/', 1) = 'enem' AND contains(regexp_extract(object_key, '[^/]*$'), 'MICRODADOS') THEN 'ENEM_MICRODADOS' WHEN split_part(object_key, '/', 1) = 'enem' AND contains(regexp_extract(object_key, '[^/]*$'), 'ITENS_PROVA') THEN 'ENEM_ITENS_PROVA' WHEN split_part(object_key, '/', 1) = 'fies' THEN 'FIES' WHEN split_part(object_key, '/', 1) = 'inmet' THEN 'INMET_SP' WHEN split_part(object_key, '/', 1) = 'prouni' THEN 'PROUNI' WHEN split_part(object_key, '/', 1) = 'iot' THEN 'IOT' WHEN split_part(object_key, '/', 1) = 'idd' THEN 'IDD' WHEN split_part(object_key, '/', 1) = 'sptrans' AND contains(regexp_extract(object_key, '[^/]*$'), 'routes') THEN 'ROUTES_SPTRANS' WHEN split_part(object_key, '/', 1) = 'fatos' AND contains(regexp_extract(object_key, '[^/]*$'), 'fat_idd') THEN 'FAT_IDD' WHEN split_part(object_key, '/', 1) = 'fatos' AND contains(regexp_extract(object_key, '[^/]*$'), 'fat_fies') THEN 'FAT_FIES' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'categoria_administrativa') THEN 'DM_CATEGORIA_ADMINISTRATIVA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_curso') THEN 'DM_CURSO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_estado') THEN 'DM_ESTADO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_etnia') THEN 'DM_ETNIA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_grau_academico') THEN 'DM_GRAU_ACADEMICO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_grau_curso') THEN 'DM_GRAU_CURSO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_instituicao_de_ensino') THEN 'DM_INSTITUICAO_ENSINO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_modalidade_de_ensino') THEN 'DM_MODALIDADE_ENSINO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_municipio') THEN 'DM_MUNICIPIO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_organizacao_academica') THEN 'DM_ORGANIZACAO_ACADEMICA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_regiao') THEN 'DM_REGIAO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_situacao') THEN 'DM_SITUACAO_INSCRICAO' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_tipo_bolsa') THEN 'DM_TIPO_BOLSA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_tipo_escola') THEN 'DM_TIPO_ESCOLA' WHEN split_part(object_key, '/', 1) = 'dimensoes' AND contains(regexp_extract(object_key, '[^/]*$'), 'dm_turno') THEN 'DM_TURNO' END AS target FROM landing_listing GROUP BY object_key),
winners AS (SELECT target, arg_min(object_key, (-poll, object_key)) AS object_key FROM routed WHERE target IS NOT NULL GROUP BY target),
dims AS (SELECT w.target AS table_name, (CASE WHEN regexp_full_match(id_text, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_text, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_text, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id, label_text AS label FROM dimension_files d JOIN winners w ON w.object_key = d.source_key AND starts_with(w.target, 'DM_')), fact AS (SELECT (CASE WHEN regexp_full_match(id_fies, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_fies, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_fies, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_fies, (CASE WHEN regexp_full_match(ano_processo_seletivo, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(ano_processo_seletivo, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(ano_processo_seletivo, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS ano_processo_seletivo, (CASE WHEN regexp_full_match(percentual_de_financiamento, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(percentual_de_financiamento, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS percentual_de_financiamento, (CASE WHEN regexp_full_match(id_uf_residencia, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_uf_residencia, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_uf_residencia, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_uf_residencia, (CASE WHEN regexp_full_match(id_uf_intituicao, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_uf_intituicao, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_uf_intituicao, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_uf_intituicao, (CASE WHEN regexp_full_match(id_municipio, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_municipio, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_municipio, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_municipio, (CASE WHEN regexp_full_match(id_municipio_intituicao, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_municipio_intituicao, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_municipio_intituicao, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_municipio_intituicao, (CASE WHEN regexp_full_match(id_intituicao, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_intituicao, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_intituicao, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_intituicao, (CASE WHEN regexp_full_match(id_organizacao_academica, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_organizacao_academica, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_organizacao_academica, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_organizacao_academica, (CASE WHEN regexp_full_match(id_curso, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_curso, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_curso, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_curso, (CASE WHEN regexp_full_match(id_turno, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_turno, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_turno, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_turno, (CASE WHEN regexp_full_match(id_grau_curso, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_grau_curso, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_grau_curso, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_grau_curso, (CASE WHEN regexp_full_match(id_tipo_escola, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_tipo_escola, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_tipo_escola, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_tipo_escola, (CASE WHEN regexp_full_match(id_situacao_inscricao_fies, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_situacao_inscricao_fies, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_situacao_inscricao_fies, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_situacao_inscricao_fies, (CASE WHEN regexp_full_match(id_etinia, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(id_etinia, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(id_etinia, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) AS id_etinia FROM loan_fact_rows WHERE source_key = (SELECT object_key FROM winners WHERE target = 'FAT_FIES'))
SELECT f.id_fies, f.ano_processo_seletivo, j_estado_residencia.label AS estado_residencia, j_municipio.label AS municipio, j_instituicao.label AS instituicao, j_curso.label AS curso, j_turno.label AS turno, j_situacao.label AS situacao, f.percentual_de_financiamento FROM fact f LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_ESTADO' AND id IS NOT NULL GROUP BY id) j_estado_residencia ON j_estado_residencia.id = f.id_uf_residencia LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_MUNICIPIO' AND id IS NOT NULL GROUP BY id) j_municipio ON j_municipio.id = f.id_municipio LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_INSTITUICAO_ENSINO' AND id IS NOT NULL GROUP BY id) j_instituicao ON j_instituicao.id = f.id_intituicao LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_CURSO' AND id IS NOT NULL GROUP BY id) j_curso ON j_curso.id = f.id_curso LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_TURNO' AND id IS NOT NULL GROUP BY id) j_turno ON j_turno.id = f.id_turno LEFT JOIN (SELECT id, min(label) AS label FROM dims WHERE table_name = 'DM_SITUACAO_INSCRICAO' AND id IS NOT NULL GROUP BY id) j_situacao ON j_situacao.id = f.id_situacao_inscricao_fies
