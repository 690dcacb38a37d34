-- Reference result of conform_reject_report over the raw tables.
SELECT 'FIES' AS target, 'ANO_PROCESSO_SELETIVO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano_do_processo_seletivo" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano_do_processo_seletivo" IS NOT NULL AND trim("ano_do_processo_seletivo", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano_do_processo_seletivo" IS NOT NULL AND trim("ano_do_processo_seletivo", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'SEMESTRE_PROCESSO_SELETIVO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "semestre_do_processo_seletivo" IS NULL) AS raw_null, count(*) FILTER (WHERE "semestre_do_processo_seletivo" IS NOT NULL AND trim("semestre_do_processo_seletivo", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "semestre_do_processo_seletivo" IS NOT NULL AND trim("semestre_do_processo_seletivo", ' ') <> '' AND (CASE WHEN regexp_full_match("semestre_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'ID_DO_ESTUDANTE' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_do_estudante" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_do_estudante" IS NOT NULL AND trim("id_do_estudante", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_do_estudante" IS NOT NULL AND trim("id_do_estudante", ' ') <> '' AND (CASE WHEN regexp_full_match("id_do_estudante", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'ANO_CONCLUSAO_ENSINO_MEDIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano_conclusao_ensino_medio" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano_conclusao_ensino_medio" IS NOT NULL AND trim("ano_conclusao_ensino_medio", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano_conclusao_ensino_medio" IS NOT NULL AND trim("ano_conclusao_ensino_medio", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_conclusao_ensino_medio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'QTDE_MEMBROS_GRUPO_FAMILIAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "no_de_membros_grupo_familiar" IS NULL) AS raw_null, count(*) FILTER (WHERE "no_de_membros_grupo_familiar" IS NOT NULL AND trim("no_de_membros_grupo_familiar", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "no_de_membros_grupo_familiar" IS NOT NULL AND trim("no_de_membros_grupo_familiar", ' ') <> '' AND (CASE WHEN regexp_full_match("no_de_membros_grupo_familiar", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'RENDA_FAMILIAR_MENSAL_BRUTA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NULL) AS raw_null, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NOT NULL AND trim("renda_familiar_mensal_bruta", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NOT NULL AND trim("renda_familiar_mensal_bruta", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'RENDA_MENSAL_BRUTA_PER_CAPITA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NULL) AS raw_null, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NOT NULL AND trim("renda_mensal_bruta_per_capita", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NOT NULL AND trim("renda_mensal_bruta_per_capita", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_MICROREGIAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cod_microrregiao" IS NULL) AS raw_null, count(*) FILTER (WHERE "cod_microrregiao" IS NOT NULL AND trim("cod_microrregiao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "cod_microrregiao" IS NOT NULL AND trim("cod_microrregiao", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_microrregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_MESORREGIAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cod_mesorregiao" IS NULL) AS raw_null, count(*) FILTER (WHERE "cod_mesorregiao" IS NOT NULL AND trim("cod_mesorregiao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "cod_mesorregiao" IS NOT NULL AND trim("cod_mesorregiao", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_mesorregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'CONCEITO_CURSO_DO_GP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "conceito_de_curso_do_gp" IS NULL) AS raw_null, count(*) FILTER (WHERE "conceito_de_curso_do_gp" IS NOT NULL AND trim("conceito_de_curso_do_gp", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "conceito_de_curso_do_gp" IS NOT NULL AND trim("conceito_de_curso_do_gp", ' ') <> '' AND (CASE WHEN regexp_full_match("conceito_de_curso_do_gp", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_GRUPO_PREFERENCIA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cod_do_grupo_de_preferencia" IS NULL) AS raw_null, count(*) FILTER (WHERE "cod_do_grupo_de_preferencia" IS NOT NULL AND trim("cod_do_grupo_de_preferencia", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "cod_do_grupo_de_preferencia" IS NOT NULL AND trim("cod_do_grupo_de_preferencia", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_do_grupo_de_preferencia", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_CORTE_GRUPO_PREFERENCIA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_corte_grupo_preferencia" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_corte_grupo_preferencia" IS NOT NULL AND trim("nota_corte_grupo_preferencia", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_corte_grupo_preferencia" IS NOT NULL AND trim("nota_corte_grupo_preferencia", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'OPCOES_CURSOS_DA_INSCRICAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "opcoes_de_cursos_da_inscricao" IS NULL) AS raw_null, count(*) FILTER (WHERE "opcoes_de_cursos_da_inscricao" IS NOT NULL AND trim("opcoes_de_cursos_da_inscricao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "opcoes_de_cursos_da_inscricao" IS NOT NULL AND trim("opcoes_de_cursos_da_inscricao", ' ') <> '' AND (CASE WHEN regexp_full_match("opcoes_de_cursos_da_inscricao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_EMEC_MANTENEDORA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_e_mec_da_mantenedora" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_e_mec_da_mantenedora" IS NOT NULL AND trim("codigo_e_mec_da_mantenedora", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_e_mec_da_mantenedora" IS NOT NULL AND trim("codigo_e_mec_da_mantenedora", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_e_mec_da_mantenedora", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_EMEC_DA_IES' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_e_mec_da_ies" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_e_mec_da_ies" IS NOT NULL AND trim("codigo_e_mec_da_ies", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_e_mec_da_ies" IS NOT NULL AND trim("codigo_e_mec_da_ies", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_e_mec_da_ies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_LOCAL_DE_OFERTA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_do_local_de_oferta" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_do_local_de_oferta" IS NOT NULL AND trim("codigo_do_local_de_oferta", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_do_local_de_oferta" IS NOT NULL AND trim("codigo_do_local_de_oferta", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_local_de_oferta", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_CURSO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_do_curso" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_do_curso" IS NOT NULL AND trim("codigo_do_curso", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_do_curso" IS NOT NULL AND trim("codigo_do_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'COD_CONCEITO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "conceito" IS NULL) AS raw_null, count(*) FILTER (WHERE "conceito" IS NOT NULL AND trim("conceito", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "conceito" IS NOT NULL AND trim("conceito", ' ') <> '' AND (CASE WHEN regexp_full_match("conceito", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'MEDIA_NOTA_ENEM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "media_nota_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "media_nota_enem" IS NOT NULL AND trim("media_nota_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "media_nota_enem" IS NOT NULL AND trim("media_nota_enem", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("media_nota_enem", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("media_nota_enem", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'ANO_DO_ENEM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano_do_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano_do_enem" IS NOT NULL AND trim("ano_do_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano_do_enem" IS NOT NULL AND trim("ano_do_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_do_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_REDACAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "redacao" IS NULL) AS raw_null, count(*) FILTER (WHERE "redacao" IS NOT NULL AND trim("redacao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "redacao" IS NOT NULL AND trim("redacao", ' ') <> '' AND (CASE WHEN regexp_full_match("redacao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("redacao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("redacao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_MATEMATICA_E_SUAS_TECNOLOGIAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "matematica_e_suas_tecnologias" IS NULL) AS raw_null, count(*) FILTER (WHERE "matematica_e_suas_tecnologias" IS NOT NULL AND trim("matematica_e_suas_tecnologias", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "matematica_e_suas_tecnologias" IS NOT NULL AND trim("matematica_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_LINGUAGENS_E_CODICOS_E_SUAS_TECNOLOGIAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "linguagens_codigos_e_suas_tec" IS NULL) AS raw_null, count(*) FILTER (WHERE "linguagens_codigos_e_suas_tec" IS NOT NULL AND trim("linguagens_codigos_e_suas_tec", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "linguagens_codigos_e_suas_tec" IS NOT NULL AND trim("linguagens_codigos_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_CIENCIA_NATUREZA_E_SUAS_TECNOLOGIAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ciencias_natureza_e_suas_tec" IS NULL) AS raw_null, count(*) FILTER (WHERE "ciencias_natureza_e_suas_tec" IS NOT NULL AND trim("ciencias_natureza_e_suas_tec", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ciencias_natureza_e_suas_tec" IS NOT NULL AND trim("ciencias_natureza_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'NOTA_CIENCIA_HUMANAS_E_SUAS_TECNOLOGIAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ciencias_humanas_e_suas_tec" IS NULL) AS raw_null, count(*) FILTER (WHERE "ciencias_humanas_e_suas_tec" IS NOT NULL AND trim("ciencias_humanas_e_suas_tec", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ciencias_humanas_e_suas_tec" IS NOT NULL AND trim("ciencias_humanas_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'PERCENTUAL_DE_FINANCIAMENTO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "percentual_de_financiamento" IS NULL) AS raw_null, count(*) FILTER (WHERE "percentual_de_financiamento" IS NOT NULL AND trim("percentual_de_financiamento", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "percentual_de_financiamento" IS NOT NULL AND trim("percentual_de_financiamento", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'FIES' AS target, 'QTDE_SEMESTRE_FINANCIADO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NULL) AS raw_null, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NOT NULL AND trim("qtde_semestre_financiado", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NOT NULL AND trim("qtde_semestre_financiado", ' ') <> '' AND (CASE WHEN regexp_full_match("qtde_semestre_financiado", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_applications
UNION ALL
SELECT 'PROUNI' AS target, 'ANO_CONCESSAO_BOLSA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ANO_CONCESSAO_BOLSA" IS NULL) AS raw_null, count(*) FILTER (WHERE "ANO_CONCESSAO_BOLSA" IS NOT NULL AND trim("ANO_CONCESSAO_BOLSA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ANO_CONCESSAO_BOLSA" IS NOT NULL AND trim("ANO_CONCESSAO_BOLSA", ' ') <> '' AND (CASE WHEN regexp_full_match("ANO_CONCESSAO_BOLSA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ANO_CONCESSAO_BOLSA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ANO_CONCESSAO_BOLSA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM scholarships
UNION ALL
SELECT 'PROUNI' AS target, 'CODIGO_EMEC_IES_BOLSA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CODIGO_EMEC_IES_BOLSA" IS NULL) AS raw_null, count(*) FILTER (WHERE "CODIGO_EMEC_IES_BOLSA" IS NOT NULL AND trim("CODIGO_EMEC_IES_BOLSA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CODIGO_EMEC_IES_BOLSA" IS NOT NULL AND trim("CODIGO_EMEC_IES_BOLSA", ' ') <> '' AND (CASE WHEN regexp_full_match("CODIGO_EMEC_IES_BOLSA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CODIGO_EMEC_IES_BOLSA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CODIGO_EMEC_IES_BOLSA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM scholarships
UNION ALL
SELECT 'IDD' AS target, 'ANO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano" IS NOT NULL AND trim("ano", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano" IS NOT NULL AND trim("ano", ' ') <> '' AND (CASE WHEN regexp_full_match("ano", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'COD_DA_IES' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_da_ies" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_da_ies" IS NOT NULL AND trim("codigo_da_ies", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_da_ies" IS NOT NULL AND trim("codigo_da_ies", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_da_ies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_da_ies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_da_ies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'COD_CURSO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_do_curso" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_do_curso" IS NOT NULL AND trim("codigo_do_curso", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_do_curso" IS NOT NULL AND trim("codigo_do_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'COD_MUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "codigo_do_municipio" IS NULL) AS raw_null, count(*) FILTER (WHERE "codigo_do_municipio" IS NOT NULL AND trim("codigo_do_municipio", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "codigo_do_municipio" IS NOT NULL AND trim("codigo_do_municipio", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_municipio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_municipio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_municipio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'NUM_CONCLUINTES_INCRITOS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "no_de_concluintes_inscritos" IS NULL) AS raw_null, count(*) FILTER (WHERE "no_de_concluintes_inscritos" IS NOT NULL AND trim("no_de_concluintes_inscritos", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "no_de_concluintes_inscritos" IS NOT NULL AND trim("no_de_concluintes_inscritos", ' ') <> '' AND (CASE WHEN regexp_full_match("no_de_concluintes_inscritos", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_concluintes_inscritos", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_concluintes_inscritos", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'NUM_CONCLUINTES_PARTICIPANTES' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "no_de_concluintes_participantes" IS NULL) AS raw_null, count(*) FILTER (WHERE "no_de_concluintes_participantes" IS NOT NULL AND trim("no_de_concluintes_participantes", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "no_de_concluintes_participantes" IS NOT NULL AND trim("no_de_concluintes_participantes", ' ') <> '' AND (CASE WHEN regexp_full_match("no_de_concluintes_participantes", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_concluintes_participantes", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_concluintes_participantes", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'NUM_CONCLUINTES_PARTICIPANTES_COM_NOTA_ENEM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "no_de_concluintes_participantes_com_nota_no_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "no_de_concluintes_participantes_com_nota_no_enem" IS NOT NULL AND trim("no_de_concluintes_participantes_com_nota_no_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "no_de_concluintes_participantes_com_nota_no_enem" IS NOT NULL AND trim("no_de_concluintes_participantes_com_nota_no_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("no_de_concluintes_participantes_com_nota_no_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_concluintes_participantes_com_nota_no_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_concluintes_participantes_com_nota_no_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'PROPORCAO_CONCLUINTES_PARTICIPANTES_COM_NOTA_ENEM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "proporcao_de_concluintes_participantes_com_nota_no_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "proporcao_de_concluintes_participantes_com_nota_no_enem" IS NOT NULL AND trim("proporcao_de_concluintes_participantes_com_nota_no_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "proporcao_de_concluintes_participantes_com_nota_no_enem" IS NOT NULL AND trim("proporcao_de_concluintes_participantes_com_nota_no_enem", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("proporcao_de_concluintes_participantes_com_nota_no_enem", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("proporcao_de_concluintes_participantes_com_nota_no_enem", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'NOTA_BRUTA_IDD' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_bruta_idd" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_bruta_idd" IS NOT NULL AND trim("nota_bruta_idd", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_bruta_idd" IS NOT NULL AND trim("nota_bruta_idd", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("nota_bruta_idd", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("nota_bruta_idd", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'IDD' AS target, 'IDD_CONTINUO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "idd_continuo" IS NULL) AS raw_null, count(*) FILTER (WHERE "idd_continuo" IS NOT NULL AND trim("idd_continuo", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "idd_continuo" IS NOT NULL AND trim("idd_continuo", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("idd_continuo", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("idd_continuo", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM course_quality
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'ANO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_ANO" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_ANO" IS NOT NULL AND trim("NU_ANO", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_ANO" IS NOT NULL AND trim("NU_ANO", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_ANO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_ANO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_ANO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_COR_RACA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_COR_RACA" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_COR_RACA" IS NOT NULL AND trim("TP_COR_RACA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_COR_RACA" IS NOT NULL AND trim("TP_COR_RACA", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_COR_RACA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_COR_RACA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_COR_RACA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_NACIONALIDADE' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_NACIONALIDADE" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_NACIONALIDADE" IS NOT NULL AND trim("TP_NACIONALIDADE", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_NACIONALIDADE" IS NOT NULL AND trim("TP_NACIONALIDADE", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_NACIONALIDADE", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_NACIONALIDADE", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_NACIONALIDADE", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'SEMESTRE_CONCLUSAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_ST_CONCLUSAO" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_ST_CONCLUSAO" IS NOT NULL AND trim("TP_ST_CONCLUSAO", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_ST_CONCLUSAO" IS NOT NULL AND trim("TP_ST_CONCLUSAO", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_ST_CONCLUSAO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ST_CONCLUSAO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ST_CONCLUSAO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'ANO_CONCLUSAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_ANO_CONCLUIU" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_ANO_CONCLUIU" IS NOT NULL AND trim("TP_ANO_CONCLUIU", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_ANO_CONCLUIU" IS NOT NULL AND trim("TP_ANO_CONCLUIU", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_ANO_CONCLUIU", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ANO_CONCLUIU", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ANO_CONCLUIU", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'TIPO_ESCOLA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_ESCOLA" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_ESCOLA" IS NOT NULL AND trim("TP_ESCOLA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_ESCOLA" IS NOT NULL AND trim("TP_ESCOLA", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_ESCOLA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ESCOLA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ESCOLA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'TIPO_ENSINO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_ENSINO" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_ENSINO" IS NOT NULL AND trim("TP_ENSINO", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_ENSINO" IS NOT NULL AND trim("TP_ENSINO", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_ENSINO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_ENSINO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_ENSINO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'IN_TREINEIRO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "IN_TREINEIRO" IS NULL) AS raw_null, count(*) FILTER (WHERE "IN_TREINEIRO" IS NOT NULL AND trim("IN_TREINEIRO", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "IN_TREINEIRO" IS NOT NULL AND trim("IN_TREINEIRO", ' ') <> '' AND (CASE WHEN regexp_full_match("IN_TREINEIRO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("IN_TREINEIRO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("IN_TREINEIRO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_MUNICIPIO_ESCOLAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_MUNICIPIO_ESC" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_MUNICIPIO_ESC" IS NOT NULL AND trim("CO_MUNICIPIO_ESC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_MUNICIPIO_ESC" IS NOT NULL AND trim("CO_MUNICIPIO_ESC", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_MUNICIPIO_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_MUNICIPIO_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_MUNICIPIO_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_UF_ESCOLAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_UF_ESC" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_UF_ESC" IS NOT NULL AND trim("CO_UF_ESC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_UF_ESC" IS NOT NULL AND trim("CO_UF_ESC", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_UF_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_UF_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_UF_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_TIPO_DEPENDENCIA_ADM_ESCOLAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_DEPENDENCIA_ADM_ESC" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_DEPENDENCIA_ADM_ESC" IS NOT NULL AND trim("TP_DEPENDENCIA_ADM_ESC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_DEPENDENCIA_ADM_ESC" IS NOT NULL AND trim("TP_DEPENDENCIA_ADM_ESC", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_DEPENDENCIA_ADM_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_DEPENDENCIA_ADM_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_DEPENDENCIA_ADM_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_LOCALIZACAO_ESCOLAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_LOCALIZACAO_ESC" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_LOCALIZACAO_ESC" IS NOT NULL AND trim("TP_LOCALIZACAO_ESC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_LOCALIZACAO_ESC" IS NOT NULL AND trim("TP_LOCALIZACAO_ESC", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_LOCALIZACAO_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_LOCALIZACAO_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_LOCALIZACAO_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_SITUACAO_FUNCIONAMENTO_ESCOLAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_SIT_FUNC_ESC" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_SIT_FUNC_ESC" IS NOT NULL AND trim("TP_SIT_FUNC_ESC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_SIT_FUNC_ESC" IS NOT NULL AND trim("TP_SIT_FUNC_ESC", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_SIT_FUNC_ESC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_SIT_FUNC_ESC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_SIT_FUNC_ESC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_MUNICIPIO_PROVA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_MUNICIPIO_PROVA" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_MUNICIPIO_PROVA" IS NOT NULL AND trim("CO_MUNICIPIO_PROVA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_MUNICIPIO_PROVA" IS NOT NULL AND trim("CO_MUNICIPIO_PROVA", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_MUNICIPIO_PROVA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_MUNICIPIO_PROVA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_MUNICIPIO_PROVA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_UF_PROVA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_UF_PROVA" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_UF_PROVA" IS NOT NULL AND trim("CO_UF_PROVA", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_UF_PROVA" IS NOT NULL AND trim("CO_UF_PROVA", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_UF_PROVA", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_UF_PROVA", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_UF_PROVA", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_PRESENCA_PROVA_CIENCIA_NATUREZA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_PRESENCA_CN" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_PRESENCA_CN" IS NOT NULL AND trim("TP_PRESENCA_CN", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_PRESENCA_CN" IS NOT NULL AND trim("TP_PRESENCA_CN", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_PRESENCA_CN", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_CN", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_CN", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_PRESENCA_CIENCIAS_HUMANAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_PRESENCA_CH" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_PRESENCA_CH" IS NOT NULL AND trim("TP_PRESENCA_CH", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_PRESENCA_CH" IS NOT NULL AND trim("TP_PRESENCA_CH", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_PRESENCA_CH", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_CH", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_CH", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_PRESENCA_LINGUAGENS_CODIGOS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_PRESENCA_LC" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_PRESENCA_LC" IS NOT NULL AND trim("TP_PRESENCA_LC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_PRESENCA_LC" IS NOT NULL AND trim("TP_PRESENCA_LC", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_PRESENCA_LC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_LC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_LC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_PRESENCA_MATEMATICA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_PRESENCA_MT" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_PRESENCA_MT" IS NOT NULL AND trim("TP_PRESENCA_MT", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_PRESENCA_MT" IS NOT NULL AND trim("TP_PRESENCA_MT", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_PRESENCA_MT", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_PRESENCA_MT", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_PRESENCA_MT", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_TIPO_PROVA_CIENCIA_NATUREZA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_PROVA_CN" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_PROVA_CN" IS NOT NULL AND trim("CO_PROVA_CN", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_PROVA_CN" IS NOT NULL AND trim("CO_PROVA_CN", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_PROVA_CN", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_CN", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_CN", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_TIPO_PROVA_CIENCIAS_HUMANAS' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_PROVA_CH" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_PROVA_CH" IS NOT NULL AND trim("CO_PROVA_CH", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_PROVA_CH" IS NOT NULL AND trim("CO_PROVA_CH", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_PROVA_CH", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_CH", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_CH", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_TIPO_PROVA_LINGUAGENS_CODIGO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_PROVA_LC" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_PROVA_LC" IS NOT NULL AND trim("CO_PROVA_LC", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_PROVA_LC" IS NOT NULL AND trim("CO_PROVA_LC", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_PROVA_LC", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_LC", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_LC", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_TIPO_PROVA_MATEMATICA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO_PROVA_MT" IS NULL) AS raw_null, count(*) FILTER (WHERE "CO_PROVA_MT" IS NOT NULL AND trim("CO_PROVA_MT", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "CO_PROVA_MT" IS NOT NULL AND trim("CO_PROVA_MT", ' ') <> '' AND (CASE WHEN regexp_full_match("CO_PROVA_MT", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("CO_PROVA_MT", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("CO_PROVA_MT", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'COD_STATUS_REDACAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "TP_STATUS_REDACAO" IS NULL) AS raw_null, count(*) FILTER (WHERE "TP_STATUS_REDACAO" IS NOT NULL AND trim("TP_STATUS_REDACAO", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "TP_STATUS_REDACAO" IS NOT NULL AND trim("TP_STATUS_REDACAO", ' ') <> '' AND (CASE WHEN regexp_full_match("TP_STATUS_REDACAO", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("TP_STATUS_REDACAO", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("TP_STATUS_REDACAO", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'NOTA_COMPETENCIA_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_NOTA_COMP1" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_NOTA_COMP1" IS NOT NULL AND trim("NU_NOTA_COMP1", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_NOTA_COMP1" IS NOT NULL AND trim("NU_NOTA_COMP1", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_NOTA_COMP1", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_NOTA_COMP1", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_NOTA_COMP1", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'NOTA_COMPETENCIA_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_NOTA_COMP2" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_NOTA_COMP2" IS NOT NULL AND trim("NU_NOTA_COMP2", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_NOTA_COMP2" IS NOT NULL AND trim("NU_NOTA_COMP2", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_NOTA_COMP2", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_NOTA_COMP2", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_NOTA_COMP2", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'NOTA_COMPETENCIA_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_NOTA_COMP3" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_NOTA_COMP3" IS NOT NULL AND trim("NU_NOTA_COMP3", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_NOTA_COMP3" IS NOT NULL AND trim("NU_NOTA_COMP3", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_NOTA_COMP3", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_NOTA_COMP3", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_NOTA_COMP3", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'NOTA_COMPETENCIA_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_NOTA_COMP4" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_NOTA_COMP4" IS NOT NULL AND trim("NU_NOTA_COMP4", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_NOTA_COMP4" IS NOT NULL AND trim("NU_NOTA_COMP4", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_NOTA_COMP4", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_NOTA_COMP4", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_NOTA_COMP4", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ENEM_MICRODADOS' AS target, 'NOTA_COMPETENCIA_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NU_NOTA_COMP5" IS NULL) AS raw_null, count(*) FILTER (WHERE "NU_NOTA_COMP5" IS NOT NULL AND trim("NU_NOTA_COMP5", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "NU_NOTA_COMP5" IS NOT NULL AND trim("NU_NOTA_COMP5", ' ') <> '' AND (CASE WHEN regexp_full_match("NU_NOTA_COMP5", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("NU_NOTA_COMP5", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("NU_NOTA_COMP5", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM exam_candidates
UNION ALL
SELECT 'ROUTES_SPTRANS' AS target, 'ID_AGENCIA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "agency_id" IS NULL) AS raw_null, count(*) FILTER (WHERE "agency_id" IS NOT NULL AND trim("agency_id", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "agency_id" IS NOT NULL AND trim("agency_id", ' ') <> '' AND (CASE WHEN regexp_full_match("agency_id", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("agency_id", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("agency_id", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM transit_routes
UNION ALL
SELECT 'ROUTES_SPTRANS' AS target, 'TIPO_ROTA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "route_type" IS NULL) AS raw_null, count(*) FILTER (WHERE "route_type" IS NOT NULL AND trim("route_type", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "route_type" IS NOT NULL AND trim("route_type", ' ') <> '' AND (CASE WHEN regexp_full_match("route_type", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("route_type", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("route_type", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM transit_routes
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_fies' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_fies" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_fies" IS NOT NULL AND trim("id_fies", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_fies" IS NOT NULL AND trim("id_fies", ' ') <> '' AND (CASE WHEN regexp_full_match("id_fies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_fies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_fies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_uf_residencia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_uf_residencia" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_uf_residencia" IS NOT NULL AND trim("id_uf_residencia", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_uf_residencia" IS NOT NULL AND trim("id_uf_residencia", ' ') <> '' AND (CASE WHEN regexp_full_match("id_uf_residencia", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_uf_residencia", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_uf_residencia", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_municipio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_municipio" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_municipio" IS NOT NULL AND trim("id_municipio", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_municipio" IS NOT NULL AND trim("id_municipio", ' ') <> '' AND (CASE WHEN regexp_full_match("id_municipio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_municipio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_municipio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_etinia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_etinia" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_etinia" IS NOT NULL AND trim("id_etinia", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_etinia" IS NOT NULL AND trim("id_etinia", ' ') <> '' AND (CASE WHEN regexp_full_match("id_etinia", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_etinia", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_etinia", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_tipo_escola' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_tipo_escola" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_tipo_escola" IS NOT NULL AND trim("id_tipo_escola", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_tipo_escola" IS NOT NULL AND trim("id_tipo_escola", ' ') <> '' AND (CASE WHEN regexp_full_match("id_tipo_escola", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_tipo_escola", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_tipo_escola", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_intituicao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_intituicao" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_intituicao" IS NOT NULL AND trim("id_intituicao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_intituicao" IS NOT NULL AND trim("id_intituicao", ' ') <> '' AND (CASE WHEN regexp_full_match("id_intituicao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_intituicao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_intituicao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_organizacao_academica' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_organizacao_academica" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_organizacao_academica" IS NOT NULL AND trim("id_organizacao_academica", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_organizacao_academica" IS NOT NULL AND trim("id_organizacao_academica", ' ') <> '' AND (CASE WHEN regexp_full_match("id_organizacao_academica", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_organizacao_academica", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_organizacao_academica", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_municipio_intituicao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_municipio_intituicao" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_municipio_intituicao" IS NOT NULL AND trim("id_municipio_intituicao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_municipio_intituicao" IS NOT NULL AND trim("id_municipio_intituicao", ' ') <> '' AND (CASE WHEN regexp_full_match("id_municipio_intituicao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_municipio_intituicao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_municipio_intituicao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_uf_intituicao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_uf_intituicao" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_uf_intituicao" IS NOT NULL AND trim("id_uf_intituicao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_uf_intituicao" IS NOT NULL AND trim("id_uf_intituicao", ' ') <> '' AND (CASE WHEN regexp_full_match("id_uf_intituicao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_uf_intituicao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_uf_intituicao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_curso' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_curso" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_curso" IS NOT NULL AND trim("id_curso", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_curso" IS NOT NULL AND trim("id_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("id_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_turno' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_turno" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_turno" IS NOT NULL AND trim("id_turno", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_turno" IS NOT NULL AND trim("id_turno", ' ') <> '' AND (CASE WHEN regexp_full_match("id_turno", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_turno", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_turno", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_grau_curso' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_grau_curso" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_grau_curso" IS NOT NULL AND trim("id_grau_curso", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_grau_curso" IS NOT NULL AND trim("id_grau_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("id_grau_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_grau_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_grau_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'ano_processo_seletivo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano_processo_seletivo" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano_processo_seletivo" IS NOT NULL AND trim("ano_processo_seletivo", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano_processo_seletivo" IS NOT NULL AND trim("ano_processo_seletivo", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'qtde_membros_grupo_familiar' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "qtde_membros_grupo_familiar" IS NULL) AS raw_null, count(*) FILTER (WHERE "qtde_membros_grupo_familiar" IS NOT NULL AND trim("qtde_membros_grupo_familiar", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "qtde_membros_grupo_familiar" IS NOT NULL AND trim("qtde_membros_grupo_familiar", ' ') <> '' AND (CASE WHEN regexp_full_match("qtde_membros_grupo_familiar", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("qtde_membros_grupo_familiar", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("qtde_membros_grupo_familiar", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'renda_familiar_mensal_bruta' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NULL) AS raw_null, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NOT NULL AND trim("renda_familiar_mensal_bruta", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "renda_familiar_mensal_bruta" IS NOT NULL AND trim("renda_familiar_mensal_bruta", ' ') <> '' AND (CASE WHEN regexp_full_match("renda_familiar_mensal_bruta", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("renda_familiar_mensal_bruta", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'renda_mensal_bruta_per_capita' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NULL) AS raw_null, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NOT NULL AND trim("renda_mensal_bruta_per_capita", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "renda_mensal_bruta_per_capita" IS NOT NULL AND trim("renda_mensal_bruta_per_capita", ' ') <> '' AND (CASE WHEN regexp_full_match("renda_mensal_bruta_per_capita", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("renda_mensal_bruta_per_capita", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'media_nota_enem' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "media_nota_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "media_nota_enem" IS NOT NULL AND trim("media_nota_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "media_nota_enem" IS NOT NULL AND trim("media_nota_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("media_nota_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("media_nota_enem", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'ano_do_enem' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano_do_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano_do_enem" IS NOT NULL AND trim("ano_do_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano_do_enem" IS NOT NULL AND trim("ano_do_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_do_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'nota_redacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_redacao" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_redacao" IS NOT NULL AND trim("nota_redacao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_redacao" IS NOT NULL AND trim("nota_redacao", ' ') <> '' AND (CASE WHEN regexp_full_match("nota_redacao", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_redacao", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'nota_matematica_e_suas_tecnologias' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_matematica_e_suas_tecnologias" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_matematica_e_suas_tecnologias" IS NOT NULL AND trim("nota_matematica_e_suas_tecnologias", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_matematica_e_suas_tecnologias" IS NOT NULL AND trim("nota_matematica_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match("nota_matematica_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_matematica_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'nota_linguagens_e_codicos_e_suas_tecnologias' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_linguagens_e_codicos_e_suas_tecnologias" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_linguagens_e_codicos_e_suas_tecnologias" IS NOT NULL AND trim("nota_linguagens_e_codicos_e_suas_tecnologias", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_linguagens_e_codicos_e_suas_tecnologias" IS NOT NULL AND trim("nota_linguagens_e_codicos_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match("nota_linguagens_e_codicos_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_linguagens_e_codicos_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'nota_ciencia_natureza_e_suas_tecnologias' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_ciencia_natureza_e_suas_tecnologias" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_ciencia_natureza_e_suas_tecnologias" IS NOT NULL AND trim("nota_ciencia_natureza_e_suas_tecnologias", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_ciencia_natureza_e_suas_tecnologias" IS NOT NULL AND trim("nota_ciencia_natureza_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match("nota_ciencia_natureza_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_ciencia_natureza_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'nota_ciencia_humanas_e_suas_tecnologias' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nota_ciencia_humanas_e_suas_tecnologias" IS NULL) AS raw_null, count(*) FILTER (WHERE "nota_ciencia_humanas_e_suas_tecnologias" IS NOT NULL AND trim("nota_ciencia_humanas_e_suas_tecnologias", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nota_ciencia_humanas_e_suas_tecnologias" IS NOT NULL AND trim("nota_ciencia_humanas_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match("nota_ciencia_humanas_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_ciencia_humanas_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'id_situacao_inscricao_fies' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_situacao_inscricao_fies" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_situacao_inscricao_fies" IS NOT NULL AND trim("id_situacao_inscricao_fies", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_situacao_inscricao_fies" IS NOT NULL AND trim("id_situacao_inscricao_fies", ' ') <> '' AND (CASE WHEN regexp_full_match("id_situacao_inscricao_fies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_situacao_inscricao_fies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_situacao_inscricao_fies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'percentual_de_financiamento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "percentual_de_financiamento" IS NULL) AS raw_null, count(*) FILTER (WHERE "percentual_de_financiamento" IS NOT NULL AND trim("percentual_de_financiamento", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "percentual_de_financiamento" IS NOT NULL AND trim("percentual_de_financiamento", ' ') <> '' AND (CASE WHEN regexp_full_match("percentual_de_financiamento", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("percentual_de_financiamento", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_FIES' AS target, 'qtde_semestre_financiado' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NULL) AS raw_null, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NOT NULL AND trim("qtde_semestre_financiado", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "qtde_semestre_financiado" IS NOT NULL AND trim("qtde_semestre_financiado", ' ') <> '' AND (CASE WHEN regexp_full_match("qtde_semestre_financiado", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM loan_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_idd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_idd" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_idd" IS NOT NULL AND trim("id_idd", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_idd" IS NOT NULL AND trim("id_idd", ' ') <> '' AND (CASE WHEN regexp_full_match("id_idd", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_idd", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_idd", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_curso' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_curso" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_curso" IS NOT NULL AND trim("id_curso", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_curso" IS NOT NULL AND trim("id_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("id_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_codigo_intituicao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_codigo_intituicao" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_codigo_intituicao" IS NOT NULL AND trim("id_codigo_intituicao", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_codigo_intituicao" IS NOT NULL AND trim("id_codigo_intituicao", ' ') <> '' AND (CASE WHEN regexp_full_match("id_codigo_intituicao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_codigo_intituicao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_codigo_intituicao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_municipio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_municipio" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_municipio" IS NOT NULL AND trim("id_municipio", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_municipio" IS NOT NULL AND trim("id_municipio", ' ') <> '' AND (CASE WHEN regexp_full_match("id_municipio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_municipio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_municipio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_estado' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_estado" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_estado" IS NOT NULL AND trim("id_estado", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_estado" IS NOT NULL AND trim("id_estado", ' ') <> '' AND (CASE WHEN regexp_full_match("id_estado", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_estado", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_estado", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_organizacao_academica' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_organizacao_academica" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_organizacao_academica" IS NOT NULL AND trim("id_organizacao_academica", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_organizacao_academica" IS NOT NULL AND trim("id_organizacao_academica", ' ') <> '' AND (CASE WHEN regexp_full_match("id_organizacao_academica", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_organizacao_academica", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_organizacao_academica", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_categoria_administrativa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_categoria_administrativa" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_categoria_administrativa" IS NOT NULL AND trim("id_categoria_administrativa", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_categoria_administrativa" IS NOT NULL AND trim("id_categoria_administrativa", ' ') <> '' AND (CASE WHEN regexp_full_match("id_categoria_administrativa", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_categoria_administrativa", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_categoria_administrativa", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_grau_academico' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_grau_academico" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_grau_academico" IS NOT NULL AND trim("id_grau_academico", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_grau_academico" IS NOT NULL AND trim("id_grau_academico", ' ') <> '' AND (CASE WHEN regexp_full_match("id_grau_academico", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_grau_academico", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_grau_academico", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'id_modalidade_de_ensino' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id_modalidade_de_ensino" IS NULL) AS raw_null, count(*) FILTER (WHERE "id_modalidade_de_ensino" IS NOT NULL AND trim("id_modalidade_de_ensino", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "id_modalidade_de_ensino" IS NOT NULL AND trim("id_modalidade_de_ensino", ' ') <> '' AND (CASE WHEN regexp_full_match("id_modalidade_de_ensino", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_modalidade_de_ensino", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_modalidade_de_ensino", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'idd_continuo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "idd_continuo" IS NULL) AS raw_null, count(*) FILTER (WHERE "idd_continuo" IS NOT NULL AND trim("idd_continuo", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "idd_continuo" IS NOT NULL AND trim("idd_continuo", ' ') <> '' AND (CASE WHEN regexp_full_match("idd_continuo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("idd_continuo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("idd_continuo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'idd_faixa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "idd_faixa" IS NULL) AS raw_null, count(*) FILTER (WHERE "idd_faixa" IS NOT NULL AND trim("idd_faixa", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "idd_faixa" IS NOT NULL AND trim("idd_faixa", ' ') <> '' AND (CASE WHEN regexp_full_match(replace("idd_faixa", 'SC', ''), '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(replace("idd_faixa", 'SC', ''), '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(replace("idd_faixa", 'SC', ''), '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'ano' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ano" IS NULL) AS raw_null, count(*) FILTER (WHERE "ano" IS NOT NULL AND trim("ano", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "ano" IS NOT NULL AND trim("ano", ' ') <> '' AND (CASE WHEN regexp_full_match("ano", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'numero_concluintes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "numero_concluintes" IS NULL) AS raw_null, count(*) FILTER (WHERE "numero_concluintes" IS NOT NULL AND trim("numero_concluintes", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "numero_concluintes" IS NOT NULL AND trim("numero_concluintes", ' ') <> '' AND (CASE WHEN regexp_full_match("numero_concluintes", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("numero_concluintes", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("numero_concluintes", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'numero_participantes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "numero_participantes" IS NULL) AS raw_null, count(*) FILTER (WHERE "numero_participantes" IS NOT NULL AND trim("numero_participantes", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "numero_participantes" IS NOT NULL AND trim("numero_participantes", ' ') <> '' AND (CASE WHEN regexp_full_match("numero_participantes", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("numero_participantes", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("numero_participantes", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'numero_participantes_nota_enem' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "numero_participantes_nota_enem" IS NULL) AS raw_null, count(*) FILTER (WHERE "numero_participantes_nota_enem" IS NOT NULL AND trim("numero_participantes_nota_enem", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "numero_participantes_nota_enem" IS NOT NULL AND trim("numero_participantes_nota_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("numero_participantes_nota_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("numero_participantes_nota_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("numero_participantes_nota_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'proporcao_concluintes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "proporcao_concluintes" IS NULL) AS raw_null, count(*) FILTER (WHERE "proporcao_concluintes" IS NOT NULL AND trim("proporcao_concluintes", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "proporcao_concluintes" IS NOT NULL AND trim("proporcao_concluintes", ' ') <> '' AND (CASE WHEN regexp_full_match("proporcao_concluintes", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("proporcao_concluintes", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM quality_fact_rows
UNION ALL
SELECT 'FAT_IDD' AS target, 'numero_bruto_idd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "nome_bruta_idd" IS NULL) AS raw_null, count(*) FILTER (WHERE "nome_bruta_idd" IS NOT NULL AND trim("nome_bruta_idd", ' ') = '') AS raw_blank, count(*) FILTER (WHERE "nome_bruta_idd" IS NOT NULL AND trim("nome_bruta_idd", ' ') <> '' AND (CASE WHEN regexp_full_match("nome_bruta_idd", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nome_bruta_idd", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL) AS rejected FROM quality_fact_rows
