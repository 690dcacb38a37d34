-- Reference result of quarantine_bad_loans over the raw tables.
WITH f AS (SELECT source_key, line_no, list_filter([CASE WHEN "ano_do_processo_seletivo" IS NOT NULL AND trim("ano_do_processo_seletivo", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'ANO_PROCESSO_SELETIVO' END, CASE WHEN "semestre_do_processo_seletivo" IS NOT NULL AND trim("semestre_do_processo_seletivo", ' ') <> '' AND (CASE WHEN regexp_full_match("semestre_do_processo_seletivo", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("semestre_do_processo_seletivo", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'SEMESTRE_PROCESSO_SELETIVO' END, CASE WHEN "id_do_estudante" IS NOT NULL AND trim("id_do_estudante", ' ') <> '' AND (CASE WHEN regexp_full_match("id_do_estudante", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("id_do_estudante", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'ID_DO_ESTUDANTE' END, CASE WHEN "ano_conclusao_ensino_medio" IS NOT NULL AND trim("ano_conclusao_ensino_medio", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_conclusao_ensino_medio", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_conclusao_ensino_medio", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'ANO_CONCLUSAO_ENSINO_MEDIO' END, CASE WHEN "no_de_membros_grupo_familiar" IS NOT NULL AND trim("no_de_membros_grupo_familiar", ' ') <> '' AND (CASE WHEN regexp_full_match("no_de_membros_grupo_familiar", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("no_de_membros_grupo_familiar", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'QTDE_MEMBROS_GRUPO_FAMILIAR' END, CASE WHEN "renda_familiar_mensal_bruta" IS NOT NULL AND trim("renda_familiar_mensal_bruta", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'RENDA_FAMILIAR_MENSAL_BRUTA' END, CASE WHEN "renda_mensal_bruta_per_capita" IS NOT NULL AND trim("renda_mensal_bruta_per_capita", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'RENDA_MENSAL_BRUTA_PER_CAPITA' END, CASE WHEN "cod_microrregiao" IS NOT NULL AND trim("cod_microrregiao", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_microrregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_microrregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_MICROREGIAO' END, CASE WHEN "cod_mesorregiao" IS NOT NULL AND trim("cod_mesorregiao", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_mesorregiao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_mesorregiao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_MESORREGIAO' END, CASE WHEN "conceito_de_curso_do_gp" IS NOT NULL AND trim("conceito_de_curso_do_gp", ' ') <> '' AND (CASE WHEN regexp_full_match("conceito_de_curso_do_gp", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito_de_curso_do_gp", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'CONCEITO_CURSO_DO_GP' END, CASE WHEN "cod_do_grupo_de_preferencia" IS NOT NULL AND trim("cod_do_grupo_de_preferencia", ' ') <> '' AND (CASE WHEN regexp_full_match("cod_do_grupo_de_preferencia", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("cod_do_grupo_de_preferencia", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_GRUPO_PREFERENCIA' END, CASE WHEN "nota_corte_grupo_preferencia" IS NOT NULL AND trim("nota_corte_grupo_preferencia", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'NOTA_CORTE_GRUPO_PREFERENCIA' END, CASE WHEN "opcoes_de_cursos_da_inscricao" IS NOT NULL AND trim("opcoes_de_cursos_da_inscricao", ' ') <> '' AND (CASE WHEN regexp_full_match("opcoes_de_cursos_da_inscricao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("opcoes_de_cursos_da_inscricao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'OPCOES_CURSOS_DA_INSCRICAO' END, CASE WHEN "codigo_e_mec_da_mantenedora" IS NOT NULL AND trim("codigo_e_mec_da_mantenedora", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_e_mec_da_mantenedora", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_mantenedora", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_EMEC_MANTENEDORA' END, CASE WHEN "codigo_e_mec_da_ies" IS NOT NULL AND trim("codigo_e_mec_da_ies", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_e_mec_da_ies", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_e_mec_da_ies", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_EMEC_DA_IES' END, CASE WHEN "codigo_do_local_de_oferta" IS NOT NULL AND trim("codigo_do_local_de_oferta", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_local_de_oferta", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_local_de_oferta", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_LOCAL_DE_OFERTA' END, CASE WHEN "codigo_do_curso" IS NOT NULL AND trim("codigo_do_curso", ' ') <> '' AND (CASE WHEN regexp_full_match("codigo_do_curso", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("codigo_do_curso", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_CURSO' END, CASE WHEN "conceito" IS NOT NULL AND trim("conceito", ' ') <> '' AND (CASE WHEN regexp_full_match("conceito", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("conceito", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("conceito", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'COD_CONCEITO' END, CASE WHEN "media_nota_enem" IS NOT NULL AND trim("media_nota_enem", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("media_nota_enem", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("media_nota_enem", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'MEDIA_NOTA_ENEM' END, CASE WHEN "ano_do_enem" IS NOT NULL AND trim("ano_do_enem", ' ') <> '' AND (CASE WHEN regexp_full_match("ano_do_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("ano_do_enem", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'ANO_DO_ENEM' END, CASE WHEN "redacao" IS NOT NULL AND trim("redacao", ' ') <> '' AND (CASE WHEN regexp_full_match("redacao", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("redacao", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("redacao", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'NOTA_REDACAO' END, CASE WHEN "matematica_e_suas_tecnologias" IS NOT NULL AND trim("matematica_e_suas_tecnologias", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'NOTA_MATEMATICA_E_SUAS_TECNOLOGIAS' END, CASE WHEN "linguagens_codigos_e_suas_tec" IS NOT NULL AND trim("linguagens_codigos_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'NOTA_LINGUAGENS_E_CODICOS_E_SUAS_TECNOLOGIAS' END, CASE WHEN "ciencias_natureza_e_suas_tec" IS NOT NULL AND trim("ciencias_natureza_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'NOTA_CIENCIA_NATUREZA_E_SUAS_TECNOLOGIAS' END, CASE WHEN "ciencias_humanas_e_suas_tec" IS NOT NULL AND trim("ciencias_humanas_e_suas_tec", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'NOTA_CIENCIA_HUMANAS_E_SUAS_TECNOLOGIAS' END, CASE WHEN "percentual_de_financiamento" IS NOT NULL AND trim("percentual_de_financiamento", ' ') <> '' AND (CASE WHEN regexp_full_match(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'PERCENTUAL_DE_FINANCIAMENTO' END, CASE WHEN "qtde_semestre_financiado" IS NOT NULL AND trim("qtde_semestre_financiado", ' ') <> '' AND (CASE WHEN regexp_full_match("qtde_semestre_financiado", '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract("qtde_semestre_financiado", '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS BIGINT) END) IS NULL THEN 'QTDE_SEMESTRE_FINANCIADO' END], lambda x: x IS NOT NULL) AS failed FROM loan_applications)
SELECT * FROM f WHERE len(failed) > 0
