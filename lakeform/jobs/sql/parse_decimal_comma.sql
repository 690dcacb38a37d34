-- Loan decimal-comma fields, raw and as doubles.
SELECT source_key, line_no, 'RENDA_FAMILIAR_MENSAL_BRUTA' AS column_name, "renda_familiar_mensal_bruta" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_familiar_mensal_bruta", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'RENDA_MENSAL_BRUTA_PER_CAPITA' AS column_name, "renda_mensal_bruta_per_capita" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("renda_mensal_bruta_per_capita", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_CORTE_GRUPO_PREFERENCIA' AS column_name, "nota_corte_grupo_preferencia" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("nota_corte_grupo_preferencia", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'MEDIA_NOTA_ENEM' AS column_name, "media_nota_enem" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("media_nota_enem", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("media_nota_enem", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_MATEMATICA_E_SUAS_TECNOLOGIAS' AS column_name, "matematica_e_suas_tecnologias" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("matematica_e_suas_tecnologias", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_LINGUAGENS_E_CODICOS_E_SUAS_TECNOLOGIAS' AS column_name, "linguagens_codigos_e_suas_tec" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("linguagens_codigos_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_CIENCIA_NATUREZA_E_SUAS_TECNOLOGIAS' AS column_name, "ciencias_natureza_e_suas_tec" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_natureza_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'NOTA_CIENCIA_HUMANAS_E_SUAS_TECNOLOGIAS' AS column_name, "ciencias_humanas_e_suas_tec" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("ciencias_humanas_e_suas_tec", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
UNION ALL
SELECT source_key, line_no, 'PERCENTUAL_DE_FINANCIAMENTO' AS column_name, "percentual_de_financiamento" AS raw, CAST(CASE WHEN regexp_full_match(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim("percentual_de_financiamento", ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_applications
