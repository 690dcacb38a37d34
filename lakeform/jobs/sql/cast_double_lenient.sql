-- Loan-fact dot-decimal fields, raw and cast.
SELECT source_key, line_no, 'renda_familiar_mensal_bruta' AS column_name, "renda_familiar_mensal_bruta" AS raw, CAST(CASE WHEN regexp_full_match("renda_familiar_mensal_bruta", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("renda_familiar_mensal_bruta", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'renda_mensal_bruta_per_capita' AS column_name, "renda_mensal_bruta_per_capita" AS raw, CAST(CASE WHEN regexp_full_match("renda_mensal_bruta_per_capita", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("renda_mensal_bruta_per_capita", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'media_nota_enem' AS column_name, "media_nota_enem" AS raw, CAST(CASE WHEN regexp_full_match("media_nota_enem", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("media_nota_enem", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'nota_redacao' AS column_name, "nota_redacao" AS raw, CAST(CASE WHEN regexp_full_match("nota_redacao", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_redacao", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'nota_matematica_e_suas_tecnologias' AS column_name, "nota_matematica_e_suas_tecnologias" AS raw, CAST(CASE WHEN regexp_full_match("nota_matematica_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_matematica_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'nota_linguagens_e_codicos_e_suas_tecnologias' AS column_name, "nota_linguagens_e_codicos_e_suas_tecnologias" AS raw, CAST(CASE WHEN regexp_full_match("nota_linguagens_e_codicos_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_linguagens_e_codicos_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'nota_ciencia_natureza_e_suas_tecnologias' AS column_name, "nota_ciencia_natureza_e_suas_tecnologias" AS raw, CAST(CASE WHEN regexp_full_match("nota_ciencia_natureza_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_ciencia_natureza_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'nota_ciencia_humanas_e_suas_tecnologias' AS column_name, "nota_ciencia_humanas_e_suas_tecnologias" AS raw, CAST(CASE WHEN regexp_full_match("nota_ciencia_humanas_e_suas_tecnologias", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("nota_ciencia_humanas_e_suas_tecnologias", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
UNION ALL
SELECT source_key, line_no, 'percentual_de_financiamento' AS column_name, "percentual_de_financiamento" AS raw, CAST(CASE WHEN regexp_full_match("percentual_de_financiamento", '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace("percentual_de_financiamento", '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS DOUBLE) AS value FROM loan_fact_rows
