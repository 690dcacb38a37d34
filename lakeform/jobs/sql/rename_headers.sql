-- Loan columns under their published names.
SELECT source_key, line_no, "ano_do_processo_seletivo" AS "ANO_PROCESSO_SELETIVO", "semestre_do_processo_seletivo" AS "SEMESTRE_PROCESSO_SELETIVO", "id_do_estudante" AS "ID_DO_ESTUDANTE", "sexo" AS "SEXO_DO_ESTUDANTE", "data_de_nascimento" AS "DATA_NASCIMENTO", "uf_de_residencia" AS "UF_RESIDENCIA", "municipio_de_residencia" AS "MUNICIPIO_RESIDENCIA", "etnia_cor" AS "ETNIA_COR", "pessoa_com_deficiencia" AS "PESSOAL_COM_DEFICIENCIA", "tipo_de_escola_no_ensino_medio" AS "TIPO_ESCOLA_ENSINO_MEDIO", "ano_conclusao_ensino_medio" AS "ANO_CONCLUSAO_ENSINO_MEDIO", "concluiu_curso_superior" AS "IS_CONCLUIU_CURSO_SUPERIOR", "professor_rede_publica_ensino" AS "IS_PROFESSOR_REDE_PUBLICA_ENSINO", "no_de_membros_grupo_familiar" AS "QTDE_MEMBROS_GRUPO_FAMILIAR", "renda_familiar_mensal_bruta" AS "RENDA_FAMILIAR_MENSAL_BRUTA", "renda_mensal_bruta_per_capita" AS "RENDA_MENSAL_BRUTA_PER_CAPITA", "regiao_grupo_de_preferencia" AS "REGIAO_GRUPO_DE_PREFERENCIA", "uf" AS "UF", "cod_microrregiao" AS "COD_MICROREGIAO", "microrregiao" AS "MICROREGIAO", "cod_mesorregiao" AS "COD_MESORREGIAO", "mesorregiao" AS "MESORREGIAO", "conceito_de_curso_do_gp" AS "CONCEITO_CURSO_DO_GP", "area_do_conhecimento" AS "AREA_CONHECIMENTO", "subarea_do_conhecimento" AS "SUBAREA_CONHECIMENTO", "cod_do_grupo_de_preferencia" AS "COD_GRUPO_PREFERENCIA", "nota_corte_grupo_preferencia" AS "NOTA_CORTE_GRUPO_PREFERENCIA", "opcoes_de_cursos_da_inscricao" AS "OPCOES_CURSOS_DA_INSCRICAO", "nome_mantenedora" AS "NOME_MANTENEDORA", "natureza_juridica_mantenedora" AS "NATUREZA_JURIDICA_MANTENEDORA", "cnpj_da_mantenedora" AS "CNPJ_MANTENEDORA", "codigo_e_mec_da_mantenedora" AS "COD_EMEC_MANTENEDORA", "nome_da_ies" AS "NOME_DA_IES", "codigo_e_mec_da_ies" AS "COD_EMEC_DA_IES", "organizacao_academica_da_ies" AS "ORGANIZACAO_ACADEMICA_DA_IES", "municipio_da_ies" AS "MUNICIPIO_DA_IES", "uf_da_ies" AS "UF_DA_IES", "nome_do_local_de_oferta" AS "NOME_DO_LOCAL_DE_OFERTA", "codigo_do_local_de_oferta" AS "COD_LOCAL_DE_OFERTA", "municipio_do_local_de_oferta" AS "MUNICIPIO_DO_LOCAL_DE_OFERTA", "uf_do_local_de_oferta" AS "UF_DO_LOCAL_DE_OFERTA", "codigo_do_curso" AS "COD_CURSO", "nome_do_curso" AS "NOME_CURSO", "turno" AS "TURNO_CURSO", "grau" AS "GRAU_CURSO", "conceito" AS "COD_CONCEITO", "media_nota_enem" AS "MEDIA_NOTA_ENEM", "ano_do_enem" AS "ANO_DO_ENEM", "redacao" AS "NOTA_REDACAO", "matematica_e_suas_tecnologias" AS "NOTA_MATEMATICA_E_SUAS_TECNOLOGIAS", "linguagens_codigos_e_suas_tec" AS "NOTA_LINGUAGENS_E_CODICOS_E_SUAS_TECNOLOGIAS", "ciencias_natureza_e_suas_tec" AS "NOTA_CIENCIA_NATUREZA_E_SUAS_TECNOLOGIAS", "ciencias_humanas_e_suas_tec" AS "NOTA_CIENCIA_HUMANAS_E_SUAS_TECNOLOGIAS", "situacao_inscricao_fies" AS "SITUACAO_INSCRICAO_FIES", "percentual_de_financiamento" AS "PERCENTUAL_DE_FINANCIAMENTO", "semestre_do_financiamento" AS "SEMESTRE_DO_FINANCIAMENTO", "qtde_semestre_financiado" AS "QTDE_SEMESTRE_FINANCIADO" FROM loan_applications
