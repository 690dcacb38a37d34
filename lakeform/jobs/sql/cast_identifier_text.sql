-- Exam registration numbers, raw and trimmed.
SELECT source_key, line_no, 'NUMERO_INSCRICAO' AS column_name, "NU_INSCRICAO" AS raw, CAST(trim("NU_INSCRICAO", ' ') AS VARCHAR) AS value FROM exam_candidates
