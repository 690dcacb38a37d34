-- Exam-item rows with the run-date stamp.
SELECT *, '15/03/2024' AS "DATA_PROCESSAMENTO" FROM exam_items
