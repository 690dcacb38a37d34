-- Weather measures, raw and repaired.
SELECT source_key, line_no, 'HORA_UTC' AS column_name, "hora_utc" AS raw, CAST(replace(trim("hora_utc", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'PRECIPTACAO_TOTAL' AS column_name, "precipitacao_total_horario_mm" AS raw, CAST(replace(trim("precipitacao_total_horario_mm", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'PRESSAO_ATMOSFERICA_NIVEL_ESTACAO' AS column_name, "pressao_atmosferica_ao_nivel_da_estacao_horaria_mb" AS raw, CAST(replace(trim("pressao_atmosferica_ao_nivel_da_estacao_horaria_mb", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'PRESSAO_ATMOSFERICA_MAX' AS column_name, "pressao_atmosferica_max_na_hora_ant_aut_mb" AS raw, CAST(replace(trim("pressao_atmosferica_max_na_hora_ant_aut_mb", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'PRESSAO_ATMOSFERICA_MIN' AS column_name, "pressao_atmosferica_min_na_hora_ant_aut_mb" AS raw, CAST(replace(trim("pressao_atmosferica_min_na_hora_ant_aut_mb", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'RADIACAO_GLOBAL' AS column_name, "radiacao_global_kj_m2" AS raw, CAST(replace(trim("radiacao_global_kj_m2", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'TEMPERATURA_PONTO_ORVALHO' AS column_name, "temperatura_do_ponto_de_orvalho_c" AS raw, CAST(replace(trim("temperatura_do_ponto_de_orvalho_c", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'TEMPERATURA_MAX' AS column_name, "temperatura_maxima_na_hora_ant_aut_c" AS raw, CAST(replace(trim("temperatura_maxima_na_hora_ant_aut_c", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'TEMPERATURA_MIN' AS column_name, "temperatura_minima_na_hora_ant_aut_c" AS raw, CAST(replace(trim("temperatura_minima_na_hora_ant_aut_c", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'TEMPERATURA_ORVALHO_MAX' AS column_name, "temperatura_orvalho_max_na_hora_ant_aut_c" AS raw, CAST(replace(trim("temperatura_orvalho_max_na_hora_ant_aut_c", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'VENTO_REJADA_MAXIMA' AS column_name, "vento_rajada_maxima_m_s" AS raw, CAST(replace(trim("vento_rajada_maxima_m_s", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
UNION ALL
SELECT source_key, line_no, 'VELOCIDADE_VENTO' AS column_name, "vento_velocidade_horaria_m_s" AS raw, CAST(replace(trim("vento_velocidade_horaria_m_s", ' '), ',', '.') AS VARCHAR) AS value FROM weather_readings
