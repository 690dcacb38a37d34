-- Reference result of weather_daily_summary over the raw tables.
WITH readings AS (
  SELECT split_part(source_key, '_', 4) AS station,
    coalesce(try_strptime(trim(data, ' '), '%Y/%m/%d'), try_strptime(trim(data, ' '), '%Y-%m-%d'))::DATE AS day,
    CASE WHEN regexp_full_match(substr(trim(hora_utc, ' '), 1, 2), '[0-9]{2}') THEN CAST(substr(trim(hora_utc, ' '), 1, 2) AS INTEGER) END AS hour,
    line_no, nullif((CASE WHEN regexp_full_match(replace(trim(precipitacao_total_horario_mm, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(precipitacao_total_horario_mm, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m0, nullif((CASE WHEN regexp_full_match(replace(trim(pressao_atmosferica_ao_nivel_da_estacao_horaria_mb, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(pressao_atmosferica_ao_nivel_da_estacao_horaria_mb, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m1, nullif((CASE WHEN regexp_full_match(replace(trim(pressao_atmosferica_max_na_hora_ant_aut_mb, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(pressao_atmosferica_max_na_hora_ant_aut_mb, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m2, nullif((CASE WHEN regexp_full_match(replace(trim(pressao_atmosferica_min_na_hora_ant_aut_mb, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(pressao_atmosferica_min_na_hora_ant_aut_mb, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m3, nullif((CASE WHEN regexp_full_match(replace(trim(radiacao_global_kj_m2, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(radiacao_global_kj_m2, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m4, nullif((CASE WHEN regexp_full_match(replace(trim(temperatura_do_ponto_de_orvalho_c, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(temperatura_do_ponto_de_orvalho_c, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m5, nullif((CASE WHEN regexp_full_match(replace(trim(temperatura_maxima_na_hora_ant_aut_c, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(temperatura_maxima_na_hora_ant_aut_c, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m6, nullif((CASE WHEN regexp_full_match(replace(trim(temperatura_minima_na_hora_ant_aut_c, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(temperatura_minima_na_hora_ant_aut_c, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m7, nullif((CASE WHEN regexp_full_match(replace(trim(temperatura_orvalho_max_na_hora_ant_aut_c, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(temperatura_orvalho_max_na_hora_ant_aut_c, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m8, nullif((CASE WHEN regexp_full_match(replace(trim(umidade_rel_max_na_hora_ant_aut, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(umidade_rel_max_na_hora_ant_aut, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m9, nullif((CASE WHEN regexp_full_match(replace(trim(umidade_rel_min_na_hora_ant_aut, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(umidade_rel_min_na_hora_ant_aut, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m10, nullif((CASE WHEN regexp_full_match(replace(trim(umidade_relativa_do_ar_horaria, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(umidade_relativa_do_ar_horaria, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m11, nullif((CASE WHEN regexp_full_match(replace(trim(vento_direcao_horaria_gr_gr, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(vento_direcao_horaria_gr_gr, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m12, nullif((CASE WHEN regexp_full_match(replace(trim(vento_rajada_maxima_m_s, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(vento_rajada_maxima_m_s, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m13, nullif((CASE WHEN regexp_full_match(replace(trim(vento_velocidade_horaria_m_s, ' '), ',', '.'), '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(replace(trim(vento_velocidade_horaria_m_s, ' '), ',', '.'), '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END), -9999.0) AS m14
  FROM weather_readings
),
hourly AS (
  SELECT station, day, hour, count(*) AS nrows, arg_max_null(m0, line_no) AS m0, arg_max_null(m1, line_no) AS m1, arg_max_null(m2, line_no) AS m2, arg_max_null(m3, line_no) AS m3, arg_max_null(m4, line_no) AS m4, arg_max_null(m5, line_no) AS m5, arg_max_null(m6, line_no) AS m6, arg_max_null(m7, line_no) AS m7, arg_max_null(m8, line_no) AS m8, arg_max_null(m9, line_no) AS m9, arg_max_null(m10, line_no) AS m10, arg_max_null(m11, line_no) AS m11, arg_max_null(m12, line_no) AS m12, arg_max_null(m13, line_no) AS m13, arg_max_null(m14, line_no) AS m14
  FROM readings WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY station, day, hour
)
SELECT station, day, CAST(count(*) AS INTEGER) AS hours, sum(m0) AS rain_mm, max(m6) AS temp_max, min(m7) AS temp_min, avg(m11) AS humidity_mean FROM hourly GROUP BY 1, 2
