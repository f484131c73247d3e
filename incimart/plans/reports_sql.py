"""Reference SQL (DuckDB dialect) for the reports over the stored mart.

Each constant states in plain SQL what the matching function of
:mod:`incimart.plans.reports` returns; the test suite compares the two.
"""

TOP_STATES_SQL = """
SELECT estado,
       CAST(sum(total_emergencias) AS BIGINT) AS emergencias_totales,
       CAST(sum(total_delitos) AS BIGINT) AS total_delitos,
       CAST(sum(total_accidentes) AS BIGINT) AS total_accidentes
FROM emergency_mart
GROUP BY estado
ORDER BY emergencias_totales DESC NULLS FIRST, estado
LIMIT 10
"""

MONTHLY_STATE_TREND_SQL = """
SELECT estado,
       CAST(EXTRACT(YEAR FROM CAST(fecha AS DATE)) AS INTEGER) AS anio,
       CAST(EXTRACT(MONTH FROM CAST(fecha AS DATE)) AS INTEGER) AS mes,
       CAST(sum(total_emergencias) AS BIGINT) AS emergencias_mes
FROM emergency_mart
GROUP BY estado, anio, mes
ORDER BY anio, mes, emergencias_mes DESC, estado
"""

# The literal self-join of the report: every row paired with every row of
# the same (estado, fecha).
CRIMES_VS_ACCIDENTS_BY_STATE_SQL = """
SELECT a.estado,
       CAST(sum(a.total_delitos) AS BIGINT) AS total_delitos_estado,
       CAST(sum(b.total_accidentes) AS BIGINT) AS total_accidentes_estado,
       CAST(sum(a.total_delitos) + sum(b.total_accidentes) AS BIGINT) AS gran_total_emergencias
FROM emergency_mart AS a
JOIN emergency_mart AS b ON a.estado = b.estado AND a.fecha = b.fecha
GROUP BY a.estado
ORDER BY gran_total_emergencias DESC, a.estado
"""

LOAD_CHECK_TOP5_SQL = """
SELECT estado, CAST(sum(total_emergencias) AS BIGINT) AS total
FROM emergency_mart GROUP BY estado ORDER BY total DESC, estado LIMIT 5
"""

MART_RECORD_COUNT_SQL = "SELECT count(*) AS total_registros FROM emergency_mart"

EXECUTIVE_SUMMARY_SQL = """
WITH per_state AS (
    SELECT estado, CAST(sum(total_emergencias) AS BIGINT) AS t FROM emergency_mart GROUP BY estado
),
hi AS (SELECT estado, t FROM per_state ORDER BY t DESC, estado LIMIT 1),
lo AS (SELECT estado, t FROM per_state ORDER BY t ASC, estado LIMIT 1)
SELECT count(*) AS total_registros,
       count(DISTINCT m.estado) AS estados,
       min(m.fecha) AS fecha_inicio, max(m.fecha) AS fecha_fin,
       (SELECT estado FROM hi) AS estado_max, (SELECT t FROM hi) AS total_max,
       (SELECT estado FROM lo) AS estado_min, (SELECT t FROM lo) AS total_min,
       CAST(sum(m.total_delitos) AS BIGINT) AS total_delitos,
       CAST(sum(m.total_accidentes) AS BIGINT) AS total_accidentes,
       CAST(sum(m.total_emergencias) AS BIGINT) AS total_emergencias
FROM emergency_mart m
"""

PEAK_DAYS_NATIONAL_SQL = """
SELECT fecha, CAST(sum(total_emergencias) AS BIGINT) AS total, count(DISTINCT estado) AS estados
FROM emergency_mart GROUP BY fecha ORDER BY total DESC, fecha LIMIT 20
"""

PEAK_DAYS_BY_STATE_SQL = """
WITH d AS (SELECT estado, fecha, CAST(sum(total_emergencias) AS BIGINT) AS total
           FROM emergency_mart GROUP BY estado, fecha),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY estado ORDER BY total DESC, fecha) AS INTEGER) AS rango FROM d)
SELECT estado, rango, fecha, total FROM r WHERE rango <= 3
"""

STATE_SHARE_OF_NATIONAL_SQL = """
SELECT estado,
       CAST(sum(total_emergencias) AS BIGINT) AS total,
       sum(total_emergencias) / (SELECT sum(total_emergencias) FROM emergency_mart) AS participacion,
       sum(total_delitos) / (SELECT sum(total_delitos) FROM emergency_mart) AS participacion_delitos,
       sum(total_accidentes) / (SELECT sum(total_accidentes) FROM emergency_mart) AS participacion_accidentes
FROM emergency_mart GROUP BY estado
"""

ROLLING_7DAY_STATE_EMERGENCIES_SQL = """
WITH d AS (SELECT estado, fecha, CAST(sum(total_emergencias) AS BIGINT) AS total_dia
           FROM emergency_mart GROUP BY estado, fecha)
SELECT x.estado, x.fecha, x.total_dia,
       CAST(sum(y.total_dia) AS BIGINT) AS suma_7d, CAST(count(*) AS INTEGER) AS dias_7d
FROM d x JOIN d y ON x.estado = y.estado AND y.fecha BETWEEN x.fecha - INTERVAL 6 DAY AND x.fecha
GROUP BY x.estado, x.fecha, x.total_dia
"""

MONTH_OVER_MONTH_STATE_CHANGE_SQL = """
WITH m AS (
    SELECT estado, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
           CAST(sum(total_emergencias) AS BIGINT) AS emergencias_mes
    FROM emergency_mart GROUP BY ALL
)
SELECT a.estado, a.anio, a.mes, a.emergencias_mes, b.emergencias_mes AS previo,
       a.emergencias_mes - b.emergencias_mes AS cambio,
       CASE WHEN b.emergencias_mes <> 0
            THEN (a.emergencias_mes - b.emergencias_mes) / b.emergencias_mes END AS cambio_pct
FROM m a LEFT JOIN m b
  ON a.estado = b.estado AND a.anio * 12 + a.mes - 1 = b.anio * 12 + b.mes
"""

YEAR_OVER_YEAR_STATE_CHANGE_SQL = """
WITH y AS (
    SELECT estado,
           CAST(coalesce(sum(total_emergencias) FILTER (WHERE year(fecha) = 2023), 0) AS BIGINT) AS total_2023,
           CAST(coalesce(sum(total_emergencias) FILTER (WHERE year(fecha) = 2024), 0) AS BIGINT) AS total_2024
    FROM emergency_mart GROUP BY estado
)
SELECT *, CASE WHEN total_2023 <> 0 THEN (total_2024 - total_2023) / total_2023 END AS cambio_pct FROM y
"""

STATE_MONTHLY_RANK_SQL = """
WITH m AS (
    SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, estado,
           CAST(sum(total_emergencias) AS BIGINT) AS emergencias_mes
    FROM emergency_mart GROUP BY ALL
)
SELECT a.anio, a.mes, a.estado, a.emergencias_mes,
       CAST(1 + (SELECT count(*) FROM m b WHERE b.anio = a.anio AND b.mes = a.mes
                 AND b.emergencias_mes > a.emergencias_mes) AS INTEGER) AS rango
FROM m a
"""

CUMULATIVE_STATE_TOTALS_SQL = """
WITH d AS (SELECT estado, fecha, CAST(sum(total_emergencias) AS BIGINT) AS total_dia
           FROM emergency_mart GROUP BY estado, fecha)
SELECT x.estado, x.fecha, x.total_dia, CAST(sum(y.total_dia) AS BIGINT) AS acumulado_anio
FROM d x JOIN d y ON x.estado = y.estado AND year(y.fecha) = year(x.fecha) AND y.fecha <= x.fecha
GROUP BY x.estado, x.fecha, x.total_dia
"""

WEEKDAY_PROFILE_BY_STATE_SQL = """
SELECT estado, CAST(isodow(fecha) AS INTEGER) AS dia_semana,
       count(DISTINCT fecha) AS dias, CAST(sum(total_emergencias) AS BIGINT) AS total,
       sum(total_emergencias) / count(DISTINCT fecha) AS promedio
FROM emergency_mart GROUP BY ALL
"""

MART_GAP_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS fecha FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT c.estado, days.fecha
FROM state_catalog c, days
WHERE NOT EXISTS (SELECT 1 FROM emergency_mart m WHERE m.estado = c.estado AND m.fecha = days.fecha)
"""

DAILY_ANOMALIES_ZSCORE_SQL = """
WITH d AS (SELECT estado, fecha, CAST(sum(total_emergencias) AS BIGINT) AS total
           FROM emergency_mart GROUP BY estado, fecha),
s AS (SELECT estado, avg(total) AS media, stddev_pop(total) AS desviacion FROM d GROUP BY estado)
SELECT d.estado, d.fecha, d.total, s.media, s.desviacion, (d.total - s.media) / s.desviacion AS z
FROM d JOIN s USING (estado)
WHERE s.desviacion > 0 AND (d.total - s.media) / s.desviacion > 3
"""

CRIME_ACCIDENT_CORRELATION_SQL = """
WITH d AS (SELECT estado, fecha, sum(total_delitos) AS d, sum(total_accidentes) AS a
           FROM emergency_mart GROUP BY estado, fecha)
SELECT estado, count(*) AS dias,
       CASE WHEN count(*) >= 2 AND min(d) <> max(d) AND min(a) <> max(a) THEN corr(d, a) END AS correlacion
FROM d GROUP BY estado
"""

EMERGENCY_MART_MONTHLY_ROLLUP_SQL = """
SELECT estado, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       count(DISTINCT fecha) AS dias,
       CAST(sum(total_delitos) AS BIGINT) AS total_delitos,
       CAST(sum(total_accidentes) AS BIGINT) AS total_accidentes,
       CAST(sum(total_emergencias) AS BIGINT) AS total_emergencias
FROM emergency_mart GROUP BY ALL
"""

MART_DUPLICATE_KEYS_SQL = """
SELECT fecha, estado, count(*) AS filas, list_sort(list(id)) AS ids
FROM emergency_mart GROUP BY fecha, estado HAVING count(*) >= 2
"""

MART_TOTAL_MISMATCH_SQL = """
SELECT *, total_emergencias - (total_delitos + total_accidentes) AS diferencia
FROM emergency_mart WHERE total_emergencias <> total_delitos + total_accidentes
"""

MART_CONSTRAINT_REPORT_SQL = """
SELECT regla, CAST(violaciones AS BIGINT) AS violaciones FROM (VALUES
  ('not_null_id', (SELECT count(*) FROM emergency_mart WHERE id IS NULL), 1),
  ('not_null_fecha', (SELECT count(*) FROM emergency_mart WHERE fecha IS NULL), 2),
  ('not_null_estado', (SELECT count(*) FROM emergency_mart WHERE estado IS NULL), 3),
  ('not_null_total_delitos', (SELECT count(*) FROM emergency_mart WHERE total_delitos IS NULL), 4),
  ('not_null_total_accidentes', (SELECT count(*) FROM emergency_mart WHERE total_accidentes IS NULL), 5),
  ('not_null_total_emergencias', (SELECT count(*) FROM emergency_mart WHERE total_emergencias IS NULL), 6),
  ('primary_key_id', (SELECT count(*) FROM emergency_mart WHERE id IN
                        (SELECT id FROM emergency_mart GROUP BY id HAVING count(*) > 1)), 7),
  ('max_length_estado', (SELECT count(*) FROM emergency_mart WHERE length(estado) > 100), 8)
) AS t(regla, violaciones, ord)
ORDER BY ord
"""

STATE_PEAK_DAY_ALERTS_SQL = """
WITH d AS (SELECT estado, fecha, CAST(sum(total_emergencias) AS BIGINT) AS total_dia
           FROM emergency_mart GROUP BY estado, fecha),
b AS (
    SELECT x.estado, x.fecha, x.total_dia, avg(y.total_dia) AS linea_base, CAST(count(y.fecha) AS INTEGER) AS dias_base
    FROM d x LEFT JOIN d y ON x.estado = y.estado AND y.fecha BETWEEN x.fecha - INTERVAL 28 DAY AND x.fecha - INTERVAL 1 DAY
    GROUP BY x.estado, x.fecha, x.total_dia
)
SELECT estado, fecha, total_dia, linea_base, dias_base, total_dia / linea_base AS razon
FROM b WHERE dias_base >= 7 AND total_dia >= linea_base * 1.5
"""
