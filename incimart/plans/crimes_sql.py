"""Reference SQL (DuckDB dialect) for the crime-feed queries whose result
plain SQL can state (name folding and NFC word splitting have no SQL form
here and are tested against a Python brute force instead)."""

from incimart.plans.accidents_sql import MISSING_TOKENS_SQL

CRIME_COUNTS_BY_DAY_STATE_SQL = f"""
SELECT fecha, estado, count(*) AS total_delitos
FROM crime_reports
WHERE fecha IS NOT NULL AND fecha NOT IN {MISSING_TOKENS_SQL}
  AND estado IS NOT NULL AND estado NOT IN {MISSING_TOKENS_SQL}
GROUP BY fecha, estado
"""

OWN_CRIME_COUNTS_BY_DAY_SQL = f"""
SELECT fecha, count(*) AS total_delitos_propia
FROM crime_reports
WHERE fecha IS NOT NULL AND fecha NOT IN {MISSING_TOKENS_SQL}
GROUP BY fecha
"""

CRIME_REPORT_LATEST_VERSION_SQL = """
SELECT DISTINCT * FROM crime_reports c
WHERE capturado = (SELECT max(capturado) FROM crime_reports d WHERE d.id_reporte = c.id_reporte)
"""

CRIME_REPORT_DEDUP_SQL = "SELECT DISTINCT * FROM crime_reports"

CRIME_FEED_TYPED_SQL = f"""
SELECT id_reporte,
       CASE WHEN fecha IN {MISSING_TOKENS_SQL} THEN NULL ELSE fecha END AS fecha,
       CASE WHEN hora IN {MISSING_TOKENS_SQL} THEN NULL ELSE hora END AS hora,
       CASE WHEN estado IN {MISSING_TOKENS_SQL} THEN NULL ELSE estado END AS estado,
       CASE WHEN municipio IN {MISSING_TOKENS_SQL} THEN NULL ELSE municipio END AS municipio,
       CASE WHEN delito IN {MISSING_TOKENS_SQL} THEN NULL ELSE delito END AS delito,
       CASE WHEN modalidad IN {MISSING_TOKENS_SQL} THEN NULL ELSE modalidad END AS modalidad,
       CAST(CASE WHEN victimas IN {MISSING_TOKENS_SQL} THEN NULL ELSE victimas END AS BIGINT) AS victimas,
       CASE WHEN descripcion IN {MISSING_TOKENS_SQL} THEN NULL ELSE descripcion END AS descripcion,
       CASE WHEN estatus IN {MISSING_TOKENS_SQL} THEN NULL ELSE estatus END AS estatus,
       capturado
FROM crime_reports
"""

CRIME_FEED_VALIDATION_SUMMARY_SQL = f"""
WITH flags AS (
    SELECT c.*,
           (c.fecha IS NULL OR c.fecha IN {MISSING_TOKENS_SQL}) AS fecha_missing,
           (c.estado IS NULL OR c.estado IN {MISSING_TOKENS_SQL}) AS estado_missing,
           (regexp_full_match(c.fecha, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(c.fecha, '%Y-%m-%d') IS NOT NULL) AS fecha_iso,
           EXISTS (SELECT 1 FROM state_catalog s WHERE s.estado = c.estado) AS in_catalog
    FROM crime_reports c
),
copies AS (SELECT count(*) AS n FROM crime_reports GROUP BY ALL_COLUMNS),
newest AS (SELECT id_reporte, max(capturado) AS m FROM crime_reports GROUP BY id_reporte)
SELECT regla, CAST(filas AS BIGINT) AS filas FROM (
  SELECT 'fecha_missing' AS regla, count(*) FILTER (WHERE fecha_missing) AS filas, 1 AS ord FROM flags
  UNION ALL SELECT 'fecha_not_iso', count(*) FILTER (WHERE NOT fecha_missing AND NOT coalesce(fecha_iso, false)), 2 FROM flags
  UNION ALL SELECT 'estado_missing', count(*) FILTER (WHERE estado_missing), 3 FROM flags
  UNION ALL SELECT 'estado_not_catalog', count(*) FILTER (WHERE NOT estado_missing AND NOT in_catalog), 4 FROM flags
  UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0), 5 FROM copies
  UNION ALL SELECT 'superseded_version', count(*), 6
            FROM crime_reports c JOIN newest USING (id_reporte) WHERE c.capturado < newest.m
) ORDER BY ord
""".replace("ALL_COLUMNS", "id_reporte, fecha, hora, estado, municipio, delito, modalidad, victimas, "
                           "descripcion, estatus, capturado")

CRIME_HOUR_WEEKDAY_HEATMAP_SQL = """
WITH latest AS (
    SELECT DISTINCT * FROM crime_reports c
    WHERE capturado = (SELECT max(capturado) FROM crime_reports d WHERE d.id_reporte = c.id_reporte)
),
parsed AS (
    SELECT CASE
             WHEN regexp_full_match(trim(fecha, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(fecha, ' '), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(trim(fecha, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               THEN CAST(try_strptime(trim(fecha, ' '), '%d/%m/%Y') AS DATE)
             WHEN regexp_full_match(trim(fecha, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN CAST(try_strptime(trim(fecha, ' '), '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS dia,
           CASE WHEN regexp_full_match(trim(hora, ' '), '[0-9]{1,2}:[0-9]{2}')
                THEN try_cast(split_part(trim(hora, ' '), ':', 1) AS INTEGER) END AS h
    FROM latest
)
SELECT CAST(isodow(dia) AS INTEGER) AS dia_semana, h AS hora, count(*) AS reportes
FROM parsed WHERE dia IS NOT NULL AND h BETWEEN 0 AND 23
GROUP BY ALL
"""

CRIME_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT id_reporte, capturado, estatus FROM crime_reports),
p AS (
    SELECT id_reporte,
           lag(estatus) OVER (PARTITION BY id_reporte ORDER BY capturado) AS estatus_desde,
           estatus AS estatus_hacia,
           row_number() OVER (PARTITION BY id_reporte ORDER BY capturado) AS pos
    FROM v
)
SELECT estatus_desde, estatus_hacia, count(*) AS transiciones, count(DISTINCT id_reporte) AS reportes
FROM p WHERE pos > 1 AND estatus_desde IS DISTINCT FROM estatus_hacia
GROUP BY estatus_desde, estatus_hacia
"""
