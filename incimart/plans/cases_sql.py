"""Reference SQL (DuckDB dialect) for the exact case-file reports."""

from incimart.plans.accidents_sql import MISSING_TOKENS_SQL

CASE_FILE_COUNTS_BY_DAY_SQL = f"""
SELECT fecha_hecho, count(*) AS total_delitos_externa
FROM case_files
WHERE fecha_hecho IS NOT NULL AND fecha_hecho NOT IN {MISSING_TOKENS_SQL}
GROUP BY fecha_hecho
"""

CASE_FILES_BY_BOROUGH_MONTH_SQL = """
SELECT lower(trim(alcaldia_hecho, ' ')) AS alcaldia,
       CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes,
       count(DISTINCT id_carpeta) AS carpetas
FROM case_files GROUP BY ALL
"""

VALID_LOCATION_SQL = """latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)
      AND latitud BETWEEN -90 AND 90 AND longitud BETWEEN -180 AND 180"""

CASE_GEO_GRID_HOTSPOTS_SQL = f"""
SELECT CAST(floor(latitud / 0.01) AS BIGINT) AS celda_lat, CAST(floor(longitud / 0.01) AS BIGINT) AS celda_lon,
       count(DISTINCT id_carpeta) AS carpetas
FROM case_files WHERE {VALID_LOCATION_SQL}
GROUP BY ALL ORDER BY carpetas DESC, celda_lat, celda_lon LIMIT 50
"""

CASE_GEO_QUALITY_SQL = """
WITH f AS (SELECT DISTINCT id_carpeta, latitud, longitud FROM case_files),
c AS (
    SELECT id_carpeta,
           CASE WHEN latitud IS NULL OR longitud IS NULL THEN 'sin_coordenadas'
                WHEN latitud = 0 AND longitud = 0 THEN 'cero'
                WHEN latitud NOT BETWEEN -90 AND 90 OR longitud NOT BETWEEN -180 AND 180 THEN 'fuera_de_rango'
                ELSE 'valida' END AS clase
    FROM f
),
k(clase, ord) AS (VALUES ('sin_coordenadas', 1), ('cero', 2), ('fuera_de_rango', 3), ('valida', 4))
SELECT k.clase, count(DISTINCT c.id_carpeta) AS carpetas
FROM k LEFT JOIN c USING (clase) GROUP BY k.clase, k.ord ORDER BY k.ord
"""

# Offence dates read from the three accepted text forms.
CASE_DELAYS_CTE = """
files AS (SELECT DISTINCT * FROM case_files),
parsed AS (
    SELECT categoria_delito, fecha_inicio,
           CASE
             WHEN regexp_full_match(trim(fecha_hecho, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(fecha_hecho, ' '), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(trim(fecha_hecho, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               THEN CAST(try_strptime(trim(fecha_hecho, ' '), '%d/%m/%Y') AS DATE)
             WHEN regexp_full_match(trim(fecha_hecho, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN CAST(try_strptime(trim(fecha_hecho, ' '), '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS hecho
    FROM files
),
delays AS (
    SELECT categoria_delito, CAST(date_diff('day', hecho, CAST(fecha_inicio AS DATE)) AS INTEGER) AS demora
    FROM parsed WHERE hecho IS NOT NULL
)"""

CASE_REPORTING_DELAY_BY_CATEGORY_SQL = f"""
WITH {CASE_DELAYS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY categoria_delito ORDER BY demora) AS rn,
           count(*) OVER (PARTITION BY categoria_delito) AS n
    FROM delays
)
SELECT categoria_delito, count(*) AS carpetas, avg(demora) AS promedio,
       min(demora) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(demora) FILTER (WHERE rn * 100 >= 90 * n) AS p90,
       max(demora) AS maximo,
       count(*) FILTER (WHERE demora > 30) AS tardias
FROM ranked GROUP BY categoria_delito
"""

EXTERNAL_CATEGORY_MONTHLY_TREND_SQL = """
SELECT categoria_delito, CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes,
       count(DISTINCT id_carpeta) AS carpetas
FROM case_files GROUP BY ALL
ORDER BY anio, mes, carpetas DESC, categoria_delito NULLS FIRST
"""

EXTERNAL_TOP_OFFENCES_SQL = """
WITH g AS (SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, delito, count(DISTINCT id_carpeta) AS carpetas
           FROM case_files GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anio ORDER BY carpetas DESC, delito NULLS FIRST) AS INTEGER) AS rango
      FROM g)
SELECT anio, rango, delito, carpetas FROM r WHERE rango <= 10
"""
