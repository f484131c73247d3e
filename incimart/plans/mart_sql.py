"""Reference SQL (DuckDB dialect) for building and checking the mart."""

from incimart.plans.accidents_sql import CLASSIFIED_ACCIDENTS_CTE, MISSING_TOKENS_SQL

# The exact-text mart: crime counts by (fecha, estado) text joined to
# usable-accident counts by (ISO date, catalog name).
EXACT_MART_CTE = f"""{CLASSIFIED_ACCIDENTS_CTE},
crime_side AS (
    SELECT fecha, estado, count(*) AS total_delitos FROM crime_reports
    WHERE fecha IS NOT NULL AND fecha NOT IN {MISSING_TOKENS_SQL}
      AND estado IS NOT NULL AND estado NOT IN {MISSING_TOKENS_SQL}
    GROUP BY fecha, estado
),
accident_side AS (SELECT fecha, estado, count(*) AS total_accidentes FROM usable GROUP BY fecha, estado),
mart AS (
    SELECT c.fecha, c.estado, c.total_delitos, a.total_accidentes,
           c.total_delitos + a.total_accidentes AS total_emergencias
    FROM crime_side c JOIN accident_side a ON c.fecha = a.fecha AND c.estado = a.estado
)"""

EMERGENCY_MART_BUILD_SQL = f"""
WITH {EXACT_MART_CTE}
SELECT * FROM mart
"""

FEEDS_TOP_STATES_SQL = f"""
WITH {EXACT_MART_CTE}
SELECT estado, CAST(sum(total_emergencias) AS BIGINT) AS emergencias_totales,
       CAST(sum(total_delitos) AS BIGINT) AS total_delitos,
       CAST(sum(total_accidentes) AS BIGINT) AS total_accidentes
FROM mart GROUP BY estado ORDER BY emergencias_totales DESC, estado LIMIT 10
"""

OWN_AND_EXTERNAL_COUNTS_CTE = f"""
own AS (SELECT fecha, count(*) AS n FROM crime_reports
        WHERE fecha IS NOT NULL AND fecha NOT IN {MISSING_TOKENS_SQL} GROUP BY fecha),
ext AS (SELECT fecha_hecho, count(*) AS n FROM case_files
        WHERE fecha_hecho IS NOT NULL AND fecha_hecho NOT IN {MISSING_TOKENS_SQL} GROUP BY fecha_hecho)"""

DAILY_SOURCE_COMPARISON_SQL = f"""
WITH {OWN_AND_EXTERNAL_COUNTS_CTE}
SELECT own.fecha, own.n AS total_delitos_propia, ext.fecha_hecho, ext.n AS total_delitos_externa
FROM own JOIN ext ON own.fecha = ext.fecha_hecho
"""

DAILY_SOURCE_COMPARISON_FULL_SQL = f"""
WITH {OWN_AND_EXTERNAL_COUNTS_CTE}
SELECT coalesce(own.fecha, ext.fecha_hecho) AS fecha,
       coalesce(own.n, 0) AS propia, coalesce(ext.n, 0) AS externa,
       coalesce(own.n, 0) - coalesce(ext.n, 0) AS diferencia
FROM own FULL OUTER JOIN ext ON own.fecha = ext.fecha_hecho
"""

SOURCE_ROW_COUNTS_SQL = """
SELECT 'crime_reports' AS fuente, count(*) AS filas FROM crime_reports
UNION ALL SELECT 'case_files', count(*) FROM case_files
UNION ALL SELECT 'accident_records', count(*) FROM accident_records
"""

STATE_DAY_COVERAGE_SQL = f"""
WITH {EXACT_MART_CTE},
both_sides AS (
    SELECT coalesce(c.estado, a.estado) AS estado, c.total_delitos, a.total_accidentes
    FROM crime_side c FULL OUTER JOIN accident_side a ON c.fecha = a.fecha AND c.estado = a.estado
)
SELECT estado,
       count(*) FILTER (WHERE total_delitos IS NOT NULL AND total_accidentes IS NOT NULL) AS dias_ambos,
       count(*) FILTER (WHERE total_delitos IS NOT NULL AND total_accidentes IS NULL) AS dias_solo_delitos,
       count(*) FILTER (WHERE total_delitos IS NULL AND total_accidentes IS NOT NULL) AS dias_solo_accidentes,
       CAST(coalesce(sum(total_delitos) FILTER (WHERE total_accidentes IS NULL), 0) AS BIGINT) AS delitos_perdidos,
       CAST(coalesce(sum(total_accidentes) FILTER (WHERE total_delitos IS NULL), 0) AS BIGINT) AS accidentes_perdidos
FROM both_sides GROUP BY estado
"""

MART_VS_FEEDS_RECONCILIATION_SQL = f"""
WITH {EXACT_MART_CTE},
stored AS (
    SELECT strftime(fecha, '%Y-%m-%d') AS fecha, estado,
           CAST(sum(total_delitos) AS BIGINT) AS d, CAST(sum(total_accidentes) AS BIGINT) AS a
    FROM emergency_mart GROUP BY ALL
)
SELECT coalesce(s.fecha, m.fecha) AS fecha, coalesce(s.estado, m.estado) AS estado,
       s.d AS delitos_guardado, s.a AS accidentes_guardado,
       m.total_delitos AS delitos_reconstruido, m.total_accidentes AS accidentes_reconstruido,
       CASE WHEN s.fecha IS NOT NULL AND m.fecha IS NOT NULL AND s.d = m.total_delitos
                 AND s.a = m.total_accidentes THEN 'igual'
            WHEN s.fecha IS NOT NULL AND m.fecha IS NOT NULL THEN 'distinto'
            WHEN s.fecha IS NOT NULL THEN 'solo_guardado'
            ELSE 'solo_reconstruido' END AS estado_cmp
FROM stored s FULL OUTER JOIN mart m ON s.fecha = m.fecha AND s.estado = m.estado
"""
