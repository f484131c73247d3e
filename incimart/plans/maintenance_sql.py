"""Reference SQL (DuckDB dialect) for loading and maintaining the mart."""

from incimart.plans.mart_sql import EXACT_MART_CTE

# Ids 1..n in (fecha, estado, counts) order; rows equal in all of these are
# identical apart from the id, so any tie order gives the same multiset.
MART_TABLE_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY fecha, estado, total_delitos, total_accidentes, total_emergencias) AS id,
       fecha, estado, total_delitos, total_accidentes, total_emergencias
FROM emergency_mart
"""

MART_CSV_EXPORT_SQL = "SELECT * FROM emergency_mart"

MART_CLUSTERED_LAYOUT_SQL = "SELECT *, CAST(year(fecha) AS INTEGER) AS anio FROM emergency_mart"

MART_INCREMENTAL_MERGE_SQL = f"""
WITH {EXACT_MART_CTE},
batch AS (
    SELECT CAST(fecha AS DATE) AS fecha, estado, CAST(total_delitos AS INTEGER) AS total_delitos,
           CAST(total_accidentes AS INTEGER) AS total_accidentes,
           CAST(total_emergencias AS INTEGER) AS total_emergencias
    FROM mart WHERE fecha >= '2024-07-01'
),
top_id AS (SELECT coalesce(max(id), 0) AS m FROM emergency_mart)
SELECT s.* FROM emergency_mart s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.fecha = s.fecha AND b.estado = s.estado)
UNION ALL
SELECT min(s.id), b.fecha, b.estado, b.total_delitos, b.total_accidentes, b.total_emergencias
FROM emergency_mart s JOIN batch b ON b.fecha = s.fecha AND b.estado = s.estado
GROUP BY b.fecha, b.estado, b.total_delitos, b.total_accidentes, b.total_emergencias
UNION ALL
SELECT (SELECT m FROM top_id) + row_number() OVER (ORDER BY b.fecha, b.estado),
       b.fecha, b.estado, b.total_delitos, b.total_accidentes, b.total_emergencias
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM emergency_mart s WHERE s.fecha = b.fecha AND s.estado = b.estado)
"""

MART_RANGE_OVERWRITE_SQL = f"""
WITH {EXACT_MART_CTE},
fresh AS (
    SELECT CAST(fecha AS DATE) AS fecha, estado, CAST(total_delitos AS INTEGER) AS total_delitos,
           CAST(total_accidentes AS INTEGER) AS total_accidentes,
           CAST(total_emergencias AS INTEGER) AS total_emergencias
    FROM mart WHERE CAST(fecha AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
top_id AS (SELECT coalesce(max(id), 0) AS m FROM emergency_mart)
SELECT * FROM emergency_mart WHERE NOT (fecha BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
UNION ALL
SELECT (SELECT m FROM top_id) + row_number() OVER (ORDER BY fecha, estado),
       fecha, estado, total_delitos, total_accidentes, total_emergencias
FROM fresh
"""
