"""Reference SQL (DuckDB dialect) for the accident reports.

Each constant states, in plain SQL over the stored tables, what the
matching function of :mod:`incimart.plans.accidents` returns.  The test suite
runs both and compares them.
"""

MISSING_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# Every accident row with its cleaned code text, parsed code, date parts,
# date, catalog name and first rejection reason (null when usable).
CLASSIFIED_ACCIDENTS_CTE = f"""
parts AS (
    SELECT *,
           trim(replace(ID_ENTIDAD, chr(9), ''), ' ') AS code_txt,
           trim(ANIO, ' ') AS y_txt, trim(MES, ' ') AS m_txt, trim(ID_DIA, ' ') AS d_txt
    FROM accident_records
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(code_txt, '[0-9]+') THEN try_cast(code_txt AS BIGINT) END AS code_num,
           CASE WHEN regexp_full_match(y_txt, '[0-9]+') THEN try_cast(y_txt AS INTEGER) END AS y_num,
           CASE WHEN regexp_full_match(m_txt, '[0-9]+') THEN try_cast(m_txt AS INTEGER) END AS m_num,
           CASE WHEN regexp_full_match(d_txt, '[0-9]+') THEN try_cast(d_txt AS INTEGER) END AS d_num
    FROM parts
),
classified AS (
    SELECT t.*, try(make_date(t.y_num, t.m_num, t.d_num)) AS dia_fecha, c.estado AS cat_estado,
           CASE
             WHEN t.code_txt IS NULL OR t.code_txt IN {MISSING_TOKENS_SQL} THEN 'code_missing'
             WHEN NOT regexp_full_match(t.code_txt, '[0-9]+') THEN 'code_invalid'
             WHEN c.estado IS NULL THEN 'code_unknown'
             WHEN t.y_txt IS NULL OR t.y_txt IN {MISSING_TOKENS_SQL}
               OR t.m_txt IS NULL OR t.m_txt IN {MISSING_TOKENS_SQL}
               OR t.d_txt IS NULL OR t.d_txt IN {MISSING_TOKENS_SQL} THEN 'date_missing'
             WHEN try(make_date(t.y_num, t.m_num, t.d_num)) IS NULL THEN 'date_invalid'
           END AS motivo
    FROM typed t LEFT JOIN state_catalog c ON c.code = t.code_num
),
usable AS (
    SELECT *, code_num AS code, y_num AS acc_anio, m_num AS acc_mes, d_num AS acc_dia,
           strftime(dia_fecha, '%Y-%m-%d') AS fecha, cat_estado AS estado
    FROM classified WHERE motivo IS NULL
)"""

ACCIDENT_RECORDS_CONFORMED_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE}
SELECT code, acc_anio AS anio, acc_mes AS mes, acc_dia AS dia, fecha, estado FROM usable
"""

ACCIDENT_COUNTS_BY_DAY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE}
SELECT fecha, estado, count(*) AS total_accidentes FROM usable GROUP BY fecha, estado
"""

ACCIDENT_REJECTS_BY_REASON_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
reasons(motivo, ord) AS (VALUES ('code_missing', 1), ('code_invalid', 2), ('code_unknown', 3),
                                ('date_missing', 4), ('date_invalid', 5))
SELECT r.motivo, CAST(count(c.motivo) AS BIGINT) AS filas
FROM reasons r LEFT JOIN classified c ON c.motivo = r.motivo
GROUP BY r.motivo, r.ord ORDER BY r.ord
"""

ACCIDENT_SEVERITY_BY_STATE_MONTH_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE}
SELECT estado, acc_anio AS anio, acc_mes AS mes,
       count(*) FILTER (WHERE CLASACC = 'Fatal') AS fatales,
       count(*) FILTER (WHERE CLASACC = 'No fatal') AS no_fatales,
       count(*) FILTER (WHERE CLASACC = 'Sólo daños') AS solo_danos,
       count(*) AS total
FROM usable GROUP BY estado, acc_anio, acc_mes
"""


def _count_text(col: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match(trim({col}, ' '), '[0-9]+') "
            f"THEN try_cast(trim({col}, ' ') AS BIGINT) END, 0)")


ACCIDENT_CASUALTIES_BY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE}
SELECT estado, acc_anio AS anio, count(*) AS accidentes,
       CAST(sum({_count_text('CONDMUERTO')} + {_count_text('PASAMUERTO')} + {_count_text('PEATMUERTO')}) AS BIGINT) AS muertos,
       CAST(sum({_count_text('CONDHERIDO')} + {_count_text('PASAHERIDO')} + {_count_text('PEATHERIDO')}) AS BIGINT) AS heridos
FROM usable GROUP BY estado, acc_anio
"""

ACCIDENT_HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
h AS (
    SELECT CAST(isodow(dia_fecha) AS INTEGER) AS dia_semana,
           CASE WHEN regexp_full_match(trim(ID_HORA, ' '), '[0-9]+')
                THEN try_cast(trim(ID_HORA, ' ') AS INTEGER) END AS hora
    FROM usable
)
SELECT dia_semana, hora, count(*) AS accidentes FROM h
WHERE hora BETWEEN 0 AND 23 GROUP BY dia_semana, hora
"""

ACCIDENT_TYPES_BY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
g AS (SELECT estado, TIPACCID AS tipo, count(*) AS accidentes FROM usable GROUP BY estado, TIPACCID)
SELECT estado, tipo, accidentes,
       accidentes / sum(accidentes) OVER (PARTITION BY estado) AS participacion
FROM g
"""

ALCOHOL_INVOLVEMENT_BY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
g AS (
    SELECT estado, count(*) AS accidentes,
           count(*) FILTER (WHERE ALIENTO = 'Sí') AS con_aliento,
           count(*) FILTER (WHERE ALIENTO = 'No') AS sin_aliento
    FROM usable GROUP BY estado
)
SELECT *, CASE WHEN con_aliento + sin_aliento > 0
               THEN con_aliento / (con_aliento + sin_aliento) END AS tasa
FROM g
"""

DRIVER_AGE_SEX_PROFILE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
e AS (
    SELECT SEXO AS sexo, CLASACC,
           CASE WHEN regexp_full_match(trim(ID_EDAD, ' '), '[+-]?[0-9]+')
                THEN try_cast(trim(ID_EDAD, ' ') AS INTEGER) END AS edad
    FROM usable
),
b AS (
    SELECT sexo, CLASACC,
           CASE WHEN edad IS NULL OR edad < 12 THEN 'desconocida'
                WHEN edad <= 17 THEN '12-17' WHEN edad <= 24 THEN '18-24'
                WHEN edad <= 34 THEN '25-34' WHEN edad <= 44 THEN '35-44'
                WHEN edad <= 54 THEN '45-54' WHEN edad <= 64 THEN '55-64'
                ELSE '65+' END AS banda
    FROM e
)
SELECT sexo, banda, count(*) AS accidentes,
       count(*) FILTER (WHERE CLASACC = 'Fatal') AS fatales,
       count(*) FILTER (WHERE CLASACC = 'Fatal') / count(*) AS tasa_fatal
FROM b GROUP BY sexo, banda
"""

TOP_MUNICIPALITIES_BY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
g AS (SELECT estado, ID_MUNICIPIO AS municipio, count(*) AS accidentes
      FROM usable WHERE ID_MUNICIPIO IS NOT NULL GROUP BY estado, ID_MUNICIPIO),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY estado ORDER BY accidentes DESC, municipio) AS INTEGER) AS rango
      FROM g)
SELECT estado, rango, municipio, accidentes FROM r WHERE rango <= 5
"""

FATALITY_BY_CAUSE_AND_ROAD_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE}
SELECT CAUSAACCI AS causa, CAPAROD AS camino, count(*) AS accidentes,
       count(*) FILTER (WHERE CLASACC = 'Fatal') AS fatales,
       count(*) FILTER (WHERE CLASACC = 'Fatal') / count(*) AS tasa_fatal
FROM usable GROUP BY CAUSAACCI, CAPAROD
"""

ACCIDENT_DUPLICATE_ROWS_SQL = """
SELECT ID_ENTIDAD, ANIO, MES, ID_DIA, ID_HORA, ID_MINUTO, ID_MUNICIPIO, TIPACCID, count(*) AS copias
FROM accident_records
GROUP BY ALL_COLUMNS
HAVING count(*) >= 2
""".replace("ALL_COLUMNS", ", ".join((
    "ID_ENTIDAD", "ID_MUNICIPIO", "ANIO", "MES", "ID_DIA", "ID_HORA", "ID_MINUTO", "DIASEMANA",
    "URBANA", "SUBURBANA", "TIPACCID", "AUTOMOVIL", "CAMIONETA", "MOTOCICLETA", "BICICLETA",
    "CAUSAACCI", "CAPAROD", "SEXO", "ALIENTO", "CINTURON", "ID_EDAD", "CONDMUERTO", "CONDHERIDO",
    "PASAMUERTO", "PASAHERIDO", "PEATMUERTO", "PEATHERIDO", "CLASACC", "ESTATUS")))

ACCIDENT_STORE_PARTITIONED_SQL = ACCIDENT_RECORDS_CONFORMED_SQL

ACCIDENT_PEAK_HOURS_BY_STATE_SQL = f"""
WITH {CLASSIFIED_ACCIDENTS_CTE},
h AS (
    SELECT estado, CASE WHEN regexp_full_match(trim(ID_HORA, ' '), '[0-9]+')
                        THEN try_cast(trim(ID_HORA, ' ') AS INTEGER) END AS hora
    FROM usable
),
g AS (SELECT estado, hora, count(*) AS accidentes FROM h WHERE hora BETWEEN 0 AND 23 GROUP BY estado, hora),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY estado ORDER BY accidentes DESC, hora) AS INTEGER) AS rango FROM g)
SELECT estado, rango, hora, accidentes FROM r WHERE rango <= 3
"""
