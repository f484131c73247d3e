"""Folding free-text place names so spelling variants meet their catalog name.

Folding = Unicode compatibility decomposition (NFKD), dropping combining marks,
lower-casing, trimming and collapsing runs of white space to one space.  So
'BAHÍA SERENA', '  Bahia Serena' and a decomposed 'Bahía Serena' all fold to
'bahia serena'.

Spark has no Unicode normalisation function, so folding is an Arrow-batched
pandas UDF.  Callers apply it to the *distinct* spellings of a column (a small
set even for huge feeds) and join the result back, so the Python work does not
grow with the number of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType



def _make_folder():
    # Built in a closure so the function ships to executors by value and the
    # package need not be installed on the workers.
    import re
    import unicodedata
    spaces = re.compile(r"\s+")

    def fold_text(value: str | None) -> str | None:
        """Fold one name (see module docstring)."""
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFKD", value)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return spaces.sub(" ", stripped.lower()).strip()

    return fold_text


fold_text = _make_folder()


def _make_fold_udf(fold):
    def fold_series(names: pd.Series) -> pd.Series:
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, StringType())


# Vectorised fold_text for a string column.
fold_name = _make_fold_udf(fold_text)


def folded_catalog(catalog: DataFrame, catalog_column: str = "estado") -> DataFrame:
    """``(_fold, _cat)``: each folded form that exactly one distinct catalog
    name has.  A name listed several times counts once."""
    return (catalog.select(F.col(catalog_column).alias("_cat")).where(F.col("_cat").isNotNull()).distinct()
            .withColumn("_fold", fold_name(F.col("_cat")))
            .groupBy("_fold")
            .agg(F.min("_cat").alias("_cat"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 1)
            .drop("_n"))


def resolve_names(spellings: DataFrame, column: str, catalog: DataFrame,
                  catalog_column: str = "estado",
                  out: str = "estado_catalogo") -> DataFrame:
    """Map each distinct spelling in ``spellings[column]`` to the catalog name
    with the same folded form, when exactly one catalog name has it.

    Returns ``(column, out)`` with one row per distinct non-null spelling;
    ``out`` is null when no catalog name or several fold alike.  Only the
    distinct spellings pass through Python.
    """
    distinct = spellings.select(column).where(F.col(column).isNotNull()).distinct()
    folded = distinct.withColumn("_fold", fold_name(F.col(column)))
    return (folded.join(folded_catalog(catalog, catalog_column), "_fold", "left")
            .select(F.col(column), F.col("_cat").alias(out)))


def fold(col: Column | str) -> Column:
    return fold_name(F.col(col) if isinstance(col, str) else col)
