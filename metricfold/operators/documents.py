"""Deterministic JSON export of nested records.

Fields are written in code-point order at every level, map keys are sorted,
null fields and null map values are omitted (an empty map stays ``{ }``),
and the text is indented two spaces per level with ``"key" : value``
entries, which is Jackson's default pretty layout used by ``to_json``.
The column is rebuilt from the schema on the driver; the rows never leave
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _needs_rebuild(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.MapType, T.ArrayType))


def canonical(col: Column, dt: T.DataType) -> Column:
    """``col`` with struct fields in name order and maps sorted and null-free."""
    if isinstance(dt, T.StructType):
        fields = sorted(dt.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[canonical(col.getField(f.name), f.dataType).alias(f.name) for f in fields])
        return F.when(col.isNotNull(), rebuilt)
    if isinstance(dt, T.MapType):
        kept = F.map_filter(col, lambda k, v: v.isNotNull())
        if _needs_rebuild(dt.valueType):
            kept = F.transform_values(kept, lambda k, v: canonical(v, dt.valueType))
        return F.when(col.isNotNull(), F.map_from_entries(F.sort_array(F.map_entries(kept))))
    if isinstance(dt, T.ArrayType) and _needs_rebuild(dt.elementType):
        return F.transform(col, lambda x: canonical(x, dt.elementType))
    return col


def pretty_documents(df: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` and ``json``: each row as one sorted, indented JSON document."""
    schema = df.schema
    doc = canonical(F.struct(*[F.col(f.name) for f in schema.fields]), schema)
    return df.select(F.col(id_col), F.to_json(doc, {"pretty": "true", "ignoreNullFields": "true"})
                     .alias("json"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one document per row to text files.

    A document's closing brace is the only line that is exactly ``}``, so
    readers can split the files back into documents.
    """
    docs.select("json").write.mode("errorifexists").text(path)
