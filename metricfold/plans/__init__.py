"""Ready-made jobs over the standard tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` where ``data_dir``
holds ``point_archive.parquet``, ``point_messages.parquet``,
``rollup_records.parquet`` and ``user_docs.parquet``.  Jobs that must write
something (a clustered copy, an upserted table, topic files) write under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""
