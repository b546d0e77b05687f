"""Jobs: one function per question, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every job returns a lazy DataFrame; nothing is collected.  Incremental and
streaming jobs write their state under the session's ``spark.checkpoint.dir``.
"""
