"""Jobs: read landed tables from a folder, run operators, write outputs.

Each public function takes ``(spark, data_dir)`` plus keyword parameters
and returns a DataFrame, so a scheduler or a notebook can call it directly.
Jobs that write land their tables below ``out_dir`` when given, else below
a fresh folder under ``spark.checkpoint.dir``.
"""
