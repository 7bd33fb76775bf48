"""Named jobs of ``(spark, tables_dir)`` composing the operators into finished results."""
