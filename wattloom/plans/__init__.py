"""Named queries.

Every public function in these modules takes a SparkSession and the directory of the stored tables,
and returns a DataFrame. Those that also write output take an ``output_dir``. Companion ``*_sql``
modules define equivalent queries in plain DuckDB SQL, which the tests use as a reference.
"""
