"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that also write files take `output_dir`, which defaults to a new subdirectory of the shared directory.
The `.sql` files reimplement the exact jobs for DuckDB; see `foldsmith.specifications`.
"""
