"""Complete jobs.  Each public function takes (spark, tables_dir), reads the named
Parquet tables of that folder and returns its result as a DataFrame."""
