"""Jobs: each reads the inputs from a folder of Parquet tables, runs one
operator graph and returns its result as a DataFrame (writing output tables
where the job's purpose is to materialize them)."""
