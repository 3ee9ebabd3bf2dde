"""Jobs over several tables, each callable as (spark, data_dir)."""
