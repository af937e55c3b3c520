"""End-to-end jobs.  Each public job takes a SparkSession and the folder that
holds the input tables (``loan_applications``, ``column_spec``,
``scored_applications``, ``model_runs``, ``tuning_trials`` as Parquet) and
returns a DataFrame."""
