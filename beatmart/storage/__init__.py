"""Writers for Parquet tables and exports that let a job be safely interrupted and rerun."""
