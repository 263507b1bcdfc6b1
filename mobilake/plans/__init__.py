"""Domain pipelines: raw feeds to processed datasets, marts, warehouse tables and answers.

Each module also keeps, beside a plan, the SQL that states the same result
over the raw tables (registered as views under their own names); the tests
run that SQL on DuckDB and compare.
"""
