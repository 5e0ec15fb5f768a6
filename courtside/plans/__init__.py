"""End-to-end jobs: each takes a session and a data folder and returns a DataFrame.

Jobs are grouped by domain (games, form, news, teams, matchups, modeling). Beside a job whose result can
be stated in SQL sits a ``.sql`` file of the same name: the same answer written for DuckDB over the
landed tables, used by the test suite as an independent check.
"""
