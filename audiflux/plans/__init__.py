"""Batch jobs over the landed tables.  Each job takes the SparkSession and
the folder holding the tables and returns the result DataFrame.

Where a job's result can be stated in SQL, a `.sql` file of the same name
beside the code states it over the tables as views; `sql_statement` loads
it."""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement of what job `name` computes."""
    return (_HERE / f"{name}.sql").read_text()
