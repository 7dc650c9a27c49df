"""Structured Streaming jobs: daily inversion with watermarks, checkpointed
pass-through and landing, topic archiving and running counts.

Every job function starts its query and returns the StreamingQuery
without blocking; the caller decides how long it runs.  Where a stream's
final result can be stated in SQL over the landed tables, a `.sql` file of
the same name beside the code states it; `sql_statement` loads it."""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement of what stream `name` computes once drained."""
    return (_HERE / f"{name}.sql").read_text()
