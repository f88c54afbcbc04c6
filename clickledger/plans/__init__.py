"""Jobs over a data folder, one function (spark, data_dir) -> DataFrame per query.

Some queries also have a reference statement in plain SQL (DuckDB dialect) beside this
module, named after the query; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = ("cell_state", "cell_lookup", "cell_range_scan", "score_state", "score_count",
                 "score_lookup", "score_rank", "score_rank_range", "score_value_range",
                 "score_trim")


def reference_sql(name: str) -> str:
    """The SQL statement stating what query ``name`` returns, over tables named as in the folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
