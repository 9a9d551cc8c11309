"""Reference SQL that states what several jobs return, for checking them.

Each ``.sql`` file beside the jobs is one query over the tables registered
under their own names. Files that build on an intermediate result refer to it
by view name (``prepared``, ``baseline``, ...); ``compose`` nests the
definitions as common table expressions so each query stands alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def compose(body: str, views: dict[str, str]) -> str:
    """``WITH v1 AS (...), v2 AS (...) <body>``; later views may use earlier ones."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def prepared_sql() -> str:
    return load_sql("prepared_features")


def baseline_sql() -> str:
    return compose(load_sql("baseline_queue"), {"prepared": prepared_sql()})


def over_prepared(body: str) -> str:
    return compose(body, {"prepared": prepared_sql()})


def over_baseline(body: str) -> str:
    return compose(body, {"prepared": prepared_sql(), "baseline": load_sql("baseline_queue")})


def warehouse_sql(name: str) -> str:
    """Reference SQL of a warehouse job, with the intermediate views it builds on."""
    views = {
        "momentum_training_table": {"momentum": "momentum_features", "mix": "query_mix_features"},
        "page_age_curve": {"clean": "clean_daily_fact"},
        "page_tiers": {"rates": "page_90d_rates"},
        "time_split_cutoffs": {"labels": "forward_window_labels"},
        "snapshot_vs_daily_reconciliation": {"fact_content_daily": "daily_by_page_owner", "rates": "page_90d_rates",
                                             "trends": "page_trend_class", "tiers": "page_tiers"},
    }.get(name)
    body = load_sql(name)
    if not views:
        return body
    return compose(body, {view: load_sql(source) for view, source in views.items()})


def over_raw(name: str) -> str:
    """A query over the raw export lines (view ``raw``)."""
    return compose(load_sql(name), {"raw": load_sql("raw_lines")})


def prepared_query(name: str) -> str:
    """A query over the prepared pages (view ``prepared``)."""
    return over_prepared(load_sql(name))


def baseline_query(name: str) -> str:
    """A query over the baseline queue (view ``baseline``) and the prepared pages."""
    return over_baseline(load_sql(name))


def final_rules_query(name: str) -> str:
    """A query over the final-queue rules under the stand-in probability (view ``final_rules``)."""
    return compose(load_sql(name), {"prepared": prepared_sql(), "baseline": load_sql("baseline_queue"),
                                    "final_rules": load_sql("final_rules_view")})


def table_query(name: str) -> str:
    """A query over the stored tables only."""
    return load_sql(name)
