"""DuckDB SQL equivalents of the count consumers, with zero counts filled in explicitly."""

from kerbline.functions.calendar import PERIOD_KINDS
from kerbline.streaming.messages_sql import DECODED_MESSAGES
from kerbline.streaming.producer_sql import SENT_TICKETS

_VALID_MESSAGES = f"SELECT issue_date, borough, street_code FROM ({DECODED_MESSAGES}) WHERE status = 'ok'"
_SENT_MESSAGES = (
    f"SELECT issue_time AS issue_date, borough, street_code FROM {SENT_TICKETS}"
)

_RANK_ORDER = "ORDER BY total DESC, borough, street_code"
_STATISTICS = """
    count(n) AS periods, CAST(coalesce(sum(n), 0) AS BIGINT) AS tickets, avg(n) AS mean_count,
    stddev_pop(n) AS std_count, min(n) AS min_count, max(n) AS max_count
"""


def _build_counts_ctes(messages_sql: str = _VALID_MESSAGES) -> str:
    """Build the CTEs for ``counts`` by scope and period, the ``observed`` periods, and the ranked ``scopes``."""
    return f"""
        WITH messages AS MATERIALIZED ({messages_sql}),
        scoped AS (
            SELECT 'all' AS scope_kind, 'all' AS scope_key, NULL AS borough, NULL AS street_code, issue_date
            FROM messages
            UNION ALL SELECT 'borough', borough, borough, NULL, issue_date FROM messages
            UNION ALL SELECT 'street', borough || ':' || street_code, borough, street_code, issue_date FROM messages
        ),
        counts AS MATERIALIZED (
            SELECT scope_kind, scope_key, period_kind,
                CAST(date_trunc(period_kind, issue_date) AS DATE) AS period_start, count(*) AS tickets
            FROM (SELECT *, unnest({list(PERIOD_KINDS)}) AS period_kind FROM scoped WHERE scope_key IS NOT NULL)
            GROUP BY ALL
        ),
        observed AS (
            SELECT period_kind, period_start, period_start < max(period_start) OVER (PARTITION BY period_kind) AS closed
            FROM counts WHERE scope_kind = 'all'
        ),
        starts AS (SELECT scope_key, period_kind, min(period_start) AS first_period FROM counts GROUP BY ALL),
        scopes AS (
            SELECT *, CAST(row_number() OVER (PARTITION BY scope_kind {_RANK_ORDER}) AS INT) AS rank_no
            FROM (
                SELECT scope_kind, scope_key, borough, street_code, count(*) AS total
                FROM scoped WHERE scope_key IS NOT NULL GROUP BY ALL
            )
        )
    """


def _build_report_sql(
    period_kind: str,
    subperiod_kind: str,
    period_expr: str,
    messages_sql: str = _VALID_MESSAGES,
) -> str:
    return f"""
        {_build_counts_ctes(messages_sql)},
        leaders AS (
            SELECT *, CAST(row_number() OVER (PARTITION BY reported, scope_kind {_RANK_ORDER}) AS INT) AS rank_no
            FROM (
                SELECT observed.period_start AS reported, scope_kind, scope_key, borough, street_code,
                    CAST(sum(tickets) AS BIGINT) AS total
                FROM observed JOIN counts USING (period_kind) JOIN scopes USING (scope_kind, scope_key)
                WHERE period_kind = '{period_kind}' AND closed AND counts.period_start <= observed.period_start
                GROUP BY ALL
            )
            QUALIFY rank_no <= 10
        )
        SELECT {period_expr}, scope_kind, scope_key, rank_no, total, {_STATISTICS}
        FROM (
            SELECT leaders.*, coalesce(tickets, 0) AS n
            FROM leaders JOIN starts USING (scope_key) JOIN observed USING (period_kind)
            LEFT JOIN counts USING (scope_key, period_kind, period_start)
            WHERE period_kind = '{subperiod_kind}' AND period_start >= first_period
                AND date_trunc('{period_kind}', period_start) = reported
        )
        GROUP BY ALL
    """


MONTHLY_REPORT = _build_report_sql("month", "day", "reported AS month_start")
YEARLY_REPORT = _build_report_sql(
    "year", "month", "CAST(year(reported) AS INT) AS report_year"
)
MONTHLY_REPORT_OF_SENT_TICKETS = _build_report_sql(
    "month", "day", "reported AS month_start", _SENT_MESSAGES
)

OVERALL_REPORT = f"""
    {_build_counts_ctes()}
    SELECT scope_kind, scope_key, period_kind, total, {_STATISTICS}
    FROM (
        SELECT scope_kind, scope_key, period_kind, total,
            if(closed AND period_start >= first_period, coalesce(tickets, 0), NULL) AS n
        FROM scopes JOIN starts USING (scope_key) JOIN observed USING (period_kind)
        LEFT JOIN counts USING (scope_kind, scope_key, period_kind, period_start)
        WHERE rank_no <= 10
    )
    GROUP BY ALL
"""

PERIOD_COUNTS = f"{_build_counts_ctes()} SELECT * FROM counts JOIN observed USING (period_kind, period_start)"

RUNNING_TOTALS = f"""
    {_build_counts_ctes()}
    SELECT scope_kind, scope_key, period_start AS as_of_date,
        CAST(sum(tickets) OVER (PARTITION BY scope_key ORDER BY period_start) AS BIGINT) AS total
    FROM counts WHERE period_kind = 'day'
"""

TOP_SCOPES = f"""
    {_build_counts_ctes()}
    SELECT scope_kind, rank_no, scope_key, total FROM scopes WHERE scope_kind <> 'all' AND rank_no <= 10
"""
