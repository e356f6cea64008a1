"""DuckDB reference SQL for the monitoring queries."""

from riskloom.functions.latency import BUCKET_BOUNDS

_LABELS = "http_method, endpoint, http_status"
_SERIES_KEY = f"instance_id, {_LABELS}, le"

_EVENTS = """once AS (
    SELECT DISTINCT * REPLACE (if(isfinite(latency_s), latency_s, NULL) AS latency_s)
    FROM request_events)"""

_NEXT_SCRAPE_TIME = "time_bucket(INTERVAL 15 SECOND, ts) + INTERVAL 15 SECOND"

_TIMESTAMPED_LINES = r"""timed AS (
    SELECT DISTINCT *, line[25:] AS message,
        try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g') AS ts
    FROM service_logs
    WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ') AND year(ts) > 0)"""

_SERIES_RATES = f"""windowed AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 15 SECOND, scraped_at)
        + INTERVAL 15 SECOND * unnest(range(5)) AS window_end
    FROM metric_samples WHERE isfinite(reading)),
steps AS (
    SELECT *, reading - lag(reading) OVER (
        PARTITION BY metric, {_SERIES_KEY}, window_end ORDER BY scraped_at) AS step
    FROM windowed WHERE scraped_at <= window_end AND scraped_at > window_end - INTERVAL 1 MINUTE),
rates AS (
    SELECT window_end, metric, {_SERIES_KEY}, count(*)::INT AS n_samples,
        sum(if(step < 0, reading, step)) AS increase,
        increase / epoch(max(scraped_at) - min(scraped_at)) AS rate
    FROM steps GROUP BY window_end, metric, {_SERIES_KEY} HAVING count(*) > 1)"""


def _sliding_windows_sql(events: str) -> str:
    window_ends = f"{_NEXT_SCRAPE_TIME} + INTERVAL 15 SECOND * unnest(range(4))"
    return f"(SELECT *, {window_ends} AS window_end FROM {events})"


def _p95_sql(buckets: str, rank_predicate: str) -> str:
    """Build a p95 subquery from buckets with ``bound``, cumulative count ``c`` and total ``n``."""
    return f"""(
        SELECT window_end, endpoint, n,
            arg_min(if(isinf(bound), 10, a + (bound - a) * (0.95 * n::DOUBLE - b) / (c - b)), bound)
                AS p95_s
        FROM (
            SELECT *, lag(bound, 1, 0) OVER up AS a, lag(c, 1, 0) OVER up AS b FROM {buckets}
            WINDOW up AS (PARTITION BY window_end, endpoint ORDER BY bound))
        WHERE n > 0 AND {rank_predicate} GROUP BY window_end, endpoint, n)"""


def _dashboard_sql(events: str) -> str:
    return f"""
    WITH windowed AS {_sliding_windows_sql(events)},
    buckets AS (
        SELECT window_end, endpoint, bound, count(*) FILTER (latency_s <= bound) AS c,
            count(latency_s) AS n
        FROM (SELECT *, unnest({list(BUCKET_BOUNDS)})::DOUBLE AS bound FROM windowed) GROUP BY ALL)
    SELECT window_end, endpoint, count(*) AS requests,
        count(*) FILTER (http_status >= 500) AS server_errors, requests / 60 AS rate, p95_s
    FROM windowed LEFT JOIN {_p95_sql("buckets", "20 * c >= 19 * n")} USING (window_end, endpoint)
    GROUP BY window_end, endpoint, p95_s"""


REQUEST_COUNTS = (
    f"WITH {_EVENTS} SELECT {_LABELS}, count(*) AS requests FROM once GROUP BY ALL"
)

REQUEST_RATES = f"""
WITH {_EVENTS}
SELECT window_end, {_LABELS}, count(*) AS requests, count(*) / 60 AS rate
FROM {_sliding_windows_sql("once")} GROUP BY ALL"""

LATENCY_HISTOGRAMS = f"""
WITH {_EVENTS}
SELECT endpoint, le, count(*) FILTER (latency_s <= le::DOUBLE) AS bucket_count,
    count(*) AS total_count, sum(latency_s) AS total_seconds
FROM (SELECT *, unnest({list(BUCKET_BOUNDS)}) AS le FROM once WHERE latency_s IS NOT NULL) GROUP BY ALL"""

LATENCY_PANEL = (
    f"WITH {_EVENTS} SELECT * EXCLUDE (server_errors) FROM ({_dashboard_sql('once')})"
)

COUNTER_SNAPSHOTS = f"""
WITH {_EVENTS},
ticks AS (
    SELECT instance_id, {_LABELS}, {_NEXT_SCRAPE_TIME} AS tick, count(*) AS new_requests
    FROM once WHERE instance_id IS NOT NULL GROUP BY ALL)
SELECT *, (sum(new_requests) OVER (PARTITION BY instance_id, {_LABELS} ORDER BY tick))::BIGINT
    AS total_requests
FROM ticks"""

SCRAPED_RATES = f"""
WITH {_SERIES_RATES}
SELECT * EXCLUDE (metric, le) FROM rates WHERE metric = 'api_request_count_total' AND le IS NULL"""

SCRAPED_LATENCIES = f"""
WITH {_SERIES_RATES},
buckets AS (
    SELECT window_end, endpoint, listed::DOUBLE AS bound, sum(if(le = listed, rate, 0)) AS c,
        sum(if(le = '+Inf', rate, 0) ORDER BY rate) AS n
    FROM (SELECT *, unnest({list(BUCKET_BOUNDS)}) AS listed FROM rates)
    WHERE metric = 'api_request_latency_seconds_bucket' GROUP BY ALL)
SELECT window_end, endpoint, n AS rate, p95_s
FROM {_p95_sql("buckets", "c >= 0.95 * n * (1 - 1e-9)")}"""

LOGGED_EVENTS = rf"""
WITH {_TIMESTAMPED_LINES},
parsed AS (
    SELECT *, regexp_extract(message,
            '^INFO Completed ([A-Z]+) (/.*) -> (\d\d\d) in (\d+\.\d\d\d\d)s$',
            ['method', 'path', 'status', 'seconds']) AS completed,
        regexp_extract(message, '^ERROR Request failed: ([A-Z]+) (/.*)$', ['method', 'path'])
            AS failed
    FROM timed)
SELECT log_id, line_no, instance_id, ts, completed.method AS http_method,
    completed.path AS endpoint, completed.status::INT AS http_status,
    completed.seconds::DOUBLE AS latency_s
FROM parsed WHERE completed.path <> ''
UNION ALL
SELECT log_id, line_no, instance_id, ts, failed.method, failed.path, 500, NULL
FROM parsed WHERE failed.path <> ''"""

LOGGED_DASHBOARD = _dashboard_sql(f"({LOGGED_EVENTS})")

FAILURE_CAUSES = rf"""
WITH lines AS (
    SELECT *, max(line_no) FILTER (regexp_matches(line, '^\d'))
            OVER (PARTITION BY log_id ORDER BY line_no) AS entry,
        nullif(regexp_extract(line, '^([A-Za-z][\w.]*)(: |$)', 1), '') AS name
    FROM (SELECT DISTINCT * FROM service_logs)),
traces AS (
    SELECT log_id, entry, count(*) - 1 AS trace_lines, arg_max(name, line_no) AS error_type
    FROM lines GROUP BY log_id, entry)
SELECT failed.log_id, line_no, ts, endpoint, trace_lines, error_type
FROM ({LOGGED_EVENTS}) failed JOIN traces ON failed.log_id = traces.log_id AND line_no = entry
WHERE latency_s IS NULL"""

PREDICTION_MIX = rf"""
WITH {_TIMESTAMPED_LINES},
parsed AS (
    SELECT *, regexp_extract(message,
        '^INFO Prediction completed: ([01]) \(confidence=(\d+\.\d\d\d\d)\)$',
        ['class', 'confidence']) AS found
    FROM timed)
SELECT instance_id, date_trunc('hour', ts) AS hour_start, count(*) AS predictions,
    count(*) FILTER (found.class = '1') AS positives, positives / predictions AS positive_share,
    avg(found.confidence::DOUBLE) AS mean_confidence,
    min(found.confidence::DOUBLE) AS min_confidence
FROM parsed WHERE found.class <> '' GROUP BY instance_id, hour_start"""
