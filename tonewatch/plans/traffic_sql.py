"""DuckDB reference SQL for the ``traffic`` queries."""

from tonewatch.plans.shared_sql import (
    CALLS,
    REQUESTS,
    SCORED_REQUESTS,
    GROUND_TRUTH,
    USABLE,
    words_of,
)

USERS_TO_BLOCK = f"""
    WITH RECURSIVE {SCORED_REQUESTS}
    SELECT user_id, count(*) AS n_requests, count(*) FILTER (p > 0.5005) AS n_toxic,
           max(p) AS max_hate_probability, max(received_at) FILTER (p > 0.5005) AS last_toxic_at
    FROM scored WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING n_toxic >= 3 AND 2 * n_toxic >= n_requests"""

DAILY_SCORE_DRIFT = f"""
    WITH RECURSIVE {SCORED_REQUESTS},
    cumulative AS (
        SELECT day, level, avg((round(p, 3) <= level)::INT) AS share
        FROM scored, (SELECT DISTINCT round(p, 3) AS level FROM scored) GROUP BY ALL),
    drifts AS (
        SELECT day, max(gap) AS drift
        FROM (SELECT day, abs(share - lag(share) OVER (PARTITION BY level ORDER BY day)) AS gap
              FROM cumulative)
        GROUP BY day)
    SELECT day, count(*) AS n_requests, avg((p > 0.5005)::INT) AS toxic_share,
           avg(p) AS mean_probability, drift
    FROM scored JOIN drifts USING (day) GROUP BY ALL"""

UNSEEN_WORD_RATE = f"""
    WITH {REQUESTS}, {USABLE},
    used AS (
        SELECT day, word, count(*) AS n,
               word NOT IN (SELECT word FROM {words_of("usable")}) AS unseen
        FROM {words_of("requests")} GROUP BY day, word)
    SELECT day, coalesce(sum(n), 0)::BIGINT AS n_words,
           coalesce(sum(n) FILTER (unseen), 0)::BIGINT AS n_unseen,
           count(*) FILTER (unseen) AS n_distinct_unseen,
           first(word ORDER BY n DESC, word) FILTER (unseen) AS top_unseen_word
    FROM (SELECT DISTINCT day FROM requests WHERE content IS NOT NULL) LEFT JOIN used USING (day)
    GROUP BY day"""

FREQUENT_TOXIC_WORDS = f"""
    WITH RECURSIVE {SCORED_REQUESTS}
    SELECT word, count(*) AS n_occurrences, (sum(count(*)) OVER ())::BIGINT AS total_words
    FROM {words_of("scored")} WHERE p > 0.5005
    GROUP BY word QUALIFY 500 * n_occurrences >= total_words"""

# Upper bounds of the duration histogram buckets, in seconds.
_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10)
_BUCKET_COUNTS = ", ".join(f"count(*) FILTER (seconds <= {bound})" for bound in _BOUNDS)

REQUEST_DURATION_HISTOGRAM = f"""
    WITH {CALLS}
    SELECT replica, http_method, url_path, coalesce(status_code, 0) AS status_code,
           count(*) AS n_calls, count(seconds) AS n_timed,
           coalesce(sum(seconds), 0) AS total_seconds, [{_BUCKET_COUNTS}] AS bucket_counts
    FROM calls GROUP BY ALL"""

BACKTEST_BLOCKING = f"""
    WITH RECURSIVE {SCORED_REQUESTS}, {GROUND_TRUTH},
    sent AS (SELECT * FROM scored WHERE user_id IS NOT NULL AND sent_at IS NOT NULL),
    limits AS (SELECT unnest([1, 2, 3, 5, 10]) AS strike_limit),
    strikes AS (
        SELECT user_id, sent_at, count(*) OVER (
                   PARTITION BY user_id ORDER BY epoch_us(sent_at)
                   RANGE 24 * 3600 * 1000000::BIGINT - 1 PRECEDING) AS recent
        FROM sent WHERE p > 0.5005),
    blocked AS (
        SELECT strike_limit, user_id, min(sent_at) AS blocked_at
        FROM limits JOIN strikes ON recent >= strike_limit GROUP BY ALL),
    replayed AS (
        SELECT *, coalesce(sent_at > blocked_at, false) AS stopped
        FROM sent CROSS JOIN limits
        LEFT JOIN blocked USING (strike_limit, user_id) LEFT JOIN truths USING (request_id))
    SELECT strike_limit, count(DISTINCT user_id) FILTER (blocked_at IS NOT NULL) AS n_blocked_users,
           count(*) FILTER (stopped) AS n_stopped, count(*) FILTER (NOT stopped) AS n_passed,
           count(*) FILTER (stopped AND label = 1) AS stopped_toxic,
           count(*) FILTER (stopped AND label = 0) AS stopped_normal,
           count(*) FILTER (NOT stopped AND label = 1) AS passed_toxic,
           count(*) FILTER (NOT stopped AND label = 0) AS passed_normal
    FROM limits LEFT JOIN replayed USING (strike_limit) GROUP BY strike_limit"""
