"""DuckDB reference SQL for the final tables of the ``streams`` queries, over the full input."""

from tonewatch.plans.shared_sql import (
    CALLS,
    CSV_RECORDS,
    REQUESTS,
    SCORED_REQUESTS,
    SERVICE_LABEL,
    GROUND_TRUTH,
    USABLE,
    forest_scores,
    hashed_terms,
    utc,
)

RESPONSES_BY_CURRENT_MODEL = f"""
    WITH RECURSIVE {REQUESTS}, {forest_scores("requests", "saved_models")},
    routed AS (
        SELECT *, (SELECT model_id FROM saved_models WHERE {utc("saved_at")} <= received_at
                   ORDER BY saved_at DESC, model_id DESC LIMIT 1) AS model_id
        FROM requests)
    SELECT request_id,
           CASE WHEN model_id IS NULL THEN 'no_model' WHEN content IS NULL THEN 'invalid'
                ELSE 'ok' END AS status,
           model_id, round(p, 3) AS hate_probability, {SERVICE_LABEL} AS label
    FROM routed LEFT JOIN scores USING (content, model_id)"""

HOURLY_TOXICITY = f"""
    WITH RECURSIVE {SCORED_REQUESTS}
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (p > 0.5005) AS n_toxic,
           count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS n_late,
           avg(p) AS mean_probability
    FROM scored WHERE sent_at IS NOT NULL GROUP BY ALL"""

BLOCKED_BY_STRIKES = f"""
    WITH RECURSIVE {SCORED_REQUESTS},
    strikes AS (
        SELECT user_id, sent_at, count(*) OVER (
                   PARTITION BY user_id ORDER BY epoch_us(sent_at)
                   RANGE 24 * 3600 * 1000000::BIGINT - 1 PRECEDING) AS recent
        FROM scored WHERE p > 0.5005 AND user_id IS NOT NULL AND sent_at IS NOT NULL)
    SELECT user_id, min(sent_at) FILTER (recent >= 3) AS blocked_at, count(*) AS n_strikes
    FROM strikes GROUP BY user_id HAVING blocked_at IS NOT NULL"""

DAILY_CONFUSION = f"""
    WITH RECURSIVE {SCORED_REQUESTS}, {GROUND_TRUTH}
    SELECT day, count(*) FILTER (p > 0.5005 AND label = 1) AS true_positives,
           count(*) FILTER (p > 0.5005 AND label = 0) AS false_positives,
           count(*) FILTER (p <= 0.5005 AND label = 1) AS false_negatives,
           count(*) FILTER (p <= 0.5005 AND label = 0) AS true_negatives
    FROM scored JOIN truths USING (request_id) GROUP BY day"""

REQUEST_COUNTERS = f"""
    WITH {CALLS}
    SELECT time_bucket(INTERVAL 5 SECOND, {utc("logged_at")}) AS window_start, url_path,
           count(*) AS n_calls, count(*) FILTER (status_code >= 500) AS n_errors,
           coalesce(sum(seconds), 0) AS total_seconds
    FROM calls GROUP BY ALL"""

UPLOAD_RECEIPTS = f"""
    WITH {CSV_RECORDS}
    SELECT file_id, count(status) AS n_records,
           count(*) FILTER (status = 'ok' AND label = 0) AS n_normal,
           count(*) FILTER (status = 'ok' AND label = 1) AS n_toxic,
           count(*) FILTER (status <> 'ok') AS n_rejected
    FROM comment_files LEFT JOIN records USING (file_id) GROUP BY file_id"""

USED_SLOT_IDF = f"""
    WITH {USABLE}, {hashed_terms("usable")}
    SELECT slot, count(DISTINCT comment_id) AS doc_freq,
           ln((SELECT count(*) + 1 FROM usable) / (doc_freq + 1)) AS idf
    FROM terms GROUP BY slot"""

TRAINING_TABLE = f"""
    WITH {USABLE}, {REQUESTS}, {GROUND_TRUTH}
    SELECT 'dataset' AS source, comment_id AS example_id, content, label FROM usable
    UNION ALL
    SELECT 'verdict', request_id, content, label
    FROM requests JOIN truths USING (request_id) WHERE content IS NOT NULL"""
