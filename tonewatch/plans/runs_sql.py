"""DuckDB reference SQL for the ``runs`` queries."""

from tonewatch.plans.shared_sql import quality

_VALID_SCORES = """
    used AS (
        SELECT DISTINCT *, (score > 0.5)::INT AS prediction
        FROM past_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"""

_QUALITY = f"{_VALID_SCORES}, {quality('used', 'run_id')}"

LOG_RUN_METRICS = f"""
    WITH {_QUALITY},
    entries AS (
        SELECT run_id, experiment, 'metric' AS kind,
               unnest(['f1_score', 'precision', 'recall', 'auc']) AS name,
               round_even(round(1000 * unnest([f1_score, precision, recall, auc]), 9), 0) / 1000
                   AS value
        FROM quality JOIN training_runs USING (run_id)
        UNION ALL
        SELECT run_id, experiment, 'param', unnest(['num_features', 'num_trees', 'max_depth']),
               unnest([num_features, num_trees, max_depth])
        FROM quality JOIN training_runs USING (run_id))
    SELECT * FROM entries WHERE value IS NOT NULL"""

CONFUSION_MATRIX = f"""
    WITH {_VALID_SCORES}
    SELECT run_id, cell.label, cell.prediction,
           count(*) FILTER (used.label = cell.label AND used.prediction = cell.prediction)
               AS n_comments
    FROM used, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(label, prediction) GROUP BY ALL"""

CLASS_AND_WEIGHTED_METRICS = f"""
    WITH {_QUALITY}
    SELECT run_id, if(class = 1, 'toxic', 'normal') AS scope, support, precision, recall, f1_score
    FROM classes
    UNION ALL
    SELECT run_id, 'weighted', n_comments, precision, recall, f1_score FROM quality"""

AUC_EXACT = f"WITH {_QUALITY} SELECT run_id, n_toxic, n_normal, auc FROM quality"

AUC_CONFIDENCE_INTERVAL = f"""
    WITH {_VALID_SCORES},
    placements AS (
        SELECT one.run_id, one.label, one.comment_id,
               avg((1 + sign(one.score - other.score) * (one.label - other.label)) / 2) AS in_order
        FROM used AS one
        JOIN used AS other ON one.run_id = other.run_id AND one.label <> other.label
        GROUP BY ALL),
    classes AS (
        SELECT run_id, avg(in_order) AS share, var_samp(in_order) / count(*) AS variance
        FROM placements GROUP BY run_id, label HAVING count(*) >= 2)
    SELECT run_id, avg(share) AS auc, greatest(auc - 1.96 * sqrt(sum(variance)), 0) AS auc_low,
           least(auc + 1.96 * sqrt(sum(variance)), 1) AS auc_high
    FROM classes GROUP BY run_id HAVING count(*) = 2"""

ROC_CURVE = f"""
    WITH {_VALID_SCORES}
    SELECT DISTINCT run_id, score AS threshold,
           (sum(label) OVER falling)::BIGINT AS true_positives,
           (sum(1 - label) OVER falling)::BIGINT AS false_positives,
           true_positives / nullif(sum(label) OVER run, 0) AS recall,
           false_positives / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS precision
    FROM used
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)"""

THRESHOLD_FOR_PRECISION = f"""
    WITH cuts AS (
        SELECT *, true_positives + false_positives AS n, unnest([80, 90, 95, 99]) AS target_percent
        FROM ({ROC_CURVE})),
    lowest AS (
        SELECT * FROM cuts WHERE 100 * true_positives >= target_percent * n
        QUALIFY row_number() OVER (PARTITION BY run_id, target_percent ORDER BY threshold) = 1)
    SELECT run_id, target_percent, threshold, coalesce(n, 0) AS n_flagged, precision, recall
    FROM (SELECT DISTINCT run_id, target_percent FROM cuts)
    LEFT JOIN lowest USING (run_id, target_percent)"""

CALIBRATION_BINS = f"""
    WITH {_VALID_SCORES}
    SELECT run_id, least(floor(score * 10), 9)::INT AS bin, count(*) AS n_comments,
           avg(score) AS mean_score, avg(label) AS toxic_share,
           avg(pow(score - label, 2)) AS squared_error
    FROM used GROUP BY ALL"""

DECISION_RULE_GAP = """
    SELECT DISTINCT run_id, comment_id, (score > 0.5)::INT AS prediction,
           if(score > 0.5005, 'Toxic comment', 'Normal comment') AS service_label,
           prediction = 1 AND service_label = 'Normal comment' AS rules_differ
    FROM past_scores WHERE score BETWEEN 0 AND 1"""

COMPARE_CONSECUTIVE_RUNS = f"""
    WITH {_VALID_SCORES},
    successions AS (
        SELECT run_id, lag(run_id) OVER (PARTITION BY experiment ORDER BY started_at, run_id)
                   AS previous_run_id
        FROM training_runs WHERE run_id IN (SELECT run_id FROM used))
    SELECT later.run_id, previous_run_id, count(earlier.score) AS n_shared,
           count(*) FILTER (later.prediction = later.label AND earlier.prediction <> earlier.label)
               AS n_fixed,
           count(*) FILTER (later.prediction <> later.label AND earlier.prediction = earlier.label)
               AS n_broken,
           avg(abs(later.score - earlier.score)) AS mean_score_change
    FROM used AS later JOIN successions USING (run_id)
    LEFT JOIN used AS earlier
        ON earlier.run_id = previous_run_id AND earlier.comment_id = later.comment_id
    WHERE previous_run_id IS NOT NULL GROUP BY ALL"""

WORST_ERRORS = f"""
    WITH {_VALID_SCORES}
    SELECT run_id, if(used.label = 0, 'false_positive', 'false_negative') AS error_kind,
           row_number() OVER worst::INT AS error_rank, comment_id, score, content
    FROM used LEFT JOIN labelled_comments USING (comment_id) WHERE prediction <> used.label
    WINDOW worst AS (
        PARTITION BY run_id, used.label ORDER BY if(used.label = 0, -score, score), comment_id)
    QUALIFY error_rank <= 20"""
