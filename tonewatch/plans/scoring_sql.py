"""DuckDB reference SQL for the ``scoring`` queries."""

from tonewatch.plans.shared_sql import (
    REQUESTS,
    SCORED_REQUESTS,
    SERVICE_LABEL,
    USABLE,
    forest_scores,
    hashed_terms,
    quality,
    tree_nodes,
    utc,
    words_of,
)

PARSE_REQUESTS = f"""
    WITH {REQUESTS}
    SELECT request_id, user_id,
           CASE WHEN NOT is_object THEN 'not_an_object' WHEN content IS NULL THEN 'bad_text'
                ELSE 'ok' END AS status,
           content
    FROM requests"""

RESPONSES = f"""
    WITH RECURSIVE {SCORED_REQUESTS}
    SELECT request_id, if(content IS NULL, 'invalid', 'ok') AS status,
           round(1 - p, 3) AS normal_probability, round(p, 3) AS hate_probability,
           {SERVICE_LABEL} AS label
    FROM requests LEFT JOIN scores USING (content)"""

PREDICT_COMMENTS = f"""
    WITH RECURSIVE {forest_scores("labelled_comments")}
    SELECT comment_id, content AS comment, (p > 0.5)::INT AS predicted_label,
           if(p IS NULL, NULL, [1 - p, p]) AS probability,
           ['позитивный', 'негативный'][predicted_label + 1] AS display_label
    FROM labelled_comments LEFT JOIN scores USING (content)"""

_LATEST_TWO_MODELS = """(
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM saved_models QUALIFY age <= 2)"""

RESCORE_AFTER_RETRAIN = f"""
    WITH RECURSIVE {REQUESTS}, {forest_scores("requests", _LATEST_TWO_MODELS)},
    answers AS (
        SELECT request_id, model_id, age, p, {SERVICE_LABEL} AS label,
               received_at < {utc("saved_at")} AS came_before
        FROM requests JOIN scores USING (content) JOIN {_LATEST_TWO_MODELS} USING (model_id))
    SELECT request_id, newer.model_id, round(newer.p, 3) AS hate_probability, newer.label,
           if(newer.came_before, older.label, NULL) AS previous_label
    FROM (SELECT * FROM answers WHERE age = 1) AS newer
    LEFT JOIN (SELECT * FROM answers WHERE age = 2) AS older USING (request_id)"""

EVALUATE_SAVED_MODELS = f"""
    WITH RECURSIVE {USABLE}, {forest_scores("usable", "saved_models")},
    judged AS (
        SELECT model_id, label, round(p, 9) AS score FROM usable JOIN scores USING (content)),
    {quality("judged", "model_id")}
    SELECT model_id, n_comments, f1_score, precision, recall, auc FROM quality"""

FOREST_SIZE_CURVE = f"""
    WITH RECURSIVE {USABLE}, {forest_scores("usable")},
    by_size AS (
        SELECT text_id, num_trees, round(favg(share), 9) AS score
        FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS num_trees FROM visits WHERE slot IS NULL)
        WHERE tree_no < num_trees GROUP BY ALL),
    judged AS (
        SELECT num_trees, label, score, round(p, 9) AS of_all_trees
        FROM usable JOIN scores USING (content) JOIN by_size USING (text_id)),
    {quality("judged", "num_trees")}
    SELECT num_trees, avg(((score > 0.5)::INT = label)::INT) AS accuracy, auc,
           count(*) FILTER ((score > 0.5) <> (of_all_trees > 0.5)) AS n_changed
    FROM judged JOIN quality USING (num_trees) GROUP BY ALL"""

FEATURE_IMPORTANCE = f"""
    WITH {tree_nodes()}, {hashed_terms("labelled_comments")},
    massed AS (SELECT *, count_0 * count_1 / (count_0 + count_1) AS mass FROM nodes),
    splits AS (
        SELECT parent.tree_id, parent.slot, parent.mass - l.mass - r.mass AS gain,
               sum(gain) OVER (PARTITION BY parent.tree_id) AS tree_gain
        FROM massed AS parent
        JOIN massed AS l ON l.tree_id = parent.tree_id AND l.node_no = parent.left_child
        JOIN massed AS r ON r.tree_id = parent.tree_id AND r.node_no = parent.right_child),
    top_words AS (
        SELECT slot, term AS top_word, count(*) AS n FROM terms WHERE term <> '' GROUP BY slot, term
        QUALIFY row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, term) = 1)
    SELECT slot, count(*) AS n_splits,
           sum(if(tree_gain > 0, gain / tree_gain, 0))
               / (SELECT count(DISTINCT tree_id) FROM splits WHERE tree_gain > 0) AS importance,
           top_word, coalesce(n, 0) AS top_word_count
    FROM splits LEFT JOIN top_words USING (slot) GROUP BY slot, top_word, n"""

EXPLAIN_TOXIC_REQUESTS = f"""
    WITH RECURSIVE {SCORED_REQUESTS},
    credits AS (
        SELECT text_id, credited_slot AS slot,
               sum(credit) / (SELECT count(DISTINCT tree_id) FROM nodes) AS contribution
        FROM visits GROUP BY text_id, credited_slot)
    SELECT request_id, row_number() OVER strongest::INT AS reason_rank, slot, term, contribution
    FROM scored JOIN credits USING (text_id)
    JOIN (SELECT text_id, slot, min(term) AS term FROM terms GROUP BY ALL) USING (text_id, slot)
    WHERE p > 0.5005 AND round(contribution, 9) > 0
    WINDOW strongest AS (PARTITION BY request_id ORDER BY round(contribution, 9) DESC, slot)
    QUALIFY reason_rank <= 3"""

WORD_BIAS = f"""
    WITH RECURSIVE {USABLE}, {forest_scores("usable")},
    rated AS (SELECT comment_id, label, round(p, 9) AS p FROM usable JOIN scores USING (content)),
    holders AS (
        SELECT * FROM (SELECT DISTINCT word, comment_id FROM {words_of("usable")})
        JOIN rated USING (comment_id) QUALIFY count(*) OVER (PARTITION BY word) >= 10),
    pairs AS (
        SELECT own.word, own.label, shared.word IS NOT NULL AS both_hold,
               (1 + sign(own.p - other.p) * (own.label - other.label)) / 2 AS in_order
        FROM holders AS own JOIN rated AS other ON own.label <> other.label
        LEFT JOIN holders AS shared
            ON shared.word = own.word AND shared.comment_id = other.comment_id),
    areas AS (
        SELECT word, avg(in_order) FILTER (both_hold) AS within_auc,
               avg(in_order) FILTER (NOT both_hold AND label = 0) AS false_alarm_auc,
               avg(in_order) FILTER (NOT both_hold AND label = 1) AS miss_auc
        FROM pairs GROUP BY word)
    SELECT * FROM (
        SELECT word, count(*) FILTER (label = 1) AS n_toxic,
               count(*) FILTER (label = 0) AS n_normal,
               count(*) FILTER (label = 0 AND p > 0.5005) AS false_positives,
               count(*) FILTER (label = 1 AND p <= 0.5005) AS false_negatives
        FROM holders GROUP BY word)
    LEFT JOIN areas USING (word)"""
