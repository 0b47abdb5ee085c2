"""DuckDB reference SQL for the ``preparation`` queries."""

from tonewatch.plans.shared_sql import CSV_RECORDS, USABLE

INGEST_COMMENT_CSV = f"WITH {CSV_RECORDS} SELECT * FROM records"

EXPORT_COMMENTS_CSV = """
    SELECT nullif(content, '') AS content, label FROM labelled_comments WHERE label IN (0, 1)"""

VALIDATE_LABELLED_COMMENTS = """
    SELECT comment_id, content, label,
           CASE WHEN content IS NULL THEN 'missing_content'
                WHEN label IS NULL THEN 'missing_label'
                WHEN label NOT IN (0, 1) THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM labelled_comments"""

LABEL_COUNTS = """
    SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY count(*) DESC, label)::INT AS frequency_rank
    FROM labelled_comments WHERE label IS NOT NULL GROUP BY label"""

LABEL_INDEX = """
    SELECT comment_id, label,
           dense_rank() OVER (ORDER BY n_rows DESC, label::VARCHAR)::DOUBLE - 1 AS indexed_label,
           dense_rank() OVER (ORDER BY label::VARCHAR)::DOUBLE - 1 AS alphabetical_index
    FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n_rows
          FROM labelled_comments WHERE content IS NOT NULL AND label IS NOT NULL)"""

CLASS_POSITIONS = """
    SELECT comment_id, label,
           row_number() OVER (PARTITION BY label ORDER BY comment_id) - 1 AS class_position,
           count(*) OVER (PARTITION BY label) AS class_size
    FROM labelled_comments WHERE label IN (0, 1)"""

CLASS_SLICES = f"""
    WITH numbered AS (
        SELECT comment_id, label, class_position, least(50000, count(*) OVER () // 10) AS cut
        FROM ({CLASS_POSITIONS}))
    SELECT 'test' AS dataset, * EXCLUDE (cut) FROM numbered WHERE class_position < cut
    UNION ALL
    SELECT 'train_1', * EXCLUDE (cut) FROM numbered WHERE class_position BETWEEN cut AND 4 * cut - 1
    UNION ALL
    SELECT 'train_2', * EXCLUDE (cut) FROM numbered WHERE class_position >= cut"""

SEEDED_SHUFFLE = """
    SELECT comment_id, content, label,
           row_number() OVER (ORDER BY md5('42:' || comment_id), comment_id) - 1
               AS shuffled_position
    FROM labelled_comments WHERE label IN (0, 1)"""

HASH_SPLIT = f"WITH {USABLE} SELECT comment_id, label, bucket, side FROM usable"
