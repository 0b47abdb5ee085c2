"""Shared CTEs for the DuckDB reference queries used to test the Spark queries.

They favour clarity over speed and share no code with the Spark implementation: even term hashing
and tree traversal are implemented in SQL.
"""

_SEPARATOR = r"[ \t-\r]"
_UINT32_MODULUS = 1 << 32

# The MurmurHash3 x86-32 multipliers and increment, in order of use.
_MURMUR_CONSTANTS = (0xCC9E2D51, 0x1B873593, 0xE6546B64, 0x85EBCA6B, 0xC2B2AE35)


def tokens(text_expr: str) -> str:
    """Return a SQL expression that splits ``text_expr`` into a list of lowercase tokens."""
    trimmed = rf"regexp_replace({text_expr}, '{_SEPARATOR}+\z', '')"
    return f"""CASE WHEN regexp_full_match({text_expr}, '{_SEPARATOR}+') THEN []
                    ELSE string_split_regex(lower({trimmed}), '{_SEPARATOR}') END"""


def utc(timestamp_expr: str) -> str:
    """Return a SQL expression that converts a timestamp to UTC without a time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def terms_of(table: str) -> str:
    """Return a subquery that explodes ``content`` into one row per ``term``, minus stop words."""
    return f"""(
        SELECT * FROM (SELECT *, unnest({tokens("content")}) AS term FROM {table})
        WHERE term NOT IN (SELECT word FROM stop_words))"""


def words_of(table: str) -> str:
    """Return a subquery that explodes ``content`` into one row per ``word`` (non-empty term)."""
    return f"(SELECT * EXCLUDE (term), term AS word FROM {terms_of(table)} WHERE term <> '')"


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % {_UINT32_MODULUS} | (({value}) >> {32 - bits}))"


def _xor_shift_right(value: str, bits: int) -> str:
    return f"xor({value}, {value} >> {bits})"


def hashed_terms(table: str) -> str:
    """Build the ``terms`` CTE: ``terms_of(table)`` plus each term's signed ``hash`` and ``slot``."""
    c1, c2, increment, fmix_c1, fmix_c2 = _MURMUR_CONSTANTS
    block = " || ".join(
        f"substr(digits, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    scrambled = _rotate_left(
        f"('0x' || {block})::UBIGINT::HUGEINT * {c1} % {_UINT32_MODULUS}", 15
    )
    return f"""
    unhashed AS {terms_of(table)},
    blocks AS (
        SELECT term, size, list_transform(
                   range((size + 3) // 4), lambda i: {scrambled} * {c2} % {_UINT32_MODULUS}) AS ks
        FROM (SELECT DISTINCT term, strlen(term) AS size, hex(encode(term)) || '000000' AS digits
              FROM unhashed)),
    absorbed AS (
        SELECT term, xor(xor(size, coalesce(ks[size // 4 + 1], 0)), list_reduce(
                   list_prepend(42, ks[1:size // 4]),
                   lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {increment}) % {_UINT32_MODULUS})) AS h0
        FROM blocks),
    hashes AS (
        SELECT term, {_xor_shift_right("h0", 16)} * {fmix_c1} % {_UINT32_MODULUS} AS h1,
               {_xor_shift_right("h1", 13)} * {fmix_c2} % {_UINT32_MODULUS} AS h2,
               (({_xor_shift_right("h2", 16)} + {_UINT32_MODULUS // 2}) % {_UINT32_MODULUS} - {_UINT32_MODULUS // 2})::BIGINT AS hash
        FROM absorbed),
    terms AS (
        SELECT unhashed.*, hash, ((hash % 20000 + 20000) % 20000)::INT AS slot
        FROM unhashed JOIN hashes USING (term))"""


NEWEST_MODEL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)


def tree_nodes(models: str = NEWEST_MODEL) -> str:
    """Build the ``nodes`` CTE: every tree node of ``models``, with its toxic class ``share``."""
    return f"""
    nodes AS (
        SELECT *, if(toxic_is_second, count_1, count_0) / (count_0 + count_1) AS share
        FROM (SELECT model_id, tree_id, tree_no, class_labels[2] = '1' AS toxic_is_second,
                     generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
              FROM forest_trees JOIN {models} USING (model_id)))"""


def forest_scores(table: str, models: str = NEWEST_MODEL) -> str:
    """Build the ``scores`` CTE: the probability ``p`` per model for each ``content`` in ``table``.

    Intermediate CTEs include ``terms``, ``nodes``, ``texts`` and ``visits`` (the nodes on each
    text's decision paths). The enclosing statement must begin with ``WITH RECURSIVE``.
    """
    return f"""
    texts AS (
        SELECT row_number() OVER (ORDER BY content) AS text_id, content
        FROM (SELECT DISTINCT content FROM {table} WHERE content IS NOT NULL)),
    {hashed_terms("texts")},
    {tree_nodes(models)},
    features AS (
        SELECT text_id, model_id, slot, count(*) * any_value(weight) AS feature
        FROM terms JOIN (SELECT model_id, generate_subscripts(idf, 1) - 1 AS slot,
                                unnest(idf) AS weight FROM {models}) USING (slot)
        GROUP BY ALL),
    visits AS (
        SELECT text_id, nodes.*, NULL::INT AS credited_slot, 0::DOUBLE AS credit
        FROM texts, nodes WHERE node_no = 0
        UNION ALL
        SELECT parent.text_id, child.*, parent.slot, child.share - parent.share
        FROM visits AS parent
        LEFT JOIN features USING (text_id, model_id, slot)
        JOIN nodes AS child ON child.tree_id = parent.tree_id AND child.node_no =
            if(coalesce(feature, 0) <= parent.threshold, parent.left_child, parent.right_child)),
    scores AS (
        SELECT content, text_id, model_id, p
        FROM (SELECT text_id, model_id, favg(share) AS p
              FROM visits WHERE slot IS NULL GROUP BY ALL)
        JOIN texts USING (text_id))"""


SERVICE_LABEL = """
    CASE WHEN p > 0.5005 THEN 'Toxic comment' WHEN p <= 0.5005 THEN 'Normal comment' END"""

USABLE = """
    usable AS (
        SELECT comment_id, content, label,
               (('0x' || md5('42:' || content)[:8])::BIGINT % 10000)::INT AS bucket,
               if(bucket < 8000, 'train', 'test') AS side
        FROM labelled_comments WHERE content IS NOT NULL AND label IN (0, 1))"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject those separately.
REQUESTS = rf"""
    objects AS (
        SELECT *, regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g') AS outside_strings,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
                     AND NOT regexp_matches(outside_strings, '(?i),\s*[\]}}]|nan|inf')
                    THEN body END AS object
        FROM (SELECT DISTINCT * FROM predict_requests)),
    last_text AS (
        SELECT request_id, arg_max_null(if(type = 'VARCHAR', value ->> '$', NULL), id) AS content
        FROM objects, json_each(object) WHERE key = 'text' GROUP BY request_id),
    requests AS (
        SELECT request_id, user_id, {utc("sent_at")} AS sent_at,
               {utc("received_at")} AS received_at,
               {utc("objects.received_at")}::DATE AS day, content, object IS NOT NULL AS is_object
        FROM objects LEFT JOIN last_text USING (request_id))"""

SCORED_REQUESTS = f"""
    {REQUESTS}, {forest_scores("requests")},
    scored AS (SELECT * FROM requests JOIN scores USING (content))"""

GROUND_TRUTH = """
    truths AS (
        SELECT request_id,
               first(label ORDER BY decided_at DESC NULLS LAST, verdict_id DESC) AS label
        FROM moderator_verdicts WHERE label IN (0, 1) GROUP BY request_id)"""

CSV_RECORDS = r"""
    lines AS (
        SELECT file_id, generate_subscripts(found, 1) - 1 AS record_no, unnest(found) AS line
        FROM (SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS found
              FROM comment_files)),
    fields AS (
        SELECT file_id, record_no, list_transform(
                   regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                   lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS field
        FROM lines WHERE record_no > 0),
    records AS (
        SELECT file_id, record_no, if(len(field) = 2, field[1], NULL) AS content,
               if(len(field) = 2 AND field[2] IN ('0', '1'), field[2], NULL)::INT AS label,
               CASE WHEN len(field) <> 2 THEN 'bad_shape'
                    WHEN field[1] IS NULL THEN 'missing_content'
                    WHEN field[2] IS NULL THEN 'missing_label'
                    WHEN field[2] NOT IN ('0', '1') THEN 'bad_label'
                    ELSE 'ok' END AS status
        FROM fields)"""


def quality(table: str, group_key: str) -> str:
    """Build the ``classes`` and ``quality`` CTEs: metrics of ``score`` against ``label`` by group.

    ROC AUC is computed from the rank sum, with tied scores assigned their mean rank.
    """
    return f"""
    classes AS (
        SELECT {group_key}, class, count(*) FILTER (label = class) AS support,
               count(*) FILTER (label = class AND (score > 0.5)::INT = class) AS correct,
               count(*) FILTER ((score > 0.5)::INT = class) AS claimed,
               coalesce(correct / nullif(claimed, 0), 0) AS precision,
               coalesce(correct / nullif(support, 0), 0) AS recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
        FROM (SELECT *, unnest([0, 1]) AS class FROM {table}) GROUP BY {group_key}, class),
    ranking AS (
        SELECT {group_key}, count(*) FILTER (label = 1) AS n_toxic,
               count(*) FILTER (label = 0) AS n_normal,
               (sum(mean_rank * label) - n_toxic * (n_toxic + 1) / 2)
                   / nullif(n_toxic * n_normal, 0) AS auc
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM {table}
              WINDOW rising AS (PARTITION BY {group_key} ORDER BY score))
        GROUP BY {group_key}),
    quality AS (
        SELECT {group_key}, n_toxic, n_normal, auc, n_toxic + n_normal AS n_comments,
               sum(precision * support) / sum(support) AS precision,
               sum(recall * support) / sum(support) AS recall,
               sum(f1_score * support) / sum(support) AS f1_score
        FROM classes JOIN ranking USING ({group_key}) GROUP BY ALL)"""


CALLS = """
    calls AS (
        SELECT DISTINCT *, if(isfinite(duration_s) AND duration_s >= 0, duration_s, NULL) AS seconds
        FROM access_log)"""
