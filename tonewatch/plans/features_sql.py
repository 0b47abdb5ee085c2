"""DuckDB reference SQL for the ``features`` queries."""

from tonewatch.plans.shared_sql import USABLE, hashed_terms, tokens, words_of

_STOP_LIST = "(SELECT list(word) AS stop_list FROM stop_words)"

TOKENIZE_COMMENTS = f"""
    SELECT comment_id, {tokens("content")} AS tokens, len(tokens)::INT AS n_tokens
    FROM labelled_comments"""

REMOVE_STOP_WORDS = f"""
    SELECT comment_id, list_filter(tokens, lambda t: NOT list_contains(stop_list, t)) AS terms,
           (n_tokens - len(terms))::INT AS n_removed
    FROM ({TOKENIZE_COMMENTS}), {_STOP_LIST}"""

HASHED_TERM_COUNTS = f"""
    WITH {hashed_terms("labelled_comments")},
    vectors AS (
        SELECT comment_id, list(slot ORDER BY slot) AS slots, list(n ORDER BY slot) AS counts
        FROM (SELECT comment_id, slot, count(*)::INT AS n FROM terms GROUP BY ALL) GROUP BY ALL)
    SELECT comment_id, coalesce(slots, []) AS slots, coalesce(counts, []) AS counts
    FROM labelled_comments LEFT JOIN vectors USING (comment_id) WHERE content IS NOT NULL"""

_SLOT_WEIGHTS = f"""
    {USABLE}, {hashed_terms("usable")},
    weights AS (
        SELECT slot::INT AS slot, count(DISTINCT comment_id) FILTER (side = 'train') AS doc_freq,
               ln((SELECT count(*) + 1 FROM usable WHERE side = 'train') / (doc_freq + 1)) AS idf
        FROM range(20000) AS every(slot) LEFT JOIN terms USING (slot) GROUP BY slot)"""

SLOT_IDF = f"WITH {_SLOT_WEIGHTS} SELECT * FROM weights"

TFIDF_FEATURES = f"""
    WITH {_SLOT_WEIGHTS}
    SELECT comment_id, slot, side, count(*) * any_value(idf) AS weight
    FROM terms JOIN weights USING (slot) GROUP BY ALL"""

_VOCABULARY = f"""
    {USABLE}, words AS {words_of("usable")},
    vocabulary AS (
        SELECT word, count(*) AS n_occurrences, count(DISTINCT comment_id) AS doc_freq,
               ln((SELECT count(*) + 1 FROM usable) / (doc_freq + 1)) AS idf
        FROM words GROUP BY word)"""

TERM_IDF = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TOP_WORDS_PER_COMMENT = f"""
    WITH {_VOCABULARY}
    SELECT comment_id, row_number() OVER heaviest::INT AS word_rank, word, weight
    FROM (SELECT comment_id, word, count(*) * any_value(idf) AS weight
          FROM words JOIN vocabulary USING (word) GROUP BY ALL)
    WINDOW heaviest AS (PARTITION BY comment_id ORDER BY round(weight, 9) DESC, word)
    QUALIFY word_rank <= 3"""

HASH_COLLISIONS = f"""
    WITH {USABLE}, {hashed_terms("usable")},
    sizes AS (SELECT unnest([5000, 20000, 65536, 262144]) AS num_features),
    slots AS (
        SELECT num_features, count(*) AS n_terms, sum(n) - max(n) AS masked
        FROM (SELECT term, hash, count(*) AS n FROM terms GROUP BY ALL), sizes
        GROUP BY num_features, (hash % num_features + num_features) % num_features)
    SELECT num_features, coalesce(sum(slots.n_terms), 0)::BIGINT AS n_terms,
           count(slots.n_terms) AS used_slots, count(*) FILTER (slots.n_terms > 1) AS shared_slots,
           coalesce(max(slots.n_terms), 0) AS max_terms_in_slot,
           coalesce(sum(masked), 0)::BIGINT AS masked_occurrences
    FROM sizes LEFT JOIN slots USING (num_features) GROUP BY num_features"""

CLASS_TOKEN_PROFILE = f"""
    WITH {USABLE},
    sizes AS (
        SELECT label, len(tokens) AS n, len(list_filter(tokens, lambda t: t = '')) AS n_empty,
               len(list_filter(tokens, lambda t: list_contains(stop_list, t))) AS n_stop
        FROM (SELECT label, {tokens("content")} AS tokens FROM usable), {_STOP_LIST})
    SELECT label, count(*) AS n_comments, sum(n)::BIGINT AS n_tokens,
           sum(n_empty)::BIGINT AS n_empty_tokens, sum(n_stop)::BIGINT AS n_stop_tokens,
           count(*) FILTER (n = n_empty + n_stop) AS n_wordless, max(n) AS max_tokens
    FROM sizes GROUP BY label"""


def _weighted_gini(toxic: str, normal: str) -> str:
    return f"coalesce(2 * ({toxic}) * ({normal}) / nullif({toxic} + {normal}, 0), 0)"


CLASS_SEPARATING_WORDS = f"""
    WITH {USABLE},
    totals AS (
        SELECT count(*) FILTER (label = 1) AS toxic, count(*) FILTER (label = 0) AS normal
        FROM usable),
    holders AS (
        SELECT word, count(DISTINCT comment_id) FILTER (label = 1) AS n_toxic,
               count(DISTINCT comment_id) FILTER (label = 0) AS n_normal
        FROM {words_of("usable")} GROUP BY word),
    gains AS (
        SELECT holders.*, ({_weighted_gini("toxic", "normal")} - {_weighted_gini("n_toxic", "n_normal")}
                   - {_weighted_gini("toxic - n_toxic", "normal - n_normal")})
                   / (toxic + normal) AS gain
        FROM holders, totals)
    SELECT row_number() OVER (ORDER BY round(gain, 12) DESC, word)::INT AS word_rank, *
    FROM gains QUALIFY word_rank <= 200"""
