"""Word-level counterparts of the hashed features: counts, TF-IDF weights and hash collisions.

All counts use map-side partial aggregation, so frequent words do not cause skew: a word that
appears in a third of all comments is still shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.functions.decisions import round_for_comparison
from tonewatch.functions.metrics import gini_gain, inverse_document_frequency
from tonewatch.operators import features, ordering
from tonewatch.sources import storage

# Maximum number of frequent words to broadcast. Keys are at most 65 bytes, so this is under 40 MB.
COMMON_WORDS = 400_000


def count_occurrences(df: DataFrame, words_col: Column) -> DataFrame:
    """Count the occurrences (``n_occurrences``) of each ``word`` in the array ``words_col``."""
    exploded = df.select(F.explode(words_col).alias("word"))
    return exploded.groupBy("word").agg(F.count("*").alias("n_occurrences"))


def most_frequent_word(among: Column | None = None) -> Column:
    """Return an aggregate that selects the most frequent word from ``count_occurrences`` output.

    ``among`` optionally filters the candidate rows. Ties go to the first word in code point order.
    """
    sort_key = F.struct((-F.col("n_occurrences")).alias("rarity"), "word")
    return F.min(sort_key if among is None else F.when(among, sort_key))["word"]


def word_counts(comments: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct ``word`` per ``comment_id``, without a shuffle.

    Each comment's words are sorted and then run-length encoded.
    """

    def is_run_boundary(pos: Column) -> Column:
        return ~F.get("words", pos).eqNullSafe(F.get("words", pos - 1))

    def encode_run(start: Column, run_index: Column) -> Column:
        length = F.get("changes", run_index + 1) - start
        return F.struct(F.get("words", start).alias("word"), length.alias("count"))

    return (
        comments.withColumn(
            "words", F.sort_array(text.extract_words("content", stop_words))
        )
        .withColumn(
            "changes", F.filter(F.sequence(F.lit(0), F.size("words")), is_run_boundary)
        )
        .select("comment_id", F.inline(F.transform("changes", encode_run)))
        .filter(F.col("word").isNotNull())
    )


def word_weights(comments: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute ``n_occurrences``, ``doc_freq`` and ``idf`` for each ``word``."""
    n_comments = comments.count()
    return (
        word_counts(comments, stop_words)
        .groupBy("word")
        .agg(F.sum("count").alias("n_occurrences"), F.count("*").alias("doc_freq"))
        .withColumn(
            "idf", inverse_document_frequency(F.col("doc_freq"), F.lit(n_comments))
        )
    )


def _short_key() -> Column:
    """Build a bounded-length join key: ``word``, or its SHA-256 digest if it exceeds 64 bytes.

    Digests are prefixed with a space, which no word can contain, so they never collide with a word.
    """
    digest = F.concat(F.lit(" "), F.sha2("word", 256))
    return (
        F.when(F.octet_length("word") <= 64, F.col("word"))
        .otherwise(digest)
        .alias("key")
    )


def _with_idf(counts: DataFrame, weights: DataFrame, common_words: int) -> DataFrame:
    """Join word counts to their ``idf``, avoiding skew on frequent words.

    The most frequent words use a broadcast join of bounded size. Only the remaining rare words go
    through a shuffle join with the full vocabulary.
    """
    keyed_counts = counts.select("*", _short_key())
    idf_lookup = storage.materialize(weights.select(_short_key(), "idf"), "words")
    if idf_lookup.count() <= common_words:
        return keyed_counts.join(F.broadcast(idf_lookup), "key")
    common_idf = idf_lookup.orderBy("idf", "key").limit(common_words)
    broadcast_idf = F.broadcast(storage.materialize(common_idf, "common-words"))
    rare_with_idf = keyed_counts.join(broadcast_idf, "key", "left_anti").join(
        idf_lookup, "key"
    )
    return keyed_counts.join(broadcast_idf, "key").unionByName(rare_with_idf)


def top_tfidf_words(
    comments: DataFrame,
    stop_words: Sequence[str],
    top_n: int = 3,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return the ``top_n`` words per comment, ranked by TF-IDF ``weight``."""
    weights = word_weights(comments, stop_words)
    tfidf = _with_idf(word_counts(comments, stop_words), weights, common_words).select(
        "comment_id", "word", (F.col("count") * F.col("idf")).alias("weight")
    )
    sort_cols = [round_for_comparison(F.col("weight")).desc(), "word"]
    top_words = ordering.top_n_per_group(
        tfidf, ["comment_id"], sort_cols, top_n, "word_rank"
    )
    return top_words.select("comment_id", "word_rank", "word", "weight")


def count_hash_collisions(
    comments: DataFrame, stop_words: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Compute hash collision statistics for each feature vector size in ``sizes``.

    ``masked_occurrences`` counts the occurrences of all but the most frequent term in each slot.
    """
    terms = count_occurrences(comments, text.extract_terms("content", stop_words))
    for size in sizes:
        terms = features.with_slot(terms, "word", size, name=str(size))
    term_slots = terms.unpivot(
        "n_occurrences", [str(size) for size in sizes], "size", "slot"
    )
    slot_stats = term_slots.groupBy(
        F.col("size").cast("int").alias("num_features"), "slot"
    ).agg(
        F.count("*").alias("terms"),
        (F.sum("n_occurrences") - F.max("n_occurrences")).alias("masked"),
    )
    # Add one empty slot per size so that every size gets an output row, even with no terms.
    empty_slots = storage.create_local_dataframe(
        comments.sparkSession,
        ({"num_features": size, "terms": 0, "masked": 0} for size in sizes),
        "num_features int, slot int, terms bigint, masked bigint",
    )
    return (
        slot_stats.unionByName(empty_slots)
        .groupBy("num_features")
        .agg(
            F.sum("terms").alias("n_terms"),
            F.count_if(F.col("terms") >= 1).alias("used_slots"),
            F.count_if(F.col("terms") >= 2).alias("shared_slots"),
            F.max("terms").alias("max_terms_in_slot"),
            F.sum("masked").alias("masked_occurrences"),
        )
    )


def token_profile(comments: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Summarize token counts per label, including empty tokens and stop words."""
    token_counts = comments.withColumn("tokens", text.tokenize("content")).select(
        "label",
        F.size("tokens").alias("all"),
        F.size(F.array_remove("tokens", "")).alias("filled"),
        F.size(text.remove_tokens("tokens", ["", *stop_words])).alias("words"),
    )
    return token_counts.groupBy("label").agg(
        F.count("*").alias("n_comments"),
        F.sum("all").alias("n_tokens"),
        F.sum(F.col("all") - F.col("filled")).alias("n_empty_tokens"),
        F.sum(F.col("filled") - F.col("words")).alias("n_stop_tokens"),
        F.count_if(F.col("words") == 0).alias("n_wordless"),
        F.max("all").cast("bigint").alias("max_tokens"),
    )


def top_words_by_gini_gain(
    comments: DataFrame, stop_words: Sequence[str], top_n: int = 200
) -> DataFrame:
    """Return the ``top_n`` words, ranked by the Gini ``gain`` of splitting on their presence."""
    class_count_exprs = (
        F.count_if(F.col("label") == 1).alias("n_toxic"),
        F.count_if(F.col("label") == 0).alias("n_normal"),
    )
    total_toxic, total_normal = comments.agg(*class_count_exprs).first()
    distinct_words = F.explode(
        F.array_distinct(text.extract_words("content", stop_words))
    )
    gain = gini_gain(
        F.col("n_normal"), F.col("n_toxic"), F.lit(total_normal), F.lit(total_toxic)
    )
    sort_cols = [F.round("gain", 12).desc(), "word"]
    return (
        comments.select("label", distinct_words.alias("word"))
        .groupBy("word")
        .agg(*class_count_exprs)
        .withColumn("gain", gain)
        .orderBy(sort_cols)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(sort_cols)).alias("word_rank"), "*")
    )
