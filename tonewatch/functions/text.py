"""Tokenization and stop word removal for the classifier.

* tokens: the lowercased text split on every ASCII whitespace character;
* terms: tokens with stop words removed, used as model input;
* words: non-empty terms, used in reports.

Expressions are built as SQL strings because ``isin`` would make several JVM calls per stop word.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, LF, vertical tab, form feed and CR: everything Java's ``\s`` matches other than the space.
_OTHER_SEPARATORS = "\t\n\x0b\f\r"


def _normalize_separators(text_col: str) -> str:
    """Replace separators with spaces so that ``split`` does not recompile a regex for each row."""
    normalized_expr = f"`{text_col}`"
    for separator in _OTHER_SEPARATORS:
        normalized_expr = f"replace({normalized_expr}, chr({ord(separator)}), ' ')"
    return normalized_expr


def _tokens(text_col: str) -> str:
    split_expr = f"split(lower(rtrim({_normalize_separators(text_col)})), ' ')"
    return rf"if(`{text_col}` RLIKE r'\A\s++\z', array(), {split_expr})"


def tokenize(text_col: str) -> Column:
    """Tokenize a column like MLlib's ``Tokenizer``, but null-safe and independent of JVM locale.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty string
    yields one empty token, and a whitespace-only string yields none.
    """
    return F.expr(_tokens(text_col))


def remove_tokens(array_expr: str, excluded: Sequence[str]) -> Column:
    """Remove ``excluded`` strings from an array expression, preserving order and duplicates."""
    # Hex literals avoid the need to escape quotes and backslashes.
    in_list = ", ".join(
        f"CAST(X'{word.encode().hex()}' AS STRING)" for word in excluded
    )
    return F.expr(
        f"filter({array_expr}, piece -> piece NOT IN ({in_list}))"
        if in_list
        else array_expr
    )


def extract_terms(text_col: str, stop_words: Sequence[str]) -> Column:
    """Tokenize a column and remove stop words, keeping empty tokens."""
    return remove_tokens(_tokens(text_col), stop_words)


def extract_words(text_col: str, stop_words: Sequence[str]) -> Column:
    """Tokenize a column and remove stop words and empty tokens."""
    return remove_tokens(
        f"split(lower({_normalize_separators(text_col)}), ' ')", ["", *stop_words]
    )
