"""Token counts for every prefix of a text, for byte-level BPE tokenizers.

A token sequence is the encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. The last token of a prefix is therefore the unique token that
ends there and is compatible with the last token of the preceding prefix. Dynamic programming gives
exact counts for all prefixes in one pass, so truncating to a token budget becomes a table lookup.
"""

import json
import os
from array import array
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache, partial
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonewatch.llm import batches, frames
from tonewatch.sources import storage

MAX_TOKENIZER_BYTES = 64 << 20

# Cache limits per Python worker, about 300 MB in total. Cached transitions and compatibility checks
# depend on the vocabulary rather than the input words, so they survive eviction of the unit cache.
_MAX_UNITS = 1_300_000
_MAX_MOVES_AND_FITS = 600_000

# A *unit* is a byte-level pre-token plus all its leading whitespace. Truncating a text never
# changes the preceding units, so counts can be cached per unit.
_PRETOKEN_PATTERN = regex.compile(
    r"\s*+(?:\p{L}+|(?<! )'(?:s|t|re|ve|m|ll|d)|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"
)
_LEADING_SPACE = regex.compile(r"\s*")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``directory`` (default: ``$TOKENIZER_DIR``).

    Only plain byte-level BPE is supported, since counts for other tokenizers would not be exact.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise storage.SizeLimitError(f"{name} is too large to broadcast")
    definition = path.read_text("utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_token_flags = ("lstrip", "rstrip", "single_word")
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in added_token_flags
        ),
    ]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    return definition


def _delta_encode(counts: list[int]) -> bytes:
    return array("h", map(sub, counts[1:], counts)).tobytes()


class _MemoDict(dict):
    """A dict that memoizes a function, since a lookup is much faster than a function call."""

    __slots__ = ("_compute", "_counter")

    def __init__(self, counter: "PrefixCounter", compute: Callable) -> None:
        self._counter, self._compute = counter, compute

    def __missing__(self, key: Hashable) -> object:
        self._counter.n_remembered += 1
        value = self[key] = self._compute(key)
        return value


class PrefixCounter:
    """Counts prefix tokens for one tokenizer using dynamic programming and bounded caches."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._merge = tokenizer.model.tokenize
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._beginnings = {
            token[:n] for token in self._tokens for n in range(len(token) + 1)
        }
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._forget()

    def _forget(self) -> None:
        self.n_remembered = 0
        self._moves = _MemoDict(
            self, lambda suffix: _MemoDict(self, partial(self._move, suffix))
        )
        self._fitting = _MemoDict(
            self, lambda token: _MemoDict(self, partial(self._fits, token))
        )
        self._steps_of = _MemoDict(self, self._unit_steps)

    def _move(
        self, suffix: str, byte: int
    ) -> tuple[_MemoDict, list[tuple[int, str, _MemoDict]]]:
        """Consume a byte and return the next transitions and the tokens ending here, longest first.

        ``suffix`` is the longest suffix of the input so far that is a prefix of some token. Each
        token is returned with its negative start offset and a lookup of compatible predecessors.
        """
        suffix += chr(_BYTE_TO_UNICODE.get(byte, byte))
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        tokens = filter(
            None, (self._tokens.get(suffix[start:]) for start in range(len(suffix)))
        )
        return self._moves[suffix], [
            (-len(token), token, self._fitting[token]) for token in tokens
        ]

    def _fits(self, token: str, before: str) -> bool:
        merged = [bpe_token.value for bpe_token in self._merge(before + token)]
        return merged == ([before, token] if before else [token])

    def _piece_counts(self, pretoken: str) -> list[int]:
        """Return the token count of each character prefix of a pre-token, starting at length 0."""
        encoded = pretoken.encode()
        transitions = self._moves[""]
        last_tokens, counts = [""], [0]
        for byte in encoded:
            transitions, candidates = transitions[byte]
            for start, token, can_follow in candidates:
                if can_follow[last_tokens[start]]:
                    counts.append(counts[start] + 1)
                    last_tokens.append(token)
                    break
        if len(encoded) == len(pretoken):
            return counts
        count_byte_pairs = zip(counts, encoded + b" ", strict=True)
        return [count for count, byte in count_byte_pairs if byte >> 6 != 0b10]

    def _unit_steps(self, unit: str) -> bytes:
        """Return the token count delta for each character of a unit, packed as 16-bit integers."""
        if unit.removeprefix(" ").isalnum():
            return _delta_encode(self._piece_counts(unit))
        n_whitespace = _LEADING_SPACE.match(unit).end()
        whitespace = unit[:n_whitespace]
        body = unit[n_whitespace:]
        counts = self._piece_counts(whitespace)
        # When text follows a whitespace run, the run's last character is split off. If that
        # character is a space, it becomes part of the next pre-token.
        if whitespace.endswith(" "):
            base_count, body_counts = counts[-2], self._piece_counts(" " + body)[2:]
        else:
            base_count = (
                counts[-2] + self._piece_counts(whitespace[-1])[-1] if whitespace else 0
            )
            body_counts = self._piece_counts(body)[1:]
            if body in _LONG_CONTRACTIONS:
                # A contraction truncated after its first letter becomes two one-byte pre-tokens.
                body_counts[1] = 2
        return _delta_encode(counts + [base_count + count for count in body_counts])

    def _steps(self, text: str) -> np.ndarray:
        if self.n_remembered - len(self._steps_of) > _MAX_MOVES_AND_FITS:
            self._forget()
        elif len(self._steps_of) > _MAX_UNITS:
            self.n_remembered -= len(self._steps_of)
            self._steps_of.clear()
        deltas = map(
            self._steps_of.__getitem__,
            _PRETOKEN_PATTERN.findall(text, concurrent=False),
        )
        return np.frombuffer(b"".join(deltas), np.int16)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return an array where element n is the token count of ``text[:n]`` encoded on its own."""
        *segments, remainder = self._special.split(text, concurrent=False)
        deltas = [[0]]
        for plain, special in zip(segments[::2], segments[1::2], strict=True):
            # A partial special token is encoded as plain text; once complete, it is a single token.
            partial_deltas = self._steps(plain + special[:-1])
            deltas += [partial_deltas, [1 - partial_deltas[len(plain) :].sum()]]
        return np.concatenate([*deltas, self._steps(remainder)], dtype=np.int32).cumsum(
            dtype=np.int32
        )


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> PrefixCounter:
    """Return a counter shared by all tasks on a Python worker, so its caches stay warm."""
    return PrefixCounter(definition)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    budgets: Sequence[int] = (),
    *,
    keep_table: bool = False,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``n_tokens``, ``chars_within`` and ``prefix_tokens``.

    ``tokenizer`` is a definition from ``read_tokenizer``. No special tokens are added, but any that
    appear in the text count as one token each. ``chars_within`` holds the length of the longest
    prefix within each of the ``budgets``. ``prefix_tokens`` holds the token count of every prefix
    if ``keep_table`` is set and is null otherwise; persist it for later use with ``longest_prefix``.

    Null ``text`` is treated as empty. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    list_type = pa.list_(pa.int32())

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.chunk_batches(record_batches):
            counter = _get_worker_counter(broadcast_tokenizer.value)
            tables = list(
                map(counter.prefix_counts, batches.to_python_strings(batch["text"]))
            )
            lengths = [
                [np.flatnonzero(table <= budget)[-1] for budget in budgets]
                for table in tables
            ]
            columns = {
                "id": batch["id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": pa.array([table[-1] for table in tables], pa.int64()),
                "chars_within": pa.array(lengths, list_type),
                "prefix_tokens": pa.array(
                    tables if keep_table else [None] * len(tables), list_type
                ),
            }
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col(id_column).alias("id"),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        frames.sanitize_text("text").alias("text"),
    )
    count_fields = "n_tokens bigint, chars_within array<int>, prefix_tokens array<int>"
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {count_fields}"
    return texts.mapInArrow(count_partition, schema).withColumnRenamed("id", id_column)


def longest_prefix(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget``, from stored counts.

    Token counts can decrease when a word is completed, so the search cannot stop at the first
    prefix that exceeds the budget.
    """
    lengths = F.transform(
        prefix_tokens, lambda count, length: F.when(count <= budget, length)
    )
    return F.array_max(lengths)
