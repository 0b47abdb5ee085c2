"""Parse scoring requests. A valid body is a strict JSON object with a string ``text`` field."""

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
NOT_AN_OBJECT = "not_an_object"
BAD_TEXT = "bad_text"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_sentinel(body: Column, sentinel: Column) -> Column:
    """Parse ``[<body>, {"seal": <sentinel>}]`` so that trailing content can be detected.

    ``from_json`` stops after the first value and would accept ``{"text": "a"} junk``. The sentinel
    is parsed as the second element only if the body is exactly one value. A body cannot forge the
    sentinel, because it is that body's hash. The variant type distinguishes ``7`` from ``"7"``.
    """
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    return F.from_json(
        wrapped, "array<struct<text: variant, seal: bigint>>", _STRICT_JSON
    )


def _parse_with_python(body: Column) -> Column:
    """Parse a body into ``status`` and ``content`` in Python; null input returns null.

    The JVM parser rejects some valid JSON: very long numbers, keys and strings, deep nesting, and
    duplicate keys inside ``text``. Without this fallback, a user could exploit those cases to
    bypass scoring.
    """
    result_type = pa.struct({"status": pa.string(), "content": pa.string()})

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_body(raw: bytes) -> tuple[str, str | None]:
        try:
            # Numeric values are unused and can be arbitrarily long, so skip converting them.
            value = json.loads(
                raw.decode(),
                parse_int=len,
                parse_float=len,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            value = None
        if not isinstance(value, dict):
            return NOT_AN_OBJECT, None
        if not isinstance(value.get("text"), str):
            return BAD_TEXT, None
        return OK, value["text"].encode(errors="replace").decode()

    @F.arrow_udf("struct<status: string, content: string>")
    def parse_rejects(bodies: pa.Array) -> pa.Array:
        results = pa.array(map(parse_body, bodies.drop_null().to_pylist()), result_type)
        positions = pc.cumulative_sum(
            pc.true_unless_null(bodies).cast("int32"), skip_nulls=True
        )
        return results.take(pc.subtract(positions, 1))

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in a downstream filter.
    return parse_rejects.asNondeterministic()(body.cast("binary"))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add each request's ``status`` and, if the status is ``ok``, its decoded ``content``.

    Only rejected requests keep their ``body``. Supports batch and streaming input and preserves
    duplicates. A typical body is parsed once in the JVM and never sent to Python.
    """
    sentinel = F.xxhash64("body")
    # Predicate pushdown would move a downstream status filter below the projection and parse each
    # body again. The filter cannot be pushed through a generator, hence the one-element explode.
    parsed = requests.withColumn(
        "_values", F.explode(F.array(_parse_with_sentinel(F.col("body"), sentinel)))
    )
    request = F.get("_values", 0)
    is_object = request.isNotNull() & F.get("_values", 1)["seal"].eqNullSafe(sentinel)
    has_text = F.schema_of_variant(request["text"]).eqNullSafe("STRING")
    validated = parsed.withColumns(
        {
            "status": F.when(is_object, F.when(has_text, OK).otherwise(BAD_TEXT)),
            "content": F.when(is_object & has_text, request["text"].cast("string")),
        }
    )
    rejected_body = F.when(F.col("status").isNull(), F.col("body"))
    reparsed = validated.drop("_values").withColumn(
        "_second", _parse_with_python(rejected_body)
    )
    status = F.coalesce("status", "_second.status", F.lit(NOT_AN_OBJECT))
    return reparsed.withColumns(
        {
            "status": status,
            "content": F.coalesce("content", "_second.content"),
            "body": F.when(status != OK, F.col("body")),
        }
    ).drop("_second")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests with ``content`` in place of ``body``, preserving duplicates."""
    return parse_bodies(requests).filter(F.col("status") == OK).drop("body", "status")
