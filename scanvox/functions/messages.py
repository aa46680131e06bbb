"""Reading raw point messages (one JSON object per message) with columns only.

The cleaner decides a message's fate the way a Python consumer would:

* The value must be exactly one JSON object; bare ``NaN``, ``Infinity`` and
  ``-Infinity`` count as numbers, and a repeated key keeps its last value.
* ``x``, ``y`` and ``z`` are required; ``intensity`` defaults to 0 and
  ``classification`` to -1 when absent.  Keys are case-sensitive.
* A field is readable when it is a number, ``true`` (1) or ``false`` (0), or a
  string holding a decimal number (a ``nan``/``inf`` word too) with optional
  surrounding white space.  The class is truncated toward zero and, given as
  a string, must be an integer.  A NaN class is unreadable; an infinite class
  makes the whole message a JSON error.

Everything below is built from Spark SQL functions on the variant type, so
the parse runs once per message inside whole-stage code generation, with no
Python worker.  Spark's JSON parser rejects the non-finite tokens, so before
parsing they are rewritten, outside string literals only, into marked string
literals (``"\\u0000NaN"``) that the field readers recognise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import rules as R
from scanvox.functions import text as T
from scanvox.session import allow_repeated_json_keys

#: Prefix marking a string literal that stood for a bare non-finite number.
NONFINITE_MARK = "\u0000"

# One JSON string literal, or a bare NaN/Infinity/-Infinity in value position
# (after ':', '[' or ',' and before ',', '}', ']' or the end of the text).
_STRING_OR_NONFINITE = (
    '("(?:[^"\\\\]|\\\\.)*+")'
    "|([:\\[,][ \\t\\n\\r]*)(-?Infinity|NaN)(?=[ \\t\\n\\r]*(?:[,}\\]]|$))"
)
_MARK = "\u0001"
_DECIMAL_TEXT = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def protect_nonfinite(value: Column) -> Column:
    """Rewrite bare non-finite number tokens into marked string literals.

    One regular-expression pass walks the text, stepping over whole string
    literals so that text inside strings is never touched; it tags each
    bare token with a control character on both sides (and leaves an empty
    tag pair after every string).  Two plain replacements then drop the
    empty pairs and turn tagged tokens into ``"\\u0000NaN"`` literals.
    Control characters cannot occur raw in valid JSON, so text that already
    holds one is left as it is (it fails to parse either way).
    """
    tagged = F.regexp_replace(value, _STRING_OR_NONFINITE, f"$1$2{_MARK}$3{_MARK}")
    untagged = F.regexp_replace(tagged, _MARK + _MARK, "")
    marked = F.regexp_replace(untagged, f"{_MARK}(-?Infinity|NaN){_MARK}", '"\\\\u0000$1"')
    suspect = (value.contains("NaN") | value.contains("Infinity")) & ~value.contains(_MARK)
    return F.when(suspect, marked).otherwise(value)


def rewritten(value: Column) -> Column:
    """JSON text parsed and written again, with the last value of a repeated key; null if it does not parse."""
    return F.regexp_replace(F.to_json(F.try_parse_json(protect_nonfinite(value))), '"\\\\u0000(NaN|-?Infinity)"', "$1")


def parse_wrapped(text: Column) -> Column:
    """Parse protected message text as the first element of an array that ends in the text's own hash.

    Spark's parser stops after the first value, so text that follows an object
    would go unnoticed.  In the array such text comes between the object and
    the hash, or closes the array before the hash is reached.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def one_object(text: Column, wrapped: Column) -> Column:
    """The message as a variant when ``text`` is exactly one JSON object with only white space around it, else null."""
    complete = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(complete & text.rlike("^[ \\t\\n\\r]*\\{"), F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_object(value: Column) -> Column:
    """Parse a message into a variant, null unless the value is exactly one JSON object."""
    text = protect_nonfinite(value)
    return one_object(text, parse_wrapped(text))


def field(v: Column, key: str) -> Column:
    """Field ``key`` of a parsed object as a variant; null when absent."""
    path = f"$.{key}" if key.isidentifier() else f"$['{key}']"
    return F.try_variant_get(v, path, "variant")


def _kind(f: Column) -> Column:
    return F.schema_of_variant(f)


def is_number(f: Column) -> Column:
    """True when a variant field holds a JSON number."""
    return _is_numeric(_kind(f))


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def _string_of(f: Column) -> Column:
    return F.try_variant_get(f, "$", "string")


def _nonfinite(s: Column) -> Column:
    """The double a marked literal stands for, or null for any other string."""
    return (
        F.when(s == F.lit(NONFINITE_MARK + "NaN"), F.lit(float("nan")))
        .when(s == F.lit(NONFINITE_MARK + "Infinity"), F.lit(float("inf")))
        .when(s == F.lit(NONFINITE_MARK + "-Infinity"), F.lit(float("-inf")))
    )


def nonfinite_number(f: Column) -> Column:
    """NaN or an infinity that a message gave as a bare token; null for any other field."""
    return _nonfinite(F.try_variant_get(f, "$", "string"))


def _decimal_text_value(t: Column) -> Column:
    """Value of stripped decimal-number text (nan/inf words allowed), else null."""
    w = F.lower(t)
    return (
        F.when(w.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(w.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(w.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    )


def field_facts(f: Column, kind: Column) -> dict[str, Column]:
    """What the readers need to know about one field: its text and its number.

    ``kind`` is the field's variant type, computed in an earlier projection.
    Each value is only decoded for the kinds that use it, and only once, so
    the readers work on plain columns.
    """
    return {
        "present": f.isNotNull(),
        "kind": kind,
        # String fields, stripped of surrounding white space once.  Marked
        # non-finite literals hold no white space, so they pass unchanged.
        "text": F.when(kind == F.lit("STRING"), T.strip_whitespace(_string_of(f))),
        "number": F.when(_is_numeric(kind) | (kind == F.lit("BOOLEAN")), F.try_variant_get(f, "$", "double")),
    }


def read_float(present: Column, kind: Column, text: Column, number: Column) -> Column:
    """A field read as a float; null when unreadable (absent included).

    ``text`` is the stripped string of a string field, ``number`` the value
    of a numeric or boolean one (see ``field_facts``).
    """
    return (
        F.when(~present, F.lit(None).cast("double"))
        .when(_is_numeric(kind) | (kind == "BOOLEAN"), number)
        .when(kind == "STRING", F.coalesce(_nonfinite(text), _decimal_text_value(text)))
    )


def read_class(kind: Column, text: Column, number: Column) -> tuple[Column, Column]:
    """A class field read as a number.

    Returns ``(value, infinite)``: the value as a double before truncation
    (null when unreadable, so huge codes still compare correctly), and
    whether the field was an infinite number.
    """
    marked = _nonfinite(text)
    num = (
        F.when(_is_numeric(kind) | (kind == "BOOLEAN"), number)
        .when((kind == "STRING") & marked.isNotNull(), marked)
    )
    infinite = F.coalesce(F.abs(num) == F.lit(float("inf")), F.lit(False))
    value = (
        F.when(num.isNotNull() & ~F.isnan(num) & ~infinite, num)
        .when((kind == "STRING") & marked.isNull() & text.rlike(T.INTEGER_TEXT), text.try_cast("double"))
    )
    return value, infinite


#: Fields the cleaner reads, in the order it reads them.
READ_FIELDS = ("x", "y", "z", "intensity", "classification")


def with_message_fields(df: DataFrame, value: str = "value", rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Add the cleaner's reading of each message as columns.

    Added: ``_msg`` (the parsed object as a variant, null unless the value
    is exactly one JSON object), ``msg_x``, ``msg_y``, ``msg_z``,
    ``msg_intensity`` (absent: the default), ``msg_intensity_present``,
    ``msg_class`` (truncated toward zero) and ``msg_reason``.

    Turns on ``spark.sql.variant.allowDuplicateKeys`` for the session so a
    repeated key keeps its last value.

    The work is staged in successive projections: the text is parsed once,
    each field is extracted once, and the readers then work on plain
    columns.  Expensive expressions are never inlined into several readers,
    so every stage keeps to whole-stage code generation.
    """
    allow_repeated_json_keys(df.sparkSession)
    text = "_msg_text"
    df = df.withColumn(text, protect_nonfinite(F.col(value)))
    df = df.withColumn("_msg_parsed", parse_wrapped(F.col(text)))
    df = df.withColumn("_msg", one_object(F.col(text), F.col("_msg_parsed")))
    df = df.drop(text, "_msg_parsed")
    df = df.withColumns({f"_f_{k}": field(F.col("_msg"), k) for k in READ_FIELDS})
    df = df.withColumns({f"_k_{k}": _kind(F.col(f"_f_{k}")) for k in READ_FIELDS})
    facts = {}
    for k in READ_FIELDS:
        for name, col in field_facts(F.col(f"_f_{k}"), F.col(f"_k_{k}")).items():
            facts[f"_{name}_{k}"] = col
    df = df.withColumns(facts).drop(*[f"_f_{k}" for k in READ_FIELDS], *[f"_k_{k}" for k in READ_FIELDS])

    def fact(name: str, k: str) -> Column:
        return F.col(f"_{name}_{k}")

    reads = {f"msg_{k}": read_float(fact("present", k), fact("kind", k), fact("text", k), fact("number", k))
             for k in ("x", "y", "z")}
    present_i = fact("present", "intensity")
    reads["msg_intensity"] = F.when(~present_i, F.lit(float(rules.absent_intensity))).otherwise(
        read_float(present_i, fact("kind", "intensity"), fact("text", "intensity"), fact("number", "intensity"))
    )
    reads["msg_intensity_present"] = present_i
    cls, cls_inf = read_class(fact("kind", "classification"), fact("text", "classification"),
                              fact("number", "classification"))
    present_c = fact("present", "classification")
    reads["_class_number"] = F.when(~present_c, F.lit(float(rules.absent_class))).otherwise(cls)
    reads["_class_infinite"] = present_c & cls_inf
    df = df.withColumns(reads).drop(*facts.keys())

    x, y, z, i = (F.col(f"msg_{k}") for k in ("x", "y", "z", "intensity"))
    number = F.col("_class_number")
    floats_readable = x.isNotNull() & y.isNotNull() & z.isNotNull() & i.isNotNull()
    df = df.withColumn("msg_class", number.try_cast("bigint"))
    reason = (
        F.when(F.col("_msg").isNull(), F.lit(R.JSON_PARSE_ERROR))
        .when(~floats_readable, F.lit(R.PARSE_ERROR))
        .when(F.col("_class_infinite"), F.lit(R.JSON_PARSE_ERROR))
        .when(number.isNull(), F.lit(R.PARSE_ERROR))
        .when(~F.coalesce(R.in_survey_box(x, y, z, rules), F.lit(False)), F.lit(R.COORD_OUT_OF_BOUNDS))
        .when(~F.coalesce(R.in_intensity_range(i, rules), F.lit(False)), F.lit(R.INTENSITY_OUT_OF_RANGE))
        .when(~F.coalesce(R.class_allowed(F.col("msg_class"), rules), F.lit(False)), F.lit(R.INVALID_CLASS))
        .otherwise(F.lit(R.VALID))
    )
    out = df.withColumn("msg_reason", reason).drop("_class_number", "_class_infinite")
    return fence(out)


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from inlining the columns of ``df`` into later steps.

    A filter on a derived column (such as the reason) would otherwise be
    pushed below the projections that compute it, substituting every staged
    expression into the predicate and undoing the staging.  Passing the rows
    through a one-element ``inline`` generator keeps them computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def number_of(variant: Column, key: str) -> Column:
    """A numeric field as a double; null when absent or not a number."""
    f = field(variant, key)
    return F.when(is_number(f), F.try_variant_get(f, "$", "double"))


_TAG_KEYS = ("_clean_result", "_clean_reason")


def tag_body(variant: Column) -> Column:
    """JSON text of a parsed object without any ``_clean_result``/``_clean_reason`` keys.

    A repeated key appears once, with its last value.
    """
    has_tags = field(variant, _TAG_KEYS[0]).isNotNull() | field(variant, _TAG_KEYS[1]).isNotNull()
    as_map = F.try_variant_get(variant, "$", "map<string,variant>")
    return F.when(
        has_tags, F.to_json(F.map_filter(as_map, lambda k, _: ~k.isin(*_TAG_KEYS)))
    ).otherwise(F.to_json(variant))


def tagged_text(body: Column, result: Column, reason: Column, raw: Column | None = None) -> Column:
    """The message object with ``_clean_result`` and ``_clean_reason`` set.

    ``body`` is ``tag_body`` of the parsed message, computed in an earlier
    projection.  Messages that are not readable objects (reason
    ``json_parse_error``) become an object with only the two tags; readable
    ones keep every other key.  Marked non-finite literals are written back
    as bare tokens.  ``result`` and ``reason`` are plain codes needing no
    escaping.

    Given the original ``raw`` text, an object holding an integer of more
    than 38 digits (beyond what the variant keeps exactly) gets the tags
    spliced into its original text instead, so every number stays as sent;
    a repeated key then stays repeated, and its last value is the one read.
    """
    tags = F.concat(
        F.lit('"_clean_result":"'), result, F.lit('","_clean_reason":"'), reason, F.lit('"')
    )
    only_tags = F.concat(F.lit("{"), tags, F.lit("}"))
    spliced = F.when(body == F.lit("{}"), only_tags).otherwise(
        F.concat(body.substr(F.lit(1), F.length(body) - 1), F.lit(","), tags, F.lit("}"))
    )
    restored = F.regexp_replace(spliced, '"\\\\u0000(NaN|-?Infinity)"', "$1")
    if raw is not None:
        trimmed = F.regexp_replace(raw, "[ \\t\\n\\r]+$", "")
        as_sent = F.when(trimmed.rlike("^[ \\t\\n\\r]*\\{[ \\t\\n\\r]*\\}$"), only_tags).otherwise(
            F.concat(trimmed.substr(F.lit(1), F.length(trimmed) - 1), F.lit(","), tags, F.lit("}"))
        )
        restored = F.when(raw.rlike("[0-9]{39}"), as_sent).otherwise(restored)
    malformed = body.isNull() | (reason == F.lit(R.JSON_PARSE_ERROR))
    return F.when(malformed, only_tags).otherwise(restored)
