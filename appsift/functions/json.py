"""Strict JSON helpers over Spark's Variant type.

Store payloads are positional JSON: values are found by index paths such as
``1.2.0.0`` (``$[1][2][0][0]``) rather than by field names.  Every helper here
returns native Catalyst expressions, so extraction stays inside the JVM and
a payload is parsed once per row no matter how many fields are read from it.

Typing is strict: nothing is coerced.  A quoted number is not a number, a
number is not a string, and ``1.5`` is not an integer (``4.0`` is).  Each
typed getter returns a :class:`Typed` pair ``(value, ok)`` where ``ok`` is
false exactly when a value is present but has the wrong type (or, for a
required field, when it is missing).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"
END_MARKER = "end of the parsed value"
#: Epoch seconds of the years 1 to 9999, the range of Spark's timestamps.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` mentions it.

    Spark works out repeated parts of an expression once only where they are needed in
    any case, so not under a condition and not within a function over arrays.
    """
    return F.get(F.transform(F.array(value), use), 0)


def parse_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, or NULL.

    ``try_parse_json`` ignores text after the first value, so the input is
    wrapped as the first item of an array whose second item is a marker; any
    trailing text then breaks the array or takes the marker's place.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    return once(F.try_variant_get(wrapped, "$", "array<variant>"), lambda items: F.when(
        (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == END_MARKER), F.get(items, 0)))


def json_path(path: str) -> str:
    """``'1.2.0'`` -> ``'$[1][2][0]'``; the empty path is the root."""
    if path == "":
        return "$"
    return "$" + "".join(f"[{step}]" for step in path.split("."))


def at(v: Column, path: str) -> Column:
    """The Variant at an index path: SQL NULL when missing, a Variant null for JSON null."""
    if path == "":
        return v
    return F.variant_get(v, json_path(path), "variant")


def kind(x: Column) -> Column:
    """The JSON type name of a Variant scalar (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(x)


def is_missing(x: Column) -> Column:
    """Missing and JSON null are alike."""
    return x.isNull() | F.is_variant_null(x)


def as_array(x: Column) -> Column:
    """``array<variant>`` when ``x`` is a JSON array, else NULL."""
    return F.try_variant_get(x, "$", "array<variant>")


def strip_nul(s: Column) -> Column:
    return F.translate(s, NUL, "")


def is_integral(x: Column) -> Column:
    """True when ``x`` is a JSON number with no fraction that fits in int64."""
    k = kind(x)
    whole = (
        (k == F.lit("BIGINT"))
        | k.rlike(r"^DECIMAL\(\d+,0\)$")
        | ((k == F.lit("DOUBLE")) & (F.try_variant_get(x, "$", "double") == F.floor(F.try_variant_get(x, "$", "double"))))
    )
    return F.coalesce(whole & F.try_variant_get(x, "$", "bigint").isNotNull(), F.lit(False))


def is_number(x: Column) -> Column:
    k = kind(x)
    return F.coalesce((k == F.lit("BIGINT")) | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT")) | k.startswith("DECIMAL"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(kind(x) == F.lit("STRING"), F.lit(False))


@dataclass
class Typed:
    value: Column
    ok: Column


def _typed(x: Column, good: Column, value: Column, required: bool) -> Typed:
    missing = is_missing(x)
    if required:
        ok = ~missing & good
    else:
        ok = missing | good
    return Typed(F.when(~missing & good, value), F.coalesce(ok, F.lit(False)))


def get_string(v: Column, path: str, required: bool = False) -> Typed:
    x = at(v, path)
    return _typed(x, is_string(x), strip_nul(F.try_variant_get(x, "$", "string")), required)


def get_int(v: Column, path: str, required: bool = False) -> Typed:
    x = at(v, path)
    return _typed(x, is_integral(x), F.try_variant_get(x, "$", "bigint"), required)


def get_float(v: Column, path: str, required: bool = False) -> Typed:
    x = at(v, path)
    return _typed(x, is_number(x), F.try_variant_get(x, "$", "double"), required)


def get_bool(v: Column, path: str, required: bool = False) -> Typed:
    x = at(v, path)
    good = F.coalesce(kind(x) == F.lit("BOOLEAN"), F.lit(False))
    return _typed(x, good, F.try_variant_get(x, "$", "boolean"), required)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds -> TIMESTAMP (an instant)."""
    return F.timestamp_seconds(seconds)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds -> zone-less TIMESTAMP_NTZ holding the UTC wall time.

    Interval arithmetic on a TIMESTAMP_NTZ never consults the session zone.
    """
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,0)"))


def get_epoch(v: Column, path: str, required: bool = False) -> Typed:
    """Epoch seconds; a number that no timestamp can hold is of the wrong type."""
    t = get_int(v, path, required)
    fits = t.value.between(*EPOCH_RANGE)
    return Typed(F.when(fits, t.value), t.ok & F.coalesce(fits, F.lit(True)))


def get_time(v: Column, path: str, required: bool = False) -> Typed:
    t = get_epoch(v, path, required)
    return Typed(epoch_to_timestamp(t.value), t.ok)


def map_path(v: Column, path: str) -> Column:
    """Resolve a path with one ``#`` step.

    The part before ``#`` must be an array (otherwise the result is NULL, as
    if missing); the rest of the path is applied to each item and items that
    lack it are skipped.  Returns ``array<variant>``.
    """
    head, _, tail = path.partition(".#")
    tail = tail.lstrip(".")
    items = as_array(at(v, head))
    mapped = F.transform(items, lambda it: at(it, tail)) if tail else items
    return F.filter(mapped, lambda it: it.isNotNull())


def get_string_list(v: Column, path: str, required: bool = False) -> Typed:
    """A list of strings.  Optional lists drop JSON nulls; required lists reject them."""
    if "#" in path:
        head = path.partition(".#")[0]
        container = at(v, head)
        items = map_path(v, path)
    else:
        container = at(v, path)
        items = as_array(container)
    missing = is_missing(container)
    if required:
        good = items.isNotNull() & F.forall(items, lambda it: is_string(it))
        vals = items
    else:
        vals = F.filter(items, lambda it: ~F.is_variant_null(it))
        good = items.isNotNull() & F.forall(vals, lambda it: is_string(it))
    value = F.transform(vals, lambda it: strip_nul(F.try_variant_get(it, "$", "string")))
    if "#" in path:
        # Mapping over something that is not an array yields no result, as if missing.
        not_array = ~missing & items.isNull()
        missing = missing | not_array
    return _typed_list(missing, good, value, required)


def _typed_list(missing: Column, good: Column, value: Column, required: bool) -> Typed:
    ok = (~missing & good) if required else (missing | good)
    return Typed(F.when(~missing & good, value), F.coalesce(ok, F.lit(False)))


def get_float_list(v: Column, path: str, required: bool = False) -> Typed:
    """A list of numbers.  Nulls are errors in required lists and kept in optional ones."""
    container = at(v, path)
    items = as_array(container)
    missing = is_missing(container)
    if required:
        good = items.isNotNull() & F.forall(items, lambda it: is_number(it))
    else:
        good = items.isNotNull() & F.forall(items, lambda it: F.is_variant_null(it) | is_number(it))
    value = F.transform(items, lambda it: F.try_variant_get(it, "$", "double"))
    ok = (~missing & good) if required else good
    return Typed(F.when(~missing & good, value), F.coalesce(ok, F.lit(False)))


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """``array<string>`` of the labels whose check failed, in the given order."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~ok, F.lit(label)) for label, ok in checks]))
