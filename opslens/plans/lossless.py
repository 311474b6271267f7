"""JSON values as they were written: numbers keep their digits and objects the order of their keys.

Spark's readers turn ``1.50`` into ``1.5`` and sort the keys of a VARIANT.  Here every number,
string and null of a document first becomes a string that starts with a mark for its kind.  Such a
document can be read with ``from_json`` without losing anything, and the marks tell what each
value was.  A value read this way is called raw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER, STRING, NULL = "\x01", "\x02", "\x03"
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|[^"]+'  # whole strings, and what stands between them


def _escaped(mark: str) -> str:
    return f"\\u{ord(mark):04x}"


def raw(doc: Column) -> Column:
    """The raw value of a JSON text."""

    def mark(token: Column) -> Column:
        numbers = F.regexp_replace(token, r"(-?\d[\d.eE+-]*)", f'"\\{_escaped(NUMBER)}$1"')
        other = F.regexp_replace(numbers, "null", f'"\\{_escaped(NULL)}"')
        return F.when(token.startswith('"'), F.concat(F.lit(f'"{_escaped(STRING)}'), F.substring(token, F.lit(2), F.length(token)))).otherwise(other)

    tokens = F.regexp_extract_all(F.regexp_replace(doc, r"^\s+", ""), F.lit(_TOKENS), F.lit(0))
    return F.array_join(F.transform(tokens, mark), "")


def members(value: Column) -> Column:
    """Names and raw values of an object in the order written, as an array of entries; NULL for anything else."""
    entries = F.map_entries(F.from_json(F.when(value.startswith("{"), value), "map<string,string>"))
    return F.transform(entries, lambda e: F.struct(F.substring(e["key"], F.lit(2), F.length(e["key"])).alias("key"), e["value"].alias("value")))


def field(value: Column, *path: str) -> Column:
    """The raw value under these names; NULL if one is missing or not inside an object."""
    for name in path:
        value = F.element_at(F.from_json(F.when(value.startswith("{"), value), "map<string,string>"), STRING + name)
    return value


def elements(value: Column) -> Column:
    """The raw values of a list; NULL for anything else."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def text(value: Column) -> Column:
    """The text of a string, NULL for anything else."""
    return F.when(value.startswith(STRING), F.substring(value, F.lit(2), F.length(value)))


def number(value: Column) -> Column:
    """A number as it was written, NULL for anything else."""
    return F.when(value.startswith(NUMBER), F.substring(value, F.lit(2), F.length(value)))


def kind(value: Column) -> Column:
    """string, integer, decimal, boolean, null, array or object."""
    return (
        F.when(value.startswith(STRING), "string").when(value == NULL, "null").when(value.startswith("["), "array")
        .when(value.startswith("{"), "object").when(number(value).rlike(r"^-?\d+$"), "integer").when(number(value).isNotNull(), "decimal")
        .when(value.isNotNull(), "boolean")
    )


def compact(value: Column) -> Column:
    """The value as JSON text without white space between tokens."""
    opening = r"(?<=[\[{,:])"
    nested = F.regexp_replace(value, rf'{opening}"\{_escaped(NUMBER)}([^"]*)"', "$1")
    nested = F.regexp_replace(nested, rf'{opening}"\{_escaped(NULL)}"', "null")
    nested = F.regexp_replace(nested, rf'{opening}"\{_escaped(STRING)}', '"')
    listed = F.to_json(F.array(text(value)))
    quoted = F.substring(listed, F.lit(2), F.length(listed) - 2)
    return F.when(value.startswith(STRING), quoted).when(value == NULL, "null").otherwise(F.coalesce(number(value), nested))
