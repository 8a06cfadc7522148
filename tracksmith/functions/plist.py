"""Property-list fragments parsed with native Column expressions.

A library export's ``Tracks`` dictionary holds one entry per track::

    <key>7</key>
    <dict>
        <key>Track ID</key><integer>7</integer>
        <key>Name</key><string>Caf&#233;</string>
        <key>Explicit</key><true/>
        ...
    </dict>

Each such fragment is one row of ``library_records``. Parsing it with
regular expressions keeps the work inside the JVM (no Python worker, no
per-row serialisation): one expression checks that the fragment is
well-formed, one extracts the (key, type, value) triples in document order,
and typed columns are projected from the triples, the last occurrence of a
repeated key winning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character data: anything but markup, or a predefined / numeric entity.
# Repeats never give back what they took ("*+"): values of any length match without recursion.
_TEXT = r"[^<&]*+(?:&(?:#[0-9]+|#[xX][0-9a-fA-F]+|amp|lt|gt|quot|apos);[^<&]*+)*+"
_SCALAR_TYPES = "string|integer|real|date|data"
_WS = r"[ \t\r\n]*"
# One scalar value: a typed element with text, an empty element or a boolean.
_SCALAR = (
    rf"(?:<(?:string){_WS}>{_TEXT}</string{_WS}>"
    rf"|<integer{_WS}>{_WS}[+-]?[0-9]+{_WS}</integer{_WS}>"
    rf"|<real{_WS}>{_WS}[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_WS}</real{_WS}>"
    rf"|<date{_WS}>{_WS}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z{_WS}</date{_WS}>"
    rf"|<data{_WS}>[A-Za-z0-9+/=\s]*</data{_WS}>"
    rf"|<(?:{_SCALAR_TYPES}){_WS}/>|<true{_WS}/>|<false{_WS}/>)"
)
_KEY = rf"<key{_WS}>{_TEXT}</key{_WS}>"
# Arrays and dicts may be nested this deep; an XML parser reads fragments that go deeper.
NESTING = 4


def _value(depth: int) -> str:
    """A scalar, or an array or dict of values that are nested less deeply."""
    if depth == 0:
        return _SCALAR
    inner = _value(depth - 1)
    return (
        rf"(?:{_SCALAR}|<array{_WS}>(?:{_WS}{inner})*+{_WS}</array{_WS}>|<array{_WS}/>"
        rf"|<dict{_WS}>(?:{_WS}{_KEY}{_WS}{inner})*+{_WS}</dict{_WS}>|<dict{_WS}/>)"
    )


def _content(depth: int) -> str:
    """Text and whole elements: what lies between an element's tags."""
    nested = rf"|<\w++{_WS}>{_content(depth - 1)}</\w++{_WS}>" if depth else ""
    return rf"(?:[^<]++|<\w++{_WS}/>{nested})*+"


def _fragment(depth: int) -> str:
    """A whole fragment: a key, then one dict of key/value pairs, nothing else."""
    return rf"{_WS}{_KEY}{_WS}<dict{_WS}>(?:{_WS}{_KEY}{_WS}{_value(depth)})*+{_WS}</dict{_WS}>{_WS}"


FRAGMENT_PATTERN = rf"^{_fragment(NESTING)}\z"
# The same for records without nested values, in the dialect and quoting of the reference SQL.
FLAT_FRAGMENT_SQL = _fragment(0).replace("*+", "*").replace("'", "''")
# The dictionary key in front of the record.
_RECORD_KEY = rf"^{_WS}<key{_WS}>({_TEXT})</key"
# The record body between the outer <dict> and its closing tag.
_BODY = r"(?s)<dict[ \t\r\n]*>(.*)</dict[ \t\r\n]*>[ \t\r\n]*\z"
# One entry of the body: key text, value element name, value text.
# The value text of a container is all it holds, so keys inside it are no fields of the record.
FIELD_PATTERN = rf"<key{_WS}>([^<]*+)</key{_WS}>{_WS}<(\w++){_WS}(?:/>|>({_content(2 * NESTING)})</\2{_WS}>)"

# Named entities of XML and the characters they stand for.
_NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|amp|lt|gt|quot|apos);"


def _entity_char(name: Column) -> Column:
    """The character an entity name (without '&' and ';') stands for."""
    expr = None
    for ent, ch in _NAMED_ENTITIES.items():
        expr = (F.when(name == ent, F.lit(ch)) if expr is None else expr.when(name == ent, F.lit(ch)))
    hex_digits = F.when(name.startswith("#x") | name.startswith("#X"), F.substring(name, 3, 16))
    code = F.coalesce(
        F.conv(hex_digits, 16, 10).try_cast("bigint"),
        F.substring(name, 2, 16).try_cast("bigint"),
    )
    as_utf32 = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return expr.otherwise(as_utf32)


def decode_entities(c: Column | str) -> Column:
    """Replace XML entities by their characters in a single pass.

    The text is split at each entity; the pieces and the decoded entities
    are interleaved again, so ``&amp;#38;`` correctly becomes ``&#38;``.
    Strings without '&' are returned unchanged without further work.
    """
    s = F.col(c) if isinstance(c, str) else c
    pieces = F.split(s, _ENTITY, -1)
    names = F.regexp_extract_all(s, F.lit(_ENTITY), 1)
    joined = F.array_join(
        F.transform(
            pieces,
            lambda p, i: F.concat(p, F.coalesce(_entity_char(F.try_element_at(names, i + 1)), F.lit(""))),
        ),
        "",
    )
    return F.when(s.contains("&"), joined).otherwise(s)


def is_well_formed(xml: Column | str) -> Column:
    """True when the fragment is a key followed by one dict of key/value pairs."""
    x = F.col(xml) if isinstance(xml, str) else xml
    return F.coalesce(x.rlike(FRAGMENT_PATTERN), F.lit(False))


def reject_reason(xml: Column | str) -> Column:
    """What is wrong with a fragment that is not well-formed."""
    x = F.col(xml) if isinstance(xml, str) else xml
    return (
        F.when(x.isNull() | (F.trim(x) == ""), F.lit("empty fragment"))
        .when(~x.rlike(r"^[ \t\r\n]*<key[ \t\r\n]*>"), F.lit("does not start with a key"))
        .when(~x.rlike(r"</dict[ \t\r\n]*>[ \t\r\n]*\z"), F.lit("truncated: no closing </dict>"))
        .otherwise(F.lit("malformed entries or unbalanced tags"))
    )


def record_key_text(xml: Column | str) -> Column:
    """The dictionary key in front of the record, entities decoded."""
    x = F.col(xml) if isinstance(xml, str) else xml
    return decode_entities(F.regexp_extract(x, _RECORD_KEY, 1))


def fields(xml: Column | str) -> Column:
    """array<struct<k, t, v>>: raw key, value element and raw value text, in order."""
    x = F.col(xml) if isinstance(xml, str) else xml
    body = F.regexp_extract(x, _BODY, 1)
    pat = F.lit(FIELD_PATTERN)
    return F.arrays_zip(
        F.regexp_extract_all(body, pat, 1).alias("k"),
        F.regexp_extract_all(body, pat, 2).alias("t"),
        F.regexp_extract_all(body, pat, 3).alias("v"),
    )


def last_field(entries: Column, key: str) -> Column:
    """struct<k, t, v> of the last entry named ``key`` in a triple array (null when absent)."""
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == F.lit(key)), F.lit(-1))


def field_map(entries: Column) -> Column:
    """map<key, struct<t, v>>: each key's last value, entities decoded once per value.

    Only records that repeat a key pay for the last-wins de-duplication.
    """
    keys = F.transform(entries, lambda e: e["k"])
    last = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(dedup_last(entries))
    return F.map_from_entries(
        F.transform(
            last,
            lambda e: F.struct(
                e["k"].alias("key"),
                F.struct(e["t"].alias("t"), decode_entities(e["v"]).alias("v")).alias("value"),
            ),
        )
    )


def lookup(fmap: Column, key: str) -> Column:
    """struct<t, v> of ``key`` in a :func:`field_map` (null when absent)."""
    return F.try_element_at(fmap, F.lit(key))


def as_string(entry: Column) -> Column:
    return entry["v"]


def as_long(entry: Column) -> Column:
    return F.when(entry["t"] == "integer", F.trim(entry["v"]).try_cast("bigint"))


def as_bool(entry: Column) -> Column:
    return F.when(entry["t"] == "true", F.lit(True)).when(entry["t"] == "false", F.lit(False))


def as_timestamp(entry: Column) -> Column:
    return F.when(
        entry["t"] == "date",
        F.try_to_timestamp(F.trim(entry["v"]), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def value_text(entry: Column) -> Column:
    """Value of a :func:`field_map` entry as text: numbers and dates as written, booleans as words."""
    t = entry["t"]
    return (
        F.when(t.isin("true", "false"), t)
        .when(t.isin("integer", "real", "date"), F.trim(entry["v"]))
        .otherwise(entry["v"])
    )


def has_repeated_key(entries: Column) -> Column:
    keys = F.transform(entries, lambda e: e["k"])
    return F.size(F.array_distinct(keys)) < F.size(keys)


def dedup_last(entries: Column) -> Column:
    """Keep only the last entry of each key, in order of last occurrence."""
    rev = F.reverse(entries)
    rev_keys = F.transform(rev, lambda e: e["k"])
    firsts = F.filter(rev, lambda e, i: F.array_position(rev_keys, e["k"]) == i + 1)
    return F.reverse(firsts)
