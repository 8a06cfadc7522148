"""Library records of any shape, read with the standard XML parser.

Nearly all records are flat and are parsed in the JVM with regular
expressions (:mod:`tracksmith.functions.plist`), which can't follow values
nested to any depth. Fragments that those expressions don't accept come here,
in Arrow batches. The result has the same form: key, type and text of each
field in document order, text with its entities, so later steps don't
tell the two apart.
"""

from __future__ import annotations

import re
import sys
from xml.parsers import expat
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_SCHEMA = "array<struct<k: string, t: string, v: string>>"

# What the text of each kind of value may be.
_VALUES = {
    "string": re.compile(r".*", re.S),
    "integer": re.compile(r"\s*[+-]?[0-9]+\s*"),
    "real": re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"),
    "date": re.compile(r"\s*[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\s*"),
    "data": re.compile(r"[A-Za-z0-9+/=\s]*"),
    "true": re.compile(""), "false": re.compile(""), "key": re.compile(r".*", re.S),
}
_CONTAINERS = {"dict", "array"}


class _Malformed(Exception):
    """The fragment is XML but not a key followed by one dict of fields."""


class _Reader:
    """Follows the open elements; the fragment itself stands in one enclosing dict."""

    def __init__(self, xml: str):
        self.document = f"<dict>{xml}</dict>".encode()
        self.open: list[list] = []  # per open element: tag, children so far, where its content starts
        self.text: list[str] = []
        self.key = ""
        self.fields: list[tuple[str, str, str]] = []
        self.parser = expat.ParserCreate("utf-8")
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end
        self.parser.CharacterDataHandler = self.characters
        self.parser.Parse(self.document, True)

    def start(self, tag: str, attributes: dict) -> None:
        if self.open:
            parent = self.open[-1]
            key_expected = parent[0] == "dict" and parent[1] % 2 == 0
            if parent[0] not in _CONTAINERS or (tag == "key") != key_expected or tag not in _VALUES.keys() | _CONTAINERS:
                raise _Malformed(tag)
            if len(self.open) == 1 and (tag, parent[1]) not in (("key", 0), ("dict", 1)):
                raise _Malformed("not one key and one dict")
            parent[1] += 1
        self.open.append([tag, 0, self.document.index(b">", self.parser.CurrentByteIndex) + 1])
        self.text = []

    def characters(self, text: str) -> None:
        if self.open[-1][0] not in _CONTAINERS:
            self.text.append(text)
        elif text.strip(" \t\r\n"):
            raise _Malformed("text between elements")

    def end(self, tag: str) -> None:
        _, children, content = self.open.pop()
        text = "".join(self.text)
        if tag == "dict" and children % 2 or tag not in _CONTAINERS and not _VALUES[tag].fullmatch(text):
            raise _Malformed(tag)
        if not self.open and children != 2:
            raise _Malformed("not one key and one dict")
        if len(self.open) == 2:  # in the record
            if tag == "key":
                self.key = escape(text)
            elif tag in _CONTAINERS:
                self.fields.append((self.key, tag, self.document[content : max(content, self.parser.CurrentByteIndex)].decode()))
            else:
                self.fields.append((self.key, tag, escape(text)))


def read_fields(xml: str | None) -> list[tuple[str, str, str]] | None:
    """(key, type, text) of every field of a record, or None if the fragment isn't a key followed by one dict."""
    try:
        return None if xml is None else _Reader(xml).fields
    except (expat.ExpatError, _Malformed, UnicodeError):
        return None


def fields(xml: Column | str) -> Column:
    """:func:`read_fields` as a column."""

    @F.pandas_udf(FIELDS_SCHEMA)
    def read(fragments: pd.Series) -> pd.Series:
        return fragments.map(read_fields)

    return read(xml)


# Ship this module's parser with each task so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
