"""A small, slow, pure-Python JSON-line decoder used as the brute-force oracle.

It implements the accepted-line rules independently of Spark: strict JSON with
optionally unquoted field names, exactly one object per line, and numbers kept
as their literal text.
"""

from __future__ import annotations

import math
from decimal import Decimal

WS = " \t\r\n"


class Bad(Exception):
    pass


class Num(str):
    """A JSON number, kept as its literal text."""


class Parser:
    def __init__(self, s: str):
        self.s = s
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c == '"':
            return self.string()
        for lit, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return val
        return self.number()

    def number(self):
        j = self.i
        s = self.s
        if self.peek() == "-":
            self.i += 1
        if self.peek() == "0":
            self.i += 1
        elif self.peek().isdigit() and self.peek().isascii():
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        else:
            raise Bad("number")
        if self.peek() == ".":
            self.i += 1
            if not (self.peek().isdigit() and self.peek().isascii()):
                raise Bad("frac")
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        if self.peek() in ("e", "E"):
            self.i += 1
            if self.peek() in "+-" and self.peek():
                self.i += 1
            if not (self.peek().isdigit() and self.peek().isascii()):
                raise Bad("exp")
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        return Num(s[j : self.i])

    def string(self):
        assert self.peek() == '"'
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("unterminated")
            c = self.s[self.i]
            if c == '"':
                self.i += 1
                # \u escapes may spell UTF-16 surrogate pairs; join them.
                return "".join(out).encode("utf-16", "surrogatepass").decode("utf-16")
            if ord(c) < 0x20:
                raise Bad("control")
            if c == "\\":
                self.i += 1
                e = self.peek()
                simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e in simple and e:
                    out.append(simple[e])
                    self.i += 1
                elif e == "u":
                    h = self.s[self.i + 1 : self.i + 5]
                    if len(h) != 4 or any(ch not in "0123456789abcdefABCDEF" for ch in h):
                        raise Bad("escape")
                    out.append(chr(int(h, 16)))
                    self.i += 5
                else:
                    raise Bad("escape")
            else:
                out.append(c)
                self.i += 1

    def name(self):
        if self.peek() == '"':
            return self.string()
        j = self.i
        while self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] in "_$"):
            self.i += 1
        if j == self.i:
            raise Bad("name")
        return self.s[j : self.i]

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            k = self.name()
            self.ws()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Bad("sep")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Bad("sep")


def parse_line(line: str):
    """Return the decoded object, or raise Bad when the line is not one JSON object."""
    p = Parser(line)
    p.ws()
    if p.peek() != "{":
        raise Bad("not an object")
    v = p.obj()
    p.ws()
    if p.i != len(line):
        raise Bad("trailing")
    return v


CATALOG_FIELDS = ("director", "img", "hot", "play_time", "description", "stars", "score",
                  "alias", "tags", "short_desc", "name", "play_url")


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str,)):
        return str(v)
    return None


def is_blank(line: str) -> bool:
    return all(c in WS for c in line)


def decode_catalog_line(line: str):
    """(status, fields) for one catalog line."""
    if is_blank(line):
        return "blank", None
    try:
        o = parse_line(line)
    except Bad:
        return "undecodable", None
    fields = {}
    for f in CATALOG_FIELDS:
        v = o.get(f)
        if isinstance(v, (dict, list)):
            return "undecodable", None
        fields[f] = None if v is None else _text(v)
    status = "complete" if all(fields[f] is not None for f in CATALOG_FIELDS) else "incomplete"
    return status, fields


def _number(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    text = str(v)
    import re

    if isinstance(v, Num) or re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text):
        try:
            return float(text)
        except ValueError:
            return None
    return None


def decode_rating_line(line: str):
    """(status, (movie, rate, timeStamp, uid)) for one rating line."""
    if is_blank(line):
        return "blank", None
    try:
        o = parse_line(line)
    except Bad:
        return "undecodable", None
    movie, ts = o.get("movie"), o.get("timeStamp")
    if movie is None or ts is None or isinstance(movie, (dict, list)) or isinstance(ts, (dict, list)):
        return "invalid", None
    rate = 0.0 if o.get("rate") is None else _number(o.get("rate"))
    uid_d = 0.0 if o.get("uid") is None else _number(o.get("uid"))
    if rate is None or uid_d is None or math.isnan(uid_d):
        return "invalid", None
    exact = Decimal(0) if o.get("uid") is None else Decimal(_text(o.get("uid")))
    if not (-2147483648 <= exact <= 2147483647) or exact != exact.to_integral_value():
        return "invalid", None
    return "valid", (_text(movie), rate, _text(ts), int(uid_d))
