"""Find personal data in texts by anchors and local parsers.

An Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and
cues for account numbers in one pass.  A parser for each kind then expands the anchor
to the value's boundaries and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import prepare_workers

#: Kinds in their order for equal starts; the last two are found by schemes and cues.
KINDS = ("email", "ip", "card", "phone", "url_login", "account")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
SCHEMES = ("http", "https", "ftp", "ssh", "postgres", "mysql", "redis", "amqp")
ACCOUNT = re.compile(r"[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
CUES = ("IBAN", "iban", "Iban", "account", "Account", "ACCOUNT")


def passes_luhn(digits: str) -> bool:
    """Luhn's check digit rule for card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class PersonalDataFinder:
    """Scan one text at a time; keeps only the automaton between texts."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for digit in "0123456789":
            self.anchors.add_word(digit, ("digit", 1))
        self.anchors.add_word("@", ("email", 1))
        self.anchors.add_word("+", ("phone", 1))
        for scheme in SCHEMES:
            self.anchors.add_word(f"{scheme}://", ("url_login", 3))
        for cue in CUES:
            self.anchors.add_word(cue, ("account", len(cue)))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of every value, in order of start, then kind.

        Values of one kind never overlap; a candidate that fails its check still uses
        up its characters.
        """
        found, after = [], dict.fromkeys(("email", "ip", "card", "phone", "url_login", "account"), 0)

        def add(kind: str, match: re.Match | None, valid, start: int | None = None) -> None:
            if match:
                after[kind] = match.end()
                if valid(match[0]):
                    found.append((match.start() if start is None else start, match.end(), kind))

        for last, (kind, length) in self.anchors.iter(text):
            at = last + 1 - length
            if kind == "digit":
                if at >= after["card"]:
                    match = GROUPED.match(text, at)
                    if match is None:
                        after["card"] = at + 1
                    add("card", match, self._card)
                if at >= after["ip"]:
                    match = ADDRESS.match(text, at)
                    if match is None:  # no later digit of this run can start one either
                        end = at + 1
                        while text[end : end + 1] in self._digits and end < len(text):
                            end += 1
                        after["ip"] = end
                    add("ip", match, lambda s: all(int(part) <= 255 for part in s.split(".")))
            elif kind == "email":
                start = at
                while start > after["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < at:
                    add("email", DOMAIN.match(text, at + 1), lambda s: True, start)
            elif kind == "phone":
                if at >= after["phone"]:
                    add("phone", DIALLED.match(text, at), lambda s: 10 <= sum(c.isdigit() for c in s) <= 15)
            elif kind == "url_login":
                if at >= after["url_login"]:
                    add("url_login", LOGIN.match(text, at), lambda s: True)
            elif last >= after["account"] and (match := ACCOUNT.match(text, last + 1)):
                after["account"] = match.end(1)
                if passes_mod97(match[1]):
                    found.append((match.start(1), match.end(1), "account"))
        return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))

    _digits = frozenset("0123456789")

    @staticmethod
    def _card(value: str) -> bool:
        digits = value.replace(" ", "").replace("-", "")
        return 14 <= len(digits) <= 19 and passes_luhn(digits)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank of kind, end, kind) of each whole text.

    Positions count code points, ends are exclusive.  Null and empty texts have no
    spans; null and repeated ids are kept; further columns are ignored.
    """
    prepare_workers(docs)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PersonalDataFinder()
        for batch in batches:
            spans = [
                [{"start": s, "rank": KINDS.index(k), "end": e, "kind": k} for s, e, k in finder.find(t.as_py() or "")]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(mapped, f"doc_id long, spans {SPANS}")
