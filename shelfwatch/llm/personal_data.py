"""Personal data in texts, found behind common disguises and marked at its place in the source.

Identifiers are searched twice: in the text as it is, and in a normalised copy.
Transducers write the copy: invisible characters go, look-alike and styled letters
and the digits of all scripts become the ASCII characters that they stand for, runs
of spelled digits become digits, and "at" and "dot" in an address become signs. Each
keeps the offsets of what it replaces, by which spans of the copy lead back to the
source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.spans import Spans
from shelfwatch.llm.tables import documents, map_batches

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts, each above the Latin letter that it looks like.
LOOKALIKES = str.maketrans(
    "аВЕеКМНОоРрСсТухХіІјЈѕЅԁԛԝΑΒΕΖΗΙΚΜΝΟοΡΤΥΧ",
    "aBEeKMHOoPpCcTyxXiIjJsSdqwABEZHIKMNOoPTYX",
)
LOOKALIKES |= {ord(x): ord(".") for x in "。․"}


def _plain_form(char: str) -> str | None:
    """The ASCII character that ``char`` is a styled, wide or foreign form of."""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    kind = unicodedata.category(char)
    if kind in ("Zs", "Pd"):
        return " " if kind == "Zs" else "-"
    style, _, code = unicodedata.decomposition(char).partition(" ")
    if style in ("<font>", "<wide>", "<circle>") and " " not in code and int(code, 16) < 128:
        return chr(int(code, 16))
    return None


#: All such characters lie in the first two planes.
LOOKALIKES |= {code: ord(form) for code in range(0x80, 0x20000) if (form := _plain_form(chr(code)))}
#: Soft hyphens, zero-width characters and marks of writing direction.
_HIDDEN = re.compile("[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+")
_FOREIGN = re.compile(r"[^\x00-\x7f]+")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"\b(?:plus[\s-]+)?{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD}){{6,}}\b", re.IGNORECASE)
# Shorter runs can be a part of a number whose other digits are written as such.
_PARTLY_SPELLED = re.compile(rf"\b(?:(?:plus[\s-]+)?{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD})*\b|plus[\s-]+(?=[0-9]))", re.IGNORECASE)
_NUMBER_DOT = re.compile(r"(?<=[0-9])\s{1,3}dot\s{1,3}(?=[0-9])", re.IGNORECASE)
_OPEN, _CLOSE = r"\s{0,3}[(\[{<]\s{0,3}", r"\s{0,3}[)\]}>]\s{0,3}"
_BRACKETED = re.compile(rf"{_OPEN}(at|@|dot|\.){_CLOSE}", re.IGNORECASE)
#: Names joined by dots, written or spoken. Possessive, so that long ones are read once.
_DOTTED = re.compile(r"(?<![\w.])[A-Za-z0-9_%+-]++(?:(?:\.|\s{1,3}dot\s{1,3})[A-Za-z0-9_%+-]++)*+", re.IGNORECASE)
#: Ends of spoken addresses. Country codes that are also common words are left out.
DOMAIN_ENDS = "com org net edu gov info biz io co dev app eu uk us ca au nz ie fr de es pt nl ch pl se dk fi ru jp cn br mx"
_SPOKEN_END = re.compile(rf"\s{{1,3}}dot\s{{1,3}}(?:{DOMAIN_ENDS.replace(' ', '|')})\b", re.IGNORECASE)
_AT = re.compile(r"@|\s{1,3}at\s{1,3}", re.IGNORECASE)
_SPOKEN_SIGN = re.compile(r"\s+(at|dot)\s+", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each sign: the text before one is read backwards, so long words cost no more than short ones."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            size = 64
            while True:
                low = max(free, at - size)
                start = at - _LOCAL.match(text[low:at][::-1]).end()
                if start > low or low == free:
                    break
                size *= 2
            if start < at:
                found.append((start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def identifiers(text: str) -> set[tuple[int, int, int]]:
    """(place of the kind in ``KINDS``, start, end) of every undisguised identifier."""
    found = {(0, *span) for span in _emails(text)}
    found |= {(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))}
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.add((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.add((3, *m.span()))
    return found


class Rewritten:
    """A text after replacements, with the way back from its offsets to those of the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        self.parts: list[tuple[int, int, int, int]] = []  # start and end in the copy, start and end in the source
        pieces, at, size = [], 0, 0
        for start, end, new in edits:
            pieces += [text[at:start], new]
            size += start - at
            self.parts.append((size, size + len(new), start, end))
            size += len(new)
            at = end
        self.text = "".join([*pieces, text[at:]])
        self.starts = [p[0] for p in self.parts]

    def source(self, offset: int, is_end: bool) -> int:
        """Where ``offset`` lies in the source; inside a replacement, the edge that takes it in whole."""
        i = bisect_right(self.starts, offset - is_end) - 1
        if i < 0:
            return offset
        start, end, source_start, source_end = self.parts[i]
        if end - start == source_end - source_start:
            return source_start + offset - start
        if offset - is_end < end:
            return source_end if is_end else source_start
        return source_end + offset - end


def _spoken_addresses(text: str) -> list[tuple[int, int]]:
    """Where bare words read as an address: name at host dot domain."""
    if not _SPOKEN_END.search(text):
        return []
    found, free = [], 0
    names = [m.span() for m in _DOTTED.finditer(text)]
    for i, (start, end) in enumerate(names):
        # A spoken "at" is a name of its own.
        for host, last in names[i + 1 : i + 3]:
            if start >= free and host - end <= 8 and _AT.fullmatch(text, end, host):
                ends = [m.end() for m in _SPOKEN_END.finditer(text, host, last)]
                if ends:
                    free = ends[-1]
                    found.append((start, free))
    return found


def _letters(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), new) for m in _FOREIGN.finditer(text) if (new := m[0].translate(LOOKALIKES)) != m[0]]


def _transducers(spelled: re.Pattern) -> list:
    def hidden(text):
        return [(*m.span(), "") for m in _HIDDEN.finditer(text)]

    def digits(text):
        word = re.compile(_DIGIT_WORD, re.IGNORECASE)
        return [(*m.span(), "+" * m[0].lower().startswith("plus") + "".join(DIGIT_WORDS[x.lower()] for x in word.findall(m[0])))
                for m in spelled.finditer(text)]

    def bracketed(text):
        return [(*m.span(), "@" if m[1].lower() in ("at", "@") else ".") for m in _BRACKETED.finditer(text)]

    def spoken(text):
        return [(*s.span(), "@" if s[1].lower() == "at" else ".")
                for start, end in _spoken_addresses(text) for s in _SPOKEN_SIGN.finditer(text, start, end)]

    def number_dots(text):
        return [(*m.span(), ".") for m in _NUMBER_DOT.finditer(text)]

    return [hidden, _letters, digits, bracketed, spoken, number_dots]


_HINT = re.compile(rf"[({{<\[]\s{{0,3}}(?:at|dot|@|\.)\s{{0,3}}[)}}>\]]|\sdot\s|(?:[0-9]|{_DIGIT_WORD})[\s().,-]+{_DIGIT_WORD}\b|\b(?:plus|{_DIGIT_WORD})[\s().,-]+[0-9]", re.IGNORECASE)


def disguised(text: str, plain: set[tuple[int, int, int]]) -> set[tuple[int, int, int]]:
    """Identifiers that only a normalised copy shows, at their place in ``text``, unless a ``plain`` one holds them."""
    if not (_HINT.search(text) or (not text.isascii() and (_HIDDEN.search(text) or _letters(text)))):
        return set()
    known = _by_kind(plain)
    found = {x for x in _rewritten_identifiers(text, _SPELLED) if not known[x[0]].hold(*x[1:])}
    # A number word after a whole identifier doesn't belong to it, so what has been found stays as it is.
    known = _by_kind(plain | found)
    return found | {x for x in _rewritten_identifiers(text, _PARTLY_SPELLED) if not known[x[0]].touch(*x[1:])}


def _by_kind(found: set[tuple[int, int, int]]) -> list[Spans]:
    return [Spans((start, end) for k, start, end in found if k == kind) for kind in range(len(KINDS))]


def _rewritten_identifiers(text: str, spelled: re.Pattern) -> set[tuple[int, int, int]]:
    steps: list[Rewritten] = []
    copy = text
    for transducer in _transducers(spelled):
        if edits := transducer(copy):
            steps.append(Rewritten(copy, edits))
            copy = steps[-1].text
    found = set()
    for kind, start, end in identifiers(copy) if steps else ():
        shown = copy[start:end]
        for step in reversed(steps):
            start, end = step.source(start, False), step.source(end, True)
        if text[start:end] != shown:
            found.add((kind, start, end))
    return found


def find_identifiers(text: str | None) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, disguised) by kind and start.

    Where a disguise hides a part of an identifier and the rest reads as a plain one, both spans are given.
    """
    plain = identifiers(text or "")
    return sorted([(*x, False) for x in plain] + [(*x, True) for x in disguised(text or "", plain)])


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data of every whole text: ``id_col`` and ``found``, an array of (kind, start, end, disguised).

    ``kind`` is a place in ``KINDS``; offsets count characters, the end excluded.
    Null texts and texts without identifiers have an empty array. Repeated rows stay.
    """
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = ("kind", "start", "end", "disguised")
        found = [[dict(zip(names, x)) for x in find_identifiers(text)] for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, span)], [id_col, "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
                                  "found array<struct<kind: int, start: long, end: long, disguised: boolean>>")


def _spans(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", names[x.kind], x.start, x.end)), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, plain and disguised."""
    found = F.col("found")
    base = F.filter(found, lambda x: ~x.disguised)
    is_kind = lambda number: lambda x: x.kind == number
    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id", *[F.size(F.filter(base, is_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_spans(base).cast("binary"), 256).alias("base_sha256"), _spans(found).alias("spans"),
        (F.size(found) - F.size(base)).cast("long").alias("n_disguised"))
