"""E-mail addresses, IP addresses, card and phone numbers in whole texts.

Patterns find the usual spellings. A character tagger, learned from spans that
the patterns found, adds the ones they miss: an address written with "(at)",
a phone number without its plus, a card number cut by dots. For that, part of
its examples are rewritten in such ways, and part become numbers that are no
personal data, such as dates and amounts. What it adds must pass the same checks
of digits as the patterns' findings, and never touches those.

No kind of data can do without a digit or an at sign, so the tagger reads the
surroundings of all of these in every text, and nothing else. Fitting takes at
most ``EXAMPLES`` places of each kind, chosen by a hash of document and place.

Positions count code points. A null or empty text holds nothing; rows that share
a ``doc_id`` each get a row.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.span_tagger import STRIDE, WINDOW, SpanTagger, code_points, symbols
from ledgerline.llm.words import slices, sums, text_bytes

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Places of each kind, and of other digits, that the tagger learns from.
EXAMPLES = 400
#: Characters around a digit or at sign that the tagger reads too.
MARGIN = 24
SLICE_BYTES = 2 << 20

Span = tuple[int, int, int]

_SIGNS = np.zeros(256, bool)
_SIGNS[[64, *range(48, 58)]] = True
_WRITTEN_AT = r"[(\[] ?[Aa][Tt] ?[)\]]"
_SIGN = re.compile(rf"[0-9@]|{_WRITTEN_AT}")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A number without what stands around it, and whatever can't stand within one.
_NUMBER, _LETTER = re.compile(r"[+(]?[0-9](?:.*[0-9])?", re.DOTALL), re.compile(r"[^\W\d_]")
_ADDRESS = re.compile(rf"[^\s@]+ ?(?:@|{_WRITTEN_AT}) ?[^\s@]+(?:\.| dot |\[\.\])[^\s@]+")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_sound(kind: int, text: str) -> bool:
    """Whether the numbers in ``text`` can be of this kind."""
    if kind == EMAIL:
        return _ADDRESS.fullmatch(text) is not None
    if _LETTER.search(text):
        return False
    if kind == IP:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == CARD else 10 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[Span]:
    """Each address begins where the run of its letters does, which is found from the at sign backwards."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if domain:
            yield EMAIL, start, domain.end()
            done = at = domain.end()


def _dotted_fours(text: str) -> Iterator[Span]:
    """Every four numbers joined by dots, from the left."""
    for chain in _DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", chain.group()))
        for i in range(0, len(parts) - 3, 4):
            yield IP, chain.start() + parts[i].start(), chain.start() + parts[i + 3].end()


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all data in its usual spelling, in order; takes time in proportion to the text."""
    found = [*_addresses(text), *(s for s in _dotted_fours(text) if is_sound(IP, text[s[1]:s[2]]))]
    for kind, pattern in ((CARD, _CARD), (PHONE, _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_sound(kind, m.group())]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], s[0], s[2]))


def _with_signs(texts: pa.Array) -> list[int]:
    """Which texts hold a digit or at sign of any form."""
    data, offsets = text_bytes(texts)
    plain = sums(_SIGNS[data], offsets) > 0
    written = pc.fill_null(pc.match_substring_regex(texts.cast(pa.string()), _WRITTEN_AT), False)
    return np.flatnonzero(plain | written.to_numpy(zero_copy_only=False)).tolist()


def _surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches of ``text`` around all its digits and at signs; close ones are one."""
    places = np.array([(m.start(), m.end()) for m in _SIGN.finditer(text)])
    breaks = np.flatnonzero(np.diff(places[:, 0]) > 2 * MARGIN) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks - 1, len(places) - 1)
    return [(max(0, a - MARGIN), min(len(text), b + MARGIN)) for a, b in zip(places[firsts, 0].tolist(), places[lasts, 1].tolist())]


# --- learning ---------------------------------------------------------------------------------


def _examples(documents: DataFrame, limit: int) -> list:
    """``kind, text, spans`` around up to ``limit`` findings of each kind, and around other digits (``kind`` -1)."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts, rows = part.column("text"), []
                for i in _with_signs(texts):
                    text = texts[i].as_py()
                    spans = pattern_spans(text)
                    # other digits count as such where no finding is near
                    free = [(-1, (a + b) // 2, (a + b) // 2) for a, b in _surroundings(text)
                            if not any(s[1] < b and s[2] > a for s in spans)]
                    for kind, start, end in spans + free:
                        low, high = max(0, start - WINDOW), end + WINDOW
                        near = [list(map(int, (k, a - low, b - low))) for k, a, b in spans if a >= low and b <= high]
                        rows.append({"doc_id": str(part.column("doc_id")[i]), "start": start, "kind": kind,
                                     "text": text[low:high], "at": start - low, "spans": near})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.string()), ("start", pa.int64()), ("kind", pa.int32()), ("text", pa.string()),
                    ("at", pa.int32()), ("spans", pa.list_(pa.list_(pa.int32())))]))

    places = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id string, start long, kind int, text string, at int, spans array<array<int>>")
    chance = [F.xxhash64("doc_id", "start"), "doc_id", "start", "text"]
    ranked = places.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*chance)))
    chosen = ranked.where(F.col("rank") <= limit).where(F.length("text") <= 8 * WINDOW)
    return sorted(chosen.select("kind", "rank", "text", "at", "spans").collect())


def _rewritten(rng: random.Random, kind: int, text: str) -> str:
    """The same kind of data as people write it to be read by people only."""
    if kind == EMAIL:
        name, host = text.split("@")
        at = rng.choice([" @ ", " (at) ", " [at] ", "(at)", "[at]"])
        return name + at + host.replace(".", rng.choice([".", ".", " dot ", "[.]"]))
    digits = "".join(rng.choice("0123456789") for _ in _digits(text))
    if kind == IP:
        return re.sub(r"\.", rng.choice(["[.]", " . ", "(.)"]), text)
    if kind == CARD:
        return rng.choice([".", "/", "_", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local, gap = digits[-10:], rng.choice([" ", "-", ".", "/"])
    code = rng.choice(["", "", "00" + digits[:-10] + " ", digits[:-10] + gap if digits[:-10] else ""])
    area = rng.choice(["({})", "{}"]).format(local[:3])
    return code + area + gap + local[3:6] + gap + local[6:]


def _other_number(rng: random.Random) -> str:
    """A date, time, amount, version or count."""
    n = lambda size: str(rng.randrange(10 ** (size - 1), 10 ** size))
    return rng.choice([
        f"{n(4)}-{n(2)}-{n(2)}", f"{n(2)}/{n(2)}/{n(4)}", f"{n(2)}.{n(2)}.{n(4)}", f"{n(2)}:{n(2)}:{n(2)}", f"{n(3)}.{n(2)}",
        f"{n(1)},{n(3)},{n(3)}.{n(2)}", f"{n(1)}.{n(1)}.{n(2)}", f"{n(4)}-{n(4)}", n(rng.randrange(1, 13)), n(rng.randrange(1, 9)),
        f"{n(4)}-{n(2)}-{n(2)}T{n(2)}:{n(2)}:{n(2)}.{n(3)}", f"{n(3)} {n(3)} {n(3)}"])


def fit(documents: DataFrame, examples: int = EXAMPLES) -> SpanTagger | None:
    """A tagger learned from what the patterns find in ``documents``; None where they find nothing."""
    rng, rows = random.Random(5), _examples(documents, examples)
    if not any(row.kind >= 0 for row in rows):
        return None
    windows, gold = [], []
    for row in rows:
        for turn in range(3):  # as it stands, rewritten, and with another number in its place
            text, spans = row.text, [tuple(s) for s in row.spans]
            if turn:
                own = next((s for s in spans if s[0] == row.kind and s[1] == row.at), None)
                if own is None or any(s != own and s[1] < own[2] and s[2] > own[1] for s in spans):
                    continue
                kind, start, end = own
                new = _rewritten(rng, kind, text[start:end]) if turn == 1 else _other_number(rng)
                grown = len(new) - (end - start)
                text = text[:start] + new + text[end:]
                spans = [(k, a + grown * (a >= end), b + grown * (a >= end)) for k, a, b in spans if (k, a, b) != own]
                spans += [(kind, start, start + len(new))] * (turn == 1)
            tags = np.zeros(len(text) + WINDOW, np.int64)
            for kind, start, end in spans:
                tags[start:end], tags[start] = 2 * kind + 2, 2 * kind + 1
            coded = np.append(symbols(code_points(text)), np.zeros(WINDOW, np.int64))
            cut = max(0, row.at - rng.randrange(0, WINDOW * 3 // 4))
            windows.append(coded[cut:cut + WINDOW])
            gold.append(tags[cut:cut + WINDOW])
    tagger = SpanTagger(len(KINDS))
    # few examples are read more often, so that the number of steps doesn't depend on the corpus
    tagger.fit(np.array(windows), np.array(gold), epochs=min(100, max(8, 40_000 // len(windows))))
    return tagger


# --- finding ------------------------------------------------------------------------------------


def _added(tagger: SpanTagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the tagger finds in each text besides ``known``."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in _surroundings(text)]
    points = [code_points(text) for text in texts]
    bounds = np.append(0, np.cumsum([b - a for _, a, b in places]))
    found = tagger.spans(np.concatenate([points[i][a:b] for i, a, b in places]), bounds)
    added: list[list[Span]] = [[] for _ in texts]
    for (i, low, _), spans in zip(places, found):
        for kind, start, end in spans:
            start, end = start + low, end + low
            if kind != EMAIL and (number := _NUMBER.search(texts[i], start, end)):
                start, end = number.span()
            taken = any(a < end and b > start for _, a, b in known[i])
            if not taken and is_sound(kind, texts[i][start:end]):
                added[i].append((kind, start, end))
    return added


def personal_data(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``doc_id, found, added`` of every row: spans ``kind, start, end`` by the patterns, and those by the tagger only."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                column = part.column("text")
                found, added = [[] for _ in range(len(column))], [[] for _ in range(len(column))]
                rows = _with_signs(column)
                texts = [column[i].as_py() for i in rows]
                for i, text in zip(rows, texts):
                    found[i] = pattern_spans(text)
                if rows and shared.value is not None:
                    for i, spans in zip(rows, _added(shared.value, texts, [found[i] for i in rows])):
                        added[i] = in_order(spans)
                named = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in spans], span)
                         for spans in (found, added)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *named], ["doc_id", "found", "added"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found {spans}, added {spans}")
