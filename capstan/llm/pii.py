"""Personal data in whole texts: fixed patterns, and a word-shape model for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers with a country code. A conditional random field, trained from the
small table of tagged lines in ``tagged_lines.txt``, adds phone numbers written
without one and secrets such as access tokens and passwords. It reads every
line that holds a digit, an assignment or a word for a secret; its spans never
replace or touch those of the patterns.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.crf import Chain, fit_chain
from capstan.llm.words import text_blocks

KINDS = ["email", "ip", "card", "phone", "secret"]
Span = tuple[int, int, int]  # start, index of the kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_DIGIT = re.compile("[0-9]")
_HINT = re.compile("[0-9=]|(?:pass(?:w|phrase|code)|pwd|secret|token|credential|key)", re.IGNORECASE | re.ASCII)
_MARKS = "#$%&*,;:!?."
_TAG = re.compile(r"\[(\w+)\|([^\]]+)\]")
_SHAPES = [(re.compile("[0-9]"), "9"), (re.compile("[^\\W\\d_]+"), "a")]


def emails(text: str) -> list[tuple[int, int]]:
    """Each "@" with a name before it and a dotted host after it; linear in long runs without one."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at and (host := _HOST.match(text, at + 1)):
            found.append((start, host.end()))
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def addresses(text: str) -> list[tuple[int, int]]:
    """Runs of four numbers up to 255 joined by dots; longer runs are read four at a time."""
    found = []
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in four):
                found.append((start, end))
            start = end + 1
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def cards(text: str) -> list[tuple[int, int]]:
    found = []
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(m.span())
    return found


def phones(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    found = [(s, 0, e) for s, e in emails(text)]
    if _DIGIT.search(text):
        for kind, spans in ((1, addresses(text)), (2, cards(text)), (3, phones(text))):
            found += [(s, kind, e) for s, e in spans]
    return sorted(found)


def shape(word: str) -> str:
    """Digits as 9, runs of letters as a, without outer marks; long words of both are one shape."""
    word = word.strip(_MARKS)
    for pattern, sign in _SHAPES:
        word = pattern.sub(sign, word)
    return word if len(word) <= 16 else f"long{word[:1]}{'a' in word}{'9' in word}"


def word_features(words: list[str]) -> list[list[str]]:
    """Binary features of each word of a line: its shape, size and neighbours."""
    shapes = ["", "", *map(shape, words), ""]
    lower = ["", "", *(w.lower().strip("\"'.,;:!?") if len(w) < 20 else "" for w in words)]
    return [[f"d={bool(_DIGIT.search(w))}", f"s={shapes[i]}", f"n={min(len(w) // 4, 8)}", f"p={shapes[i - 1]}", f"f={shapes[i + 1]}",
             f"w={lower[i]}", f"pw={lower[i - 1]}", f"ppw={lower[i - 2]}"] for i, w in enumerate(words, 2)]


@functools.cache
def trained_model() -> Chain:
    """The model fitted on the tagged lines."""
    chains, tags = [], []
    for line in resources.files(__package__).joinpath("tagged_lines.txt").read_text("utf-8").splitlines():
        if line.startswith("#") or not line:
            continue
        words, kinds, last = [], [], 0
        for m in [*_TAG.finditer(line), None]:
            for text, kind in ((line[last:m.start() if m else None], "other"), (m[2] if m else "", m[1] if m else "")):
                words += (new := text.split())
                kinds += [kind] * len(new)
            last = m.end() if m else last
        chains.append(word_features(words))
        tags.append(kinds)
    return fit_chain(chains, tags, ["other", "phone", "secret"])


def model_spans(texts: list[str], model: Chain) -> list[list[Span]]:
    """Spans that the model finds in the lines with a digit, an assignment or a word for a secret."""
    lines = []
    for i, text in enumerate(texts):
        end = -1
        while hint := _HINT.search(text, end + 1):
            start = text.rfind("\n", 0, hint.start()) + 1
            end = text.find("\n", hint.start())
            end = len(text) if end < 0 else end
            lines.append((i, list(_WORD.finditer(text, start, end))))
    found: list[list[Span]] = [[] for _ in texts]
    paths = model.decode([word_features([w[0] for w in words]) for _, words in lines])
    for (i, words), path in zip(lines, paths):
        at = 0
        while at < len(words):
            until = at + 1
            if label := path[at]:
                while until < len(words) and path[until] == label:
                    until += 1
                start, end = words[at].start(), words[until - 1].end()
                span = texts[i][start:end]
                start += len(span) - len(span.lstrip("\"'" + _MARKS))
                end -= len(span) - len(span.rstrip("\"'" + _MARKS))
                if start < end:
                    found[i].append((start, KINDS.index(model.labels[label]), end))
            at = until
    return found


def combined(base: list[Span], added: list[Span]) -> list[Span]:
    """All base spans and the added ones that touch none of them."""
    return sorted(base + [a for a in added if all(a[2] <= b[0] or b[2] <= a[0] for b in base)])


def detected(text: Column) -> Column:
    """Base and all spans of a text column as a struct of two arrays of (kind, start, end)."""
    model = trained_model()
    span = "array<struct<kind string, start int, end int>>"

    @F.arrow_udf(f"struct<base {span}, spans {span}>")
    def detect(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            block = [t or "" for t in block]
            for base, added in zip(map(pattern_spans, block), model_spans(block, model)):
                rows.append({name: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
                             for name, spans in (("base", base), ("spans", combined(base, added)))})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("base", kind), ("spans", kind)]))

    return detect.asNondeterministic()(text)


def pii_report(docs: DataFrame) -> DataFrame:
    """Counts of the fixed patterns and all spans of every document.

    ``base_sha256`` is the digest of the pattern spans written as
    kind:start:end, comma-joined, in code points; ``spans`` lists all spans in
    the same way. A null text has none.
    """
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = docs.select("doc_id", detected(F.col("text")).alias("v")).select("doc_id", "v.*")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
