"""Personal data: direct identifiers, and terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Removing them is not
enough when a word almost only occurs in texts with one of them: whoever reads the word can tell who is
meant.  Co-occurrence over the whole corpus measures this.  A term discloses an identifier by
``log2(P(identifier | term) / P(identifier))`` bits; terms beyond the thresholds are marked as well.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructType
from xxhash import xxh64_intdigest

from sentimill.llm.batches import map_batches, slices, stored
from sentimill.llm.exchange import QUESTION, BlockedTexts, Question, distinct, packed_keys, question_rows, unpacked_keys

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match takes whole runs of digits, so none can start within one.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Terms are words of letters (and the rare numbers that are no digits); the second pattern is what parts them.
MIN_LETTERS = 4
TERM = re.compile(r"[^\W\d_]{%d,}" % MIN_LETTERS)
NOT_TERM = r"[^\pL\p{Nl}\p{No}]+"

#: A term discloses an identifier when this share of all texts with the term hold the identifier, ...
MIN_SHARE = 0.8
#: ... the term raises its probability by this many bits, ...
MIN_BITS = 4.0
#: ... and chance would bring them together that often with at most this probability.
MAX_CHANCE = 0.001

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _at_most_255(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def _emails(text: str) -> Iterator[Span]:
    # An address can only start where the characters before its @ do, so no other start is tried.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            yield "email", start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def identifiers(text: str | None) -> list[Span]:
    """(kind, start, end) of the direct identifiers in a text, by kind, then start."""
    if not text:
        return []
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, match[0]))
            if least <= len(digits) <= most and (kind != "card" or _luhn(digits)):
                spans.append((kind, *match.span()))
    return spans


SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
#: What a row's text is searched for once: its hash, identifiers, and (first of equal texts in a block) its terms.
INDEXED = (
    StructType().add("text", StringType()).add("code", LongType()).add("spans", ArrayType(SPAN))
    .add("terms", BinaryType()).add("hashes", BinaryType()).add("block", LongType())
)


def terms_by_text(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, held, sizes): all terms' hashes in order, and each text's distinct terms as places among them."""
    split = pc.split_pattern_regex(pa.array([text.lower() for text in texts], pa.string()), NOT_TERM)
    coded = split.flatten().dictionary_encode()
    long = pc.greater_equal(pc.utf8_length(coded.dictionary), MIN_LETTERS)
    words = coded.dictionary.filter(long).to_pylist()
    hashes = np.fromiter((xxh64_intdigest(word.encode()) for word in words), np.uint64, len(words))
    order = np.argsort(hashes)
    # Places of the terms among the hashes; of other words, none.
    place = np.full(len(long), -1)
    place[np.flatnonzero(long.to_numpy(zero_copy_only=False))[order]] = np.arange(len(order))
    place = place[coded.indices.to_numpy()]
    size = max(1, len(order))
    pairs, _ = distinct((pc.list_parent_indices(split).to_numpy() * size + place)[place >= 0])
    return hashes[order], (pairs % size).astype(np.uint32), np.bincount(pairs // size, minlength=len(texts))


def indexed(texts: DataFrame) -> DataFrame:
    """Rows with their text's index (see ``INDEXED``) in blocks of bounded size; ``text`` is the last column."""
    at = len(texts.columns) - 1
    schema = StructType([*texts.schema.fields[:at], *INDEXED.fields])
    types = to_arrow_schema(INDEXED).types

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, at):
                rows = part.column(at).to_pylist()
                texts = list(dict.fromkeys(text for text in rows if text is not None))
                hashes, held, sizes = terms_by_text(texts)
                terms = dict(zip(texts, np.split(held, np.cumsum(sizes)[:-1]), strict=True)) if texts else {}
                found = {text: [{"kind": k, "start": i, "end": j} for k, i, j in identifiers(text)] for text in texts}
                codes = {text: xxh64_intdigest(text.encode("utf-8", "replace")) for text in texts}
                signed = [None if text is None else codes[text] - (codes[text] >> 63 << 64) for text in rows]
                columns = [signed, [found.get(text, []) for text in rows]]
                columns.append([packed_keys(terms.pop(text)) if text in terms else None for text in rows])
                columns += [[packed_keys(hashes)] + [None] * (len(rows) - 1), [block] * len(rows)]
                added = [pa.array(column, kind) for column, kind in zip(columns, types[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)
                block += 1

    return map_batches(texts, index, schema)


class TermsOfBlock:
    """The distinct texts of a block by their ``codes``, which are in order, and the terms that each holds."""

    columns = ("code", "terms", "hashes")

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.select([*self.columns])
        self.hashes = unpacked_keys(rows["hashes"].drop_null()[0])
        texts = rows.filter(pc.is_valid(rows["terms"]))
        codes = texts["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.codes = codes[order]
        held = [unpacked_keys(texts["terms"][i], np.uint32) for i in order.tolist()]
        self.held = np.concatenate([np.array([], np.uint32), *held])
        self.owner = np.repeat(np.arange(len(held)), [len(terms) for terms in held])


def ask_for_disclosing_terms(texts: BlockedTexts, least: float) -> float:
    """Find the terms that disclose an identifier somewhere in the corpus, and let every block know which of its own do.

    Returns in how many texts a term can stand at most.  The blocks then hold the answers ``texts``, in how many texts each of their terms stands, and
    ``revealing``, positive for the disclosing ones among those that :func:`rare_terms` lists.

    Equal texts count once, so a text copied many times does not make its words revealing.  In a large
    corpus one text is evidence enough: a word found nowhere else gives away who is named in it.
    """
    spans = texts.rows.where("size(spans) > 0").select("code", "text", F.explode("spans").alias("span"))
    name = F.lower(F.col("text").substr(F.col("span.start") + 1, F.col("span.end") - F.col("span.start")))
    seen = stored(spans.select("code", name.alias("identifier")).distinct(), "identified-texts")
    # Identifiers that stand in the same texts are disclosed by the same terms, so they are judged as one.
    known = seen.groupBy("identifier").agg(F.count("*").alias("identified"), F.bit_xor(F.xxhash64("code")).alias("place"))
    places = stored(seen.join(known, "identifier").select("code", "place", "identified").distinct(), "identifier-places")
    # A term in many more texts than any identifier cannot reach the share.
    most = (places.agg(F.max("identified")).first()[0] or 0) / least
    pair = StructType().add("code", LongType()).add("term", LongType()).add("texts", DoubleType()).add("share", DoubleType())

    def copies(rows: pa.Table, _: dict[str, np.ndarray]) -> list[Question]:
        codes = TermsOfBlock(rows).codes
        return [("copies", codes, np.ones((len(codes), 1)))]

    def spread(rows: pa.Table, sums: dict[str, np.ndarray]) -> list[Question]:
        block = TermsOfBlock(rows)
        # Each of the blocks that hold a text counts its share of it.
        shares = 1 / sums.get("copies", NONE)[block.owner]
        return [("texts", block.hashes, np.bincount(block.held, shares, len(block.hashes))[:, None])]

    def together(rows: pa.Table, sums: dict[str, np.ndarray]) -> pa.Table:
        block = TermsOfBlock(rows)
        codes = rows.filter(pc.greater(pc.list_value_length(rows["spans"]), 0))["code"].to_numpy().view(np.uint64)
        texts = np.round(sums.get("texts", NONE))[block.held]
        wanted = np.isin(block.codes, codes)[block.owner] & (texts <= most)
        owner = block.owner[wanted]
        columns = [block.codes[owner].view(np.int64), block.hashes[block.held[wanted]].view(np.int64), texts[wanted], 1 / sums.get("copies", NONE)[owner]]
        return pa.table(columns, schema=to_arrow_schema(pair))

    answers = texts.ask(copies, TermsOfBlock.columns)
    total = answers.groupBy("shard").agg(F.first("distinct").alias("n")).agg(F.sum("n")).first()[0]
    texts.ask(spread, TermsOfBlock.columns)
    common = texts.map(together, pair, (*TermsOfBlock.columns, "spans")).join(places, "code")
    common = common.groupBy("place", "identified", "term", "texts").agg(F.round(F.sum("share")).alias("together"))
    share, usual = F.col("together") / F.col("texts"), F.col("identified") / F.lit(total)
    apart = F.col("texts") - F.col("together")
    # Chernoff's bound on the probability of so many common texts, as a negative logarithm.
    surprise = F.col("together") * F.log(share / usual) + F.when(apart > 0, apart * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    revealing = common.where((share >= least) & (F.log2(share / usual) >= MIN_BITS) & (surprise >= -math.log(MAX_CHANCE)))
    bits = texts.bits

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.unique(batch.column(0).to_numpy().view(np.uint64))
            yield from question_rows(-1, [("revealing", keys, np.ones((len(keys), 1)))], bits).to_batches()

    def which(rows: pa.Table, sums: dict[str, np.ndarray]) -> list[Question]:
        keys = rare_terms(TermsOfBlock(rows), sums, most)
        return [("revealing", keys, np.zeros((len(keys), 1)))]

    texts.ask(which, TermsOfBlock.columns, map_batches(revealing.select("term").distinct(), flags, QUESTION))
    return most


NONE = np.array([])


def rare_terms(block: TermsOfBlock, sums: dict[str, np.ndarray], most: float) -> np.ndarray:
    return block.hashes[np.round(sums.get("texts", NONE)) <= most]


def term_spans(text: str, wanted: set[int], taken: Sequence[Span]) -> Iterator[Span]:
    """Occurrences of the terms with the hashes ``wanted`` that do not overlap the spans ``taken``."""
    ordered = sorted((start, end) for _, start, end in taken)
    starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))
    for match in TERM.finditer(text):
        if xxh64_intdigest(match[0].lower().encode()) in wanted:
            before = bisect_left(starts, match.end())
            if not before or reach[before - 1] <= match.start():
                yield "term", *match.span()


def redact(text: str, spans: Sequence[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping ones the first."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
            end = stop
    return "".join([*parts, text[end:]])


def find_private_data(docs: DataFrame, keep: Sequence[str], text_col: str = "text", sanitised: bool = False) -> DataFrame:
    """The columns ``keep`` plus ``private_spans``: (kind, start, end) in code points, end exclusive.

    Direct identifiers come first, by kind and start, then disclosing terms (kind ``term``).  With
    ``sanitised`` a column ``sanitised_text`` holds the text with all of them generalised to their
    kind.  Null and empty texts have no spans.  Repeated rows are searched one by one, and input
    columns named like a result are replaced.
    """
    added = StructType().add("private_spans", ArrayType(SPAN)).add("sanitised_text", StringType())
    kept = [name for name in keep if name.lower() not in added.names]
    columns = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(kept)]
    texts = BlockedTexts(indexed(docs.select(*columns, F.col(text_col).alias("text"))))
    most = ask_for_disclosing_terms(texts, MIN_SHARE)
    result = StructType([*texts.rows.schema.fields[: len(kept)], *added.fields])
    schema = to_arrow_schema(result)

    def search(rows: pa.Table, sums: dict[str, np.ndarray]) -> pa.Table:
        block = TermsOfBlock(rows)
        wanted = rare_terms(block, sums, most)[sums.get("revealing", NONE) > 0]
        telling = np.zeros(len(block.codes), bool)
        telling[block.owner[np.isin(block.hashes, wanted)[block.held]]] = True
        telling, wanted = set(block.codes[telling].view(np.int64).tolist()), set(wanted.tolist())
        found, cleaned = [], []
        for text, code, direct in zip(*(rows[name].to_pylist() for name in ("text", "code", "spans")), strict=True):
            spans = [(span["kind"], span["start"], span["end"]) for span in direct]
            if code in telling:
                spans += list(term_spans(text, wanted, spans))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            cleaned.append(redact(text, spans) if text is not None and sanitised else None)
        return pa.table([*rows.select(range(len(kept))).columns, pa.array(found, schema.types[-2]), pa.array(cleaned, pa.string())], schema=schema)

    searched = texts.map(search, result)
    texts.close()
    return searched.select(*[F.col(f"kept_{i}").alias(name) for i, name in enumerate(kept)], *added.names[: 1 + sanitised])
