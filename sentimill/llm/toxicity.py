"""Toxicity scores from deobfuscated text.

Writers hide insults by swapping letters for look-alikes (``1d10t``), repeating them (``idiooot``) or
spacing them out (``i d i o t``).  Such tokens are read as noisy copies of ordinary words: every
character offers the letters it may stand for, and the Viterbi path through that lattice under a
character trigram model of the whole corpus is the restored word.  Restored words and their
beginnings are then looked up in a lexicon learnt from labelled texts.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from sentimill.llm.batches import map_batches, map_texts, slices

#: Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
LOOKALIKE_COST, REPEAT_COST, DROP_COST = 1.0, 2.0, 3.0

#: Classes of the character model: 0 between words, a-z, the Latin-1 letters from sharp s on, others.
CLASSES = 61
_CLASS_OF = np.zeros(0x3000, np.int64)
for _code in range(0x3000):
    if chr(_code).isalpha():
        _CLASS_OF[_code] = _code - 96 if 97 <= _code <= 122 else _code - 196 if 0xDF <= _code <= 0xFF else 60

LEADING = " .,;:?\"'()[]{}<>*#%&~-_/\\^=`"
TRAILING = LEADING + "!$|@+"
#: What no letter hides behind at the end of a token.
CLOSING = "".join(set(LEADING).difference(LOOKALIKES))
PREFIX_LENGTHS = (3, 4, 5, 6)
STEM_WORDS = (1, 2, 3, 4, 6)
#: Labelled texts used for the lexicon; their choice depends only on their content.
MAX_LABELLED = 20_000
MIN_TOXIC_TEXTS = 3
MIN_PRECISION = 0.95
#: Terms picked for one toxic text before it stops asking for more.
COVER = 3
#: Tokens remembered per Python worker.
REMEMBERED = 300_000
#: Texts counted at once, in bytes; counting takes many times their size.
COUNTED_BYTES = 1 << 20


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.minimum(codes, 0x2FFF)] if len(codes) else np.zeros(0, np.int64)


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of a character class after two others, counted over every text of ``docs``.

    Each task sums its own counts; what reaches the driver is one row per trigram of classes, at
    most ``CLASSES ** 3``.  Add-one smoothing makes an empty corpus a uniform model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                c = character_classes(" ".join(part.column(0).to_pylist()))
                c = np.concatenate([[0, 0], c, [0]])
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    schema = StructType().add("gram", LongType()).add("n", LongType())
    rows = map_batches(docs.select(text_col).dropna(), count, schema).groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(CLASSES**3)
    counts[[row["gram"] for row in rows]] += [row["n"] for row in rows]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, model: list[list[list[float]]]) -> str:
    """The likeliest word behind an obfuscated, lower-case token."""
    paths = {(0, 0): (0.0, "")}
    before = ""
    for char in token:
        readings = [(char, 0.0)] if char.isalpha() else []
        readings += [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")]
        skip = REPEAT_COST if char == before else None if char.isalpha() else DROP_COST
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in paths.items():
            if skip is not None and ((a, b) not in after or score - skip > after[a, b][0]):
                after[a, b] = (score - skip, word)
            for letter, cost in readings:
                c = int(_CLASS_OF[min(ord(letter), 0x2FFF)])
                new = score - cost + model[a][b][c]
                if (b, c) not in after or new > after[b, c][0]:
                    after[b, c] = (new, word + letter)
        paths, before = after, char
    return max((score + model[a][b][0], word) for (a, b), (score, word) in paths.items())[1]


_THRICE = re.compile(r"(.)\1\1")


def clear_words(token: str, model: list[list[list[float]]]) -> tuple[str, ...]:
    """The words a lower-case token may stand for; none for tokens without letters.

    Look-alikes at the end may be punctuation or letters (``a$$``, ``a$$!``), so the token is read
    without them, with them, and with all but closing exclamation marks.  The first reading is the one without.
    """
    start = token.lstrip(LEADING)
    spelled = start.rstrip(CLOSING)
    found = []
    for core in dict.fromkeys((start.rstrip(TRAILING), spelled.rstrip(CLOSING + "!"), spelled)):
        if core.isalpha() and not _THRICE.search(core):
            found.append(core)
        elif any(map(str.isalpha, core)):
            found.append(restore(core, model))
    return tuple(dict.fromkeys(found))


def tokens(text: str | None) -> set[str]:
    """The distinct lower-case tokens of a text; runs of three or more single characters are joined."""
    found = (text or "").lower().split()
    distinct = set(found)
    if sum(len(token) == 1 for token in distinct) > 1:
        for single, run in itertools.groupby(found, key=lambda token: len(token) == 1):
            if single and len(joined := "".join(run)) > 2:
                distinct.add(joined)
    return distinct


def terms(readings: Iterable[tuple[str, ...]]) -> set[str]:
    """What the lexicon may hold of a text: its words, and beginnings shared by several of its words.

    Each token comes as its readings, see :func:`clear_words`.  ``stem*``, ``stem**`` and so on mean at
    least one, two and so on distinct words with that beginning; readings of one token that share it
    count as one word.
    """
    distinct = set(readings)
    words = {word for group in distinct for word in group}
    begun = {(word[:n], word) for word in {group[0] for group in distinct if group} for n in PREFIX_LENGTHS if len(word) >= n}
    for first, *others in filter(None, distinct):
        own = {first[:n] for n in PREFIX_LENGTHS}
        for word in others:
            new = {word[:n] for n in PREFIX_LENGTHS if len(word) >= n} - own
            begun.update((stem, word) for stem in new)
            own |= new
    stems = Counter(stem for stem, _ in begun)
    return words.difference([""]).union(stem + "*" * n for stem, seen in stems.items() for n in STEM_WORDS if seen >= n)


@dataclass(frozen=True)
class ToxicityModel:
    """Character model, lexicon (term to the share of its texts that are toxic) and the rest's share."""

    characters: np.ndarray
    lexicon: dict[str, float]
    base: float


def _term_counts(labelled: DataFrame, characters: np.ndarray) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = characters.tolist()
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                both = (Counter(), Counter())
                for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    both[toxic].update(terms(clear_words(token, model) for token in tokens(text)))
                names = list(both[0] | both[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in both)],
                    names=["term", "clean", "toxic"],
                )

    schema = StructType().add("term", StringType()).add("clean", LongType()).add("toxic", LongType())
    return map_batches(labelled, count, schema).groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def choose_terms(texts: list[tuple[int, list[int]]], names: list[str], precision: np.ndarray) -> tuple[list[int], float]:
    """Terms that together cover the toxic texts, best first, each text up to ``COVER`` times.

    Copies of one toxic text share all their words; once real insults cover them, none of their
    other words is picked.  Of a word and its beginnings only one is picked.  Also returns the toxic
    share of the texts without any picked term.
    """
    labels = np.array([label for label, _ in texts], bool)
    text_of = np.repeat(np.arange(len(texts)), [len(found) for _, found in texts])
    term_of = np.array([term for _, found in texts for term in found], np.int64)
    covered, chosen = np.zeros(len(texts), np.int64), []
    allowed, stems = np.ones(len(names), bool), [name.rstrip("*") for name in names]
    while allowed.any():
        useful = labels[text_of] & (covered[text_of] < COVER)
        gain = np.bincount(term_of[useful], minlength=len(names)) * allowed
        best = int(np.lexsort((precision, gain))[-1])
        if gain[best] < MIN_TOXIC_TEXTS:
            break
        chosen.append(best)
        covered[text_of[term_of == best]] += 1
        allowed &= [not (stem.startswith(stems[best]) or stems[best].startswith(stem)) for stem in stems]
    rest = covered == 0
    return chosen, float((labels & rest).sum() / (rest.sum() + 2))


def train(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the lexicon on ``labelled`` (text, toxic).

    ``labelled`` is a bounded table (see ``MAX_LABELLED``); rows with a null text or label are left
    out.  Without toxic rows the lexicon is empty and every text gets the same low score.
    """
    characters = character_model(docs, text_col)
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna().where("toxic IN (0, 1)")
    counted = _term_counts(rows, characters).where(f"toxic >= {MIN_TOXIC_TEXTS} AND toxic >= {MIN_PRECISION} * (toxic + clean)")
    # Each candidate stands in several of the labelled texts, whose number is bounded.
    candidates = counted.orderBy(F.desc("toxic"), "clean", "term").collect()
    number = {row["term"]: i for i, row in enumerate(candidates)}

    def make() -> Callable[[list[str | None]], list[list]]:
        model = characters.tolist()
        return lambda texts: [
            [sorted(number[t] for t in terms(clear_words(token, model) for token in tokens(text)) if t in number) for text in texts]
        ]

    held = map_texts(rows, "text", ["toxic"], StructType().add("found", ArrayType(IntegerType())), make)
    # Two clean texts more than seen keep a rare term from deciding alone.
    precision = np.array([row["toxic"] / (row["toxic"] + row["clean"] + 2) for row in candidates])
    chosen, base = choose_terms([(row["toxic"], row["found"]) for row in held.collect()], list(number), precision)
    return ToxicityModel(characters, {candidates[i]["term"]: float(precision[i]) for i in chosen}, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` plus ``toxicity``, from 0 to 1, and ``toxic_terms``, the lexicon terms found.

    Each term found is taken as independent evidence.  Null, empty and wordless texts get the share
    of toxic texts among those without any term.
    """

    def make() -> Callable[[list[str | None]], list[list]]:
        characters, lexicon = model.characters.tolist(), model.lexicon
        stems = {term.rstrip("*") for term in lexicon}
        quiet: set[str] = set()

        def score(texts: list[str | None]) -> list[list]:
            scores, found = [], []
            for text in texts:
                words = []
                for token in tokens(text) - quiet:
                    readings = clear_words(token, characters)
                    if any(word in stems or any(word[:n] in stems for n in PREFIX_LENGTHS) for word in readings):
                        words.append(readings)
                    else:
                        quiet.add(token)
                hits = [term for term in terms(words) if term in lexicon]
                if len(quiet) > REMEMBERED:
                    quiet.clear()
                scores.append(1 - (1 - model.base) * math.prod(1 - lexicon[term] for term in sorted(hits)))
                found.append(sorted(hits))
            return [scores, found]

        return score

    added = StructType().add("toxicity", DoubleType()).add("toxic_terms", ArrayType(StringType()))
    return map_texts(docs, text_col, keep, added, make)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", limit: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents, chosen by a hash of their id.

    The bound makes the labels small enough to broadcast, so the texts are not shuffled.
    """
    chosen = labels.select(id_col, "toxic").dropna().orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", "toxic")
