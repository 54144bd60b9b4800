"""Secrets in texts: known forms, and random strings told apart by two character models.

Passwords, tokens and keys of unknown form look random, identifiers and words do not.  Two Markov
models give the probability of each character after the one before it, one trained on secrets found
by their form, one on ordinary identifiers.  A string whose log-likelihood ratio favours the first is
marked.  All of it is column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.batches import stored
from sentimill.llm.expressions import let, running

ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: A run shorter than asked for cannot match from a later start, so the length stands in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex")
MIN_VALUE = 6

#: Strings that the models judge, and the ordinary identifiers they learn from.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,}(?![A-Za-z0-9+/_=-])"
#: Mean log-likelihood ratio per character pair, in nats, from which a string counts as random.
MIN_RATIO = 0.5
ASCII = 128


SPAN = "struct<start:int,kind:string,end:int,value:string>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """(start, kind, end, value) of the pattern's matches, in code points.

    The lengths of the matches and of the text between them give the positions.
    """

    def place(parts: Column) -> Column:
        lengths = F.flatten(F.transform(parts, lambda part: F.array(F.length(part["gap"]), F.length(part["match"]))))
        return let(
            running(lengths, lambda total, length: total + length),
            lambda ends: F.transform(
                parts,
                lambda part, i: F.struct(
                    F.get(ends, 2 * i).alias("start"), F.lit(kind).alias("kind"), F.get(ends, 2 * i + 1).alias("end"), part["match"].alias("value")
                ),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match has no partner and is left out.
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), lambda part: part["match"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), let(parts, place)).otherwise(F.array().cast(f"array<{SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """Spans of the known forms by start; no two forms can begin with the same characters."""
    assigned = F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_VALUE)
    return F.sort_array(F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))


def clear_of(candidates: Column, known: Column) -> Column:
    """The candidates that overlap no known span.

    In the order of known starts and candidate ends, the furthest end so far of a known span tells.
    """
    starts = F.transform(known, lambda k: F.struct(k["start"].alias("at"), F.lit(1).alias("known"), k["end"].alias("reach"), k.alias("span")))
    ends = F.transform(candidates, lambda c: F.struct(c["end"].alias("at"), F.lit(0).alias("known"), F.lit(0).alias("reach"), c.alias("span")))

    def free(events: Column) -> Column:
        reach = running(F.transform(events, lambda e: e["reach"]), F.greatest)
        return let(reach, lambda r: F.filter(events, lambda e, i: (e["known"] == 0) & (F.get(r, i) <= e["span"]["start"])))

    apart = F.transform(let(F.sort_array(F.concat(starts, ends)), free), lambda e: e["span"])
    return F.when((F.size(known) == 0) | (F.size(candidates) == 0), candidates).otherwise(apart)


def _codes(value: Column) -> Column:
    """ASCII codes of a string's characters, letters in lower case."""
    return F.transform(F.split(F.lower(value), ""), lambda char: F.ascii(char) % ASCII)


def _pairs(value: Column) -> Column:
    """Each character with the one after it, as one number."""
    return let(
        _codes(value),
        lambda codes: F.filter(F.transform(codes, lambda code, i: code * ASCII + F.get(codes, i + 1)), lambda pair: pair.isNotNull()),
    )


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from labelled samples (value, secret).

    ``secret`` is true for secrets and false for ordinary identifiers.  Both models are transition
    probabilities with add-one smoothing over the characters seen, so without samples of a class it
    is uniform.  At most ``ASCII ** 2`` sums reach the driver, however many samples there are.
    """
    # Most identifiers are frequent words, so each is taken apart once and counts as often as it occurs.
    distinct = samples.groupBy("secret", F.lower("value").alias("value")).agg(F.count("*").alias("n"))
    counted = distinct.select("secret", "n", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("pair").agg(
        F.sum(F.when(F.col("secret"), F.col("n")).otherwise(0)).alias("secret"),
        F.sum(F.when(F.col("secret"), 0).otherwise(F.col("n"))).alias("ordinary"),
    )
    rows = counted.collect()
    variety = len({row["pair"] % ASCII for row in rows}) + 1
    ratios = [0.0] * ASCII**2
    for name, sign in (("secret", 1), ("ordinary", -1)):
        pairs = {row["pair"]: row[name] for row in rows}
        totals = [0] * ASCII
        for pair, n in pairs.items():
            totals[pair // ASCII] += n
        for pair in range(ASCII**2):
            ratios[pair] += sign * math.log((pairs.get(pair, 0) + 1) / (totals[pair // ASCII] + variety))
    return ratios


def find_secrets(docs: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` plus ``secret_spans``: (kind, start, end) in code points, end exclusive.

    Kinds are those of ``KINDS``, found by form, and ``random`` for other strings that the models take
    for secrets; a random string that overlaps a known form is not repeated.  The models learn from
    all documents: secrets found by form against all ordinary identifiers.  Null
    and empty texts have no spans.  An input column named ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [name for name in keep if name.lower() != "secret_spans"]
    found = stored(
        docs.select(
            *kept,
            pattern_spans(text).alias("__known"),
            _spans(text, CANDIDATE, "random").alias("__candidates"),
            F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)).alias("__identifiers"),
        ),
        "secret-candidates",
    )
    value = F.regexp_extract(F.col("span.value"), r"[A-Za-z0-9+/_.=-]+$", 0)
    samples = (
        found.select(F.explode("__known").alias("span"))
        .select(value.alias("value"), F.lit(True).alias("secret"))
        .union(found.select(F.explode("__identifiers"), F.lit(False)))
    )
    ratios = F.from_json(F.lit(json.dumps(likelihood_ratios(samples))), "array<double>")

    def looks_random(span: Column) -> Column:
        scores = F.transform(_pairs(span["value"]), lambda pair: F.get(ratios, pair))
        total = F.aggregate(scores, F.lit(0.0), lambda total, score: total + score)
        return total >= MIN_RATIO * (F.length(span["value"]) - 1)

    known = F.col("__known")
    others = F.filter(clear_of(F.col("__candidates"), known), looks_random)
    spans = let(others, lambda o: F.when(F.size(o) == 0, known).otherwise(F.sort_array(F.concat(known, o))))
    return found.select(
        *kept,
        F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secret_spans"),
    )
