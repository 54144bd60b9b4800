"""SentencePiece encoding with the n best segmentations, and exact decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward Viterbi pass gives the best
score from the start to every position.  A backward A-star search from the end then uses these
scores as its heuristic; as they are exact, it finds the segmentations in order of their score and
expands nothing in vain.  No piece crosses the start of a word, so a text's lattice is a chain of
word lattices that are solved on their own and remembered.
"""

from __future__ import annotations

import gc
import heapq
import re
from bisect import insort
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from sentimill.llm.batches import map_batches, map_texts

N_BEST = 2
#: Word lattices remembered per Python worker, and the longest word worth remembering.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64
#: Score of a character without a piece, per UTF-8 byte; below any path through real pieces.
BYTE_SCORE = -1e6
SPACE = "▁"

#: A solved word: ids and score of its best segmentation, what the next one loses, and all others.
Word = tuple[tuple[int, ...], float, float, tuple[tuple[float, tuple[int, ...]], ...]]


class PieceLattice:
    """Encoder and decoder over the pieces and scores of a trained SentencePiece model.

    The text is taken as it is, without normalisation: a space is the mark U+2581, one more is put
    before the text, and characters without a piece, line breaks and U+2581 itself are encoded as
    bytes.  Decoding therefore restores any text exactly.
    """

    def __init__(self, model_file: str, n_best: int = N_BEST) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.n_best, self.longest = n_best, 1
        self.byte_ids, self.content = {}, [b""] * model.get_piece_size()
        # A trie of pieces: each node maps a character to the next node and "" to the piece
        # that ends there, as (score, ids).
        self.trie: dict = {"": None}
        self.alone: set[str] = set()
        crossing = set()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.content[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                node = self.trie
                for char in piece:
                    node = node.setdefault(char, {"": None})
                node[""] = (model.get_score(i), (i,))
                self.longest = max(self.longest, len(piece))
                if len(piece) == 1:
                    self.alone.add(piece)
                self.content[i] = piece.encode()
                if re.search(r"[^ ] |\n", piece):
                    raise ValueError("this vocabulary has pieces that cross the start of a word or a line")
                crossing.update(re.findall(r"(?<=[^\W\d_])[^\w\s]", piece))
        # Marks that no piece joins to the letter before them end a word of the lattice chain.
        marks = re.escape("".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "_" and c not in crossing))
        letters = r"[^\W\d_]"
        self.words = re.compile(rf"\n| *{letters}+(?=[{marks}])| *[^ \n]+| +" if marks else r"\n| *[^ \n]+| +")
        # Runners-up are wanted for few words, so they are found again rather than remembered.
        self.solve = lru_cache(REMEMBERED)(lambda word: self._solve(word)[:3])

    def _solve(self, word: str) -> Word:
        """The ``n_best`` segmentations of a word."""
        size, trie, alone = len(word), self.trie, self.alone
        best = [0.0] + [-1e300] * size
        into: list[list[tuple[float, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            so_far, node, end = best[start], trie, start
            for char in word[start : start + self.longest]:
                node = node.get(char)
                if node is None:
                    break
                end += 1
                if found := node[""]:
                    score = so_far + found[0]
                    into[end].append((score, start, found[1]))
                    if score > best[end]:
                        best[end] = score
            if word[start] not in alone:
                raw = word[start].encode("utf-8", "surrogatepass")
                score = so_far + BYTE_SCORE * len(raw)
                into[start + 1].append((score, start, tuple(self.byte_ids[b] for b in raw)))
                best[start + 1] = max(best[start + 1], score)
        # Every open path (loss against the best, node, number, pieces after it) can be finished at exactly its
        # loss, so no more paths than are still wanted need to stay open.  Paths share their ends as linked pairs.
        wanted, open_paths, found_paths, number = self.n_best, [(0.0, size, 0, None)], [], count(1)
        while open_paths:
            loss, at, _, rest = open_paths.pop(0)
            if not at:
                path: list[int] = []
                while rest:
                    path += rest[0]
                    rest = rest[1]
                found_paths.append((best[size] - loss, tuple(path)))
                wanted -= 1
                continue
            reached = best[at] + loss
            for score, start, ids in into[at]:
                if len(open_paths) < wanted:
                    insort(open_paths, (reached - score, start, next(number), (ids, rest)))
                elif reached - score < open_paths[-1][0]:
                    open_paths[-1] = (reached - score, start, next(number), (ids, rest))
                    open_paths.sort()
        (score, ids), *others = found_paths
        return ids, score, score - others[0][0] if others else float("inf"), tuple(others)

    def encode(self, text: str) -> tuple[list[int], float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Piece ids of the best segmentation, its score, and the runners-up.

        A runner-up is (score, changes); a change (start, end, ids) puts ``ids`` in place of the best
        segmentation's pieces from ``start`` to ``end``.
        """
        words = self.words.findall(" " + text) if text else []
        if max(map(len, words), default=0) <= REMEMBERED_CHARS:
            solved = list(map(self.solve, words))
        else:
            solved = [self.solve(word) if len(word) <= REMEMBERED_CHARS else self._solve(word) for word in words]
        ids = list(chain.from_iterable(map(itemgetter(0), solved)))
        score = sum(map(itemgetter(1), solved))
        # Only the words that lose least can change in the next best segmentations.
        closest = heapq.nsmallest(self.n_best - 1, zip(map(itemgetter(2), solved), count()))
        open_words = sorted(at for loss, at in closest if loss < float("inf"))
        rivals = [self._solve(words[at])[3] for at in open_words]
        losses = [[0.0, *(solved[at][1] - other for other, _ in rival)] for at, rival in zip(open_words, rivals, strict=True)]
        queue, seen, runners = [(0.0, (0,) * len(losses))], set(), []
        while queue and len(runners) < self.n_best:
            loss, ranks = heapq.heappop(queue)
            runners.append((loss, ranks))
            for k, rank in enumerate(ranks):
                after = (*ranks[:k], rank + 1, *ranks[k + 1 :])
                if rank + 1 < len(losses[k]) and after not in seen:
                    seen.add(after)
                    heapq.heappush(queue, (sum(x[r] for x, r in zip(losses, after, strict=True)), after))
        starts = [sum(len(word[0]) for word in solved[:at]) for at in open_words]
        others = []
        for loss, ranks in runners[1:]:
            changes = [
                (start, start + len(solved[at][0]), rival[rank - 1][1])
                for at, start, rival, rank in zip(open_words, starts, rivals, ranks, strict=True)
                if rank
            ]
            others.append((score - loss, changes))
        return ids, score, others

    def decode(self, ids: list[int]) -> str:
        """The text behind piece ids."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


_CHANGE = StructType().add("start", IntegerType()).add("end", IntegerType()).add("ids", ArrayType(IntegerType()))
_RUNNER_UP = StructType().add("score", DoubleType()).add("changes", ArrayType(_CHANGE))
_ENCODED = (
    StructType()
    .add("piece_ids", ArrayType(IntegerType()))
    .add("piece_score", DoubleType())
    .add("runners_up", ArrayType(_RUNNER_UP))
    .add("restored", BooleanType())
)


@lru_cache(1)
def _lattice(path: str, n_best: int) -> PieceLattice:
    # Remembered words are never garbage; looking through them too often takes a tenth of the time.
    gc.set_threshold(200_000, 50, 100)
    return PieceLattice(path, n_best)


def _ship_model(docs: DataFrame, model_file: str) -> str:
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], text_col: str = "text", n_best: int = N_BEST) -> DataFrame:
    """The columns ``keep`` plus ``piece_ids``, ``piece_score``, ``runners_up`` and ``restored``.

    ``runners_up`` holds the next best segmentations of the whole text as changes to ``piece_ids``
    (see :meth:`PieceLattice.encode`); ``restored`` tells that decoding gives back the very text.
    Null texts get nulls, empty ones an empty list.  ``model_file`` is any SentencePiece model whose pieces do not
    cross word starts.
    """
    name = _ship_model(docs, model_file)

    def make() -> Callable[[list[str | None]], list]:
        lattice = _lattice(SparkFiles.get(name), n_best)

        def encode(texts: list[str | None]) -> list:
            coded = [None if text is None else lattice.encode(text) for text in texts]
            sizes = [0 if c is None else len(c[0]) for c in coded]
            flat = np.fromiter((i for c in coded if c for i in c[0]), np.int32, sum(sizes))
            offsets = pa.array(np.cumsum([0, *sizes]), pa.int32(), mask=np.array([*(c is None for c in coded), False]))
            runners = [
                None if c is None else [{"score": s, "changes": [dict(zip(("start", "end", "ids"), x, strict=True)) for x in change]} for s, change in c[2]]
                for c in coded
            ]
            restored = [None if c is None else lattice.decode(c[0]) == text for c, text in zip(coded, texts, strict=True)]
            scores = [None if c is None else float(c[1]) for c in coded]
            return [pa.ListArray.from_arrays(offsets, pa.array(flat)), scores, runners, restored]

        return encode

    return map_texts(docs, text_col, keep, _ENCODED, make)


def decode_pieces(encoded: DataFrame, model_file: str, keep: list[str], ids_col: str = "piece_ids") -> DataFrame:
    """The columns ``keep`` plus ``text``, restored from piece ids; null ids give a null text."""
    name = _ship_model(encoded, model_file)
    kept = encoded.select(*[c for c in keep if c.lower() != "text"], ids_col)
    schema = StructType([*kept.schema.fields[:-1], *StructType().add("text", StringType()).fields])

    def run(batches):
        lattice = _lattice(SparkFiles.get(name), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [None if ids is None else lattice.decode(ids) for ids in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return map_batches(kept, run, schema)
