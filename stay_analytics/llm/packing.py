"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .length_patterns import fitted_patterns
from .storage import stored
from .word_cache import WordCache

# ASCII letters, then marks: the tokenizer's model can take such words without the search for their parts.
PLAIN_WORD = re.compile(rb"([A-Za-z]*)([!-/:-@\[-`{-~]*)")
NO_WORD = re.compile(rb"(?!)")
# Pieces of equal length that one task numbers.
NUMBERED_AT_ONCE = 50_000


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, control_as_text: bool = False) -> WordCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = control_as_text
    model, plain = tokenizer.model, PLAIN_WORD if _splits_plainly(tokenizer) else NO_WORD

    def encode(words: list[bytes]) -> list[bytes]:
        out, others = {}, []
        for word in words:
            parts = plain.fullmatch(word)
            if parts:
                ids = [t.id for part in parts.groups() if part for t in model.tokenize(part.decode().lower())]
                out[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in others], add_special_tokens=False)
        out.update((w, struct.pack(f"<{len(e.ids)}I", *e.ids)) for w, e in zip(others, found, strict=True))
        return [out[w] for w in words]

    return WordCache(encode)


def _splits_plainly(tokenizer) -> bool:
    """Whether a tokenizer lower-cases and cuts a plain word into its letters and its marks."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str("Words.,"))
    return [part for part, _ in parts] == ["words", ".,"]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    max_length: int = 4096,
    control_as_text: bool = False,
) -> DataFrame:
    """Tokenize whole texts and cut those over ``max_length`` tokens.

    Returns per piece: the id column, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit). ``end_id`` closes every document, so a null or empty text is one
    piece of one token. Repeated rows and ids are packed like any others.
    A control string inside a text, such as ``<|endoftext|>``, gets its control
    id as the tokenizer gives it, or with ``control_as_text`` the ids of its
    characters.

    The tokenizer must drop white space between words; it defaults to
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names, and its text
    travels with the job, so executors need no copy of the file.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * max_length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_json, control_as_text)
        for batch in batches:
            rows = []
            for doc, found in zip(batch["id"], words.look_up(batch["text"]), strict=True):
                ids = b"".join([*found, end])
                rows += [(doc, i // width, i // 4, len(part := ids[i : i + width]) // 4, part) for i in range(0, len(ids), width)]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype({"id": batch["id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Sequences that hold all pieces of a length histogram, as (how many, ((length, copies), ...)).

    Fitted patterns come first. The rest goes, longest first, into the
    fullest sequences with room. All steps treat equal sequences as one, so
    the work depends on the number of distinct lengths, not of pieces.
    """
    left, done = dict(counts), fitted_patterns(counts, size)
    for times, held in done:
        for n, copies in held:
            left[n] -= times * copies
    free: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}
    rooms: list[int] = []

    def put(room: int, how_many: int, held: tuple[tuple[int, int], ...]) -> None:
        if room not in free:
            free[room] = []
            insort(rooms, room)
        free[room].append((how_many, held))

    for length in sorted((n for n in left if left[n] > 0), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                how_many, held = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, how_many, held = size, -(-n // (size // length)), ()
            copies = min(room // length, n)
            full = min(how_many, n // copies)
            put(room - copies * length, full, (*held, (length, copies)))
            n -= full * copies
            if how_many > full:
                put(room, how_many - full, held)
    return done + [x for groups in free.values() for x in groups if x[1]]


def pack_pieces(pieces: DataFrame, max_length: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has a column ``length`` from 1 to ``max_length`` and any
    others, which stay; columns of the two new names are replaced. Sequences
    are gapless from 0 and as few as the fit finds.

    Only the histogram of lengths, one number per length, reaches the driver.
    Pieces of one length are numbered in salted groups, and a piece's number
    tells its place in the plan.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    keys, slots, used, first = [], [], dict.fromkeys(counts, 0), 0
    for how_many, held in packing_plan(counts, max_length):
        offset = 0
        for length, copies in held:
            keys.append((length << 48) + used[length])
            slots.append((used[length], first, copies, offset))
            used[length] += how_many * copies
            offset += length * copies
        first += how_many
    order = np.argsort(np.array(keys, np.int64))
    keys, slots = np.array(keys, np.int64)[order], np.array(slots, np.int64).reshape(-1, 4)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        slot = slots[np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1]
        nth, copy = np.divmod(number.to_numpy() - slot[:, 0], slot[:, 2])
        return pd.DataFrame({"sequence_id": slot[:, 1] + nth, "offset": slot[:, 3] + copy * length.to_numpy()})

    salts = max(counts.values(), default=0) // NUMBERED_AT_ONCE + 1
    columns = pieces.columns
    salted = pieces.select(F.struct("*").alias("row"), "length", F.pmod(F.xxhash64(*columns), F.lit(salts)).alias("salt"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
        .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "salt").orderBy("row")
    return (
        salted.withColumn("nth", F.row_number().over(within)).join(starts, ["length", "salt"])
        .withColumn("place", place("length", F.col("before") + F.col("nth") - 1))
        .select("row.*", "place.*")
    )
