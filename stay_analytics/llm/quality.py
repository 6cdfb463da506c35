"""Quality classifier: perplexity under a language model of trusted text.

1. The character n-grams of all trusted documents are counted per language.
2. Documents are dealt into blocks of bounded size. Each block states which
   n-grams it holds, and joins with the count tables give their probabilities.
3. A block meets its own slice of probabilities and scores its documents, so no
   task holds the model and none holds a language.
4. A document is rejected if its perplexity, or that of its oddest word, exceeds
   a quantile by more than a margin. The quantile is that of trusted documents
   in the same language which the model has not seen.
5. A common word looks ordinary however often it follows itself. So a document
   is also rejected if a few words repeat in it much longer than they do in
   those unseen trusted documents.
6. Toxic words can be spelled like any other. Where toxic documents are known,
   the words that mark them reject others that hold more of them than nearly
   all trusted documents do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .char_model import char_codes, grams, probabilities
from .storage import stored
from .toxic_words import toxicities
from .word_cache import forget_words

# Characters of text that a block holds at most, but for one long text.
BLOCK_CHARS = 20_000_000
# Stretches of ids whose texts are measured to cut blocks.
STRETCHES = 4096
# Characters whose n-grams a task counts at once.
COUNTED_CHARS = 2_000_000
# Trusted ids up to which they go to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
# Letters that a word needs before it can be the oddest one.
WORD_LETTERS = 5
QUANTILE = 0.98
TOXIC_QUANTILE = 0.99
# Part by which a document's perplexity, and that of its oddest word, may exceed the quantile.
MARGIN = 0.25
WORD_MARGIN = 1.0
# Nats of surprise beyond the limit that a document must hold in all; a few odd characters reject no short text.
LEAST_EXCESS = 60.0
# Words in a row that may repeat those just before them in any text, as in "no, no, no".
FREE_REPEATS = 5
# Longest group of words whose repetition counts.
REPEATED_WORDS = 4
# One in so many trusted documents sets the limits and is not trained on.
HELD_OUT = 4


def _distinct_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of each group of rows (lang, block) in a batch, with their counts."""
    forget_words()
    for batch in batches:
        for (lang, block), rows in batch.groupby(["lang", "block"], sort=False):
            parts, waiting, size = [], [], 0
            for text in [*rows["text"], None]:
                if text is not None:
                    waiting.append(grams(char_codes(text)))
                    size += len(text)
                if text is None or size > COUNTED_CHARS:
                    parts.append(np.unique(np.concatenate(waiting), return_counts=True) if waiting else (np.empty(0, np.int64),) * 2)
                    waiting, size = [], 0
            found, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([p[1] for p in parts]), len(found)).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "block": block, "gram": found, "n": n})


def word_scores(text: str, surprise: np.ndarray) -> float:
    """The highest mean surprise of a word of small or capitalised letters; 0 without such words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small = (codes >= 97) & (codes <= 122) | (codes >= 0xDF) & (codes != 0xF7) & (codes < 0x2000)
    plain = small | (codes == 32) | (codes == 10) | (codes == 44) | (codes == 46) | (codes >= 65) & (codes <= 90)
    gap = np.flatnonzero(np.concatenate([[True], ~small, [True]]))
    start, size = gap[:-1], np.diff(gap) - 1
    # A word counts if only letters, blanks, commas or full stops touch it.
    edge = np.concatenate([[True], plain, [True]])
    whole = (size >= WORD_LETTERS) & edge[start] & edge[start + size + 1]
    if not whole.any():
        return 0.0
    total = np.concatenate([[0.0], np.cumsum(surprise)])
    start, size = start[whole], size[whole]
    return float(np.max((total[start + size] - total[start]) / size))


def longest_repeat(text: str) -> int:
    """The most words in a row that each equal the word one place before, or two, up to ``REPEATED_WORDS``."""
    words = np.fromiter(map(hash, text.lower().split()), np.int64)
    longest = 0
    for back in range(1, min(REPEATED_WORDS + 1, len(words))):
        breaks = np.flatnonzero(np.concatenate([[True], words[back:] != words[:-back], [True]]))
        longest = max(longest, int(np.diff(breaks).max()) - 1)
    return longest


def _score_block(docs: pa.Table, model: pa.Table) -> pa.Table:
    forget_words()
    found, p = model["gram"].to_numpy(), model["p"].to_numpy()
    order = np.argsort(found)
    known, surprise = found[order], -np.log(p[order])
    rows = []
    # Texts are taken out of the block one at a time.
    for value in docs["text"]:
        text = value.as_py()
        if len(known) and text:
            each = surprise[np.searchsorted(known, grams(char_codes(text)))]
            rows.append((len(text), longest_repeat(text), float(np.exp(each.mean())), float(np.exp(word_scores(text, each)))))
        else:
            rows.append((len(text), longest_repeat(text), None, None))
    figures = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
    return pa.table([docs["row"], docs["lang"], docs["text_hash"], *figures], ["row", "lang", "text_hash", "n_chars", "repeats", "perplexity", "word_perplexity"])


def _blocks(base: DataFrame, by_value: bool) -> Column:
    """Number of the block of each ``row``: neighbouring ids together, but no more text than a block may hold.

    Text is measured per stretch of ids. Short stretches are joined, and one
    with too much text is parted by hash, so gaps between ids, or long texts
    that lie together, make no block larger or smaller than others.
    """
    if by_value:
        low, high = base.agg(F.min("row"), F.max("row")).first()
        stretch = F.floor((F.col("row") - F.lit(low or 0)) / F.lit(((high or 0) - (low or 0)) // STRETCHES + 1)).cast("int")
    else:
        stretch = F.pmod(F.xxhash64("row"), F.lit(STRETCHES)).cast("int")
    stretch = F.coalesce(stretch, F.lit(0))
    # At most one row per stretch.
    chars = {r["at"]: r["chars"] for r in base.groupBy(stretch.alias("at")).agg(F.sum(F.char_length("text")).alias("chars")).collect()}
    first, parts, block, held = [], [], 0, 0
    for at in range(STRETCHES):
        size = chars.get(at, 0)
        if held and held + size > BLOCK_CHARS:
            block, held = block + 1, 0
        first.append(block)
        parts.append(-(-size // BLOCK_CHARS) or 1)
        held += size
        if parts[-1] > 1:
            block, held = block + parts[-1], 0
    table = lambda values: F.from_json(F.lit(str(values)), "array<bigint>")
    return F.get(table(first), stretch) + F.pmod(F.xxhash64("row"), F.get(table(parts), stretch))


def _texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Documents as row (their id), lang, text and text_hash, without nulls in the last three."""
    named = docs.select(F.col(id_col).alias("row"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return named.withColumn("text_hash", F.xxhash64("lang", "text"))


def _sent(ids: DataFrame, name: str) -> DataFrame:
    """Ids, stored, and marked to go to every executor if they are few enough."""
    ids = stored(ids, name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: id, language, hash of language and text, length, longest repetition, the document's perplexity and that of its oddest word.

    ``trusted`` has the ids of the documents that train the model. The last two
    figures are null for an empty text and for a language without trusted
    text. A null language is one of its own.
    """
    base = _texts(docs, id_col, text_col, lang_col)
    # Tables often lie in the order of their ids, and a batch then touches few blocks.
    dealt = base.withColumn("block", _blocks(base, dict(docs.dtypes)[id_col] in ("int", "bigint")))
    ids = _sent(trusted.select(F.col(id_col).alias("row")).distinct(), "trusted-ids")
    schema = "lang string, block long, gram long, n long"
    counts = stored(
        dealt.join(ids, "row", "left_semi").select("lang", F.lit(0).alias("block"), "text").mapInPandas(_distinct_grams, schema)
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "trusted-ngrams",
    )
    held = stored(
        dealt.select("lang", "block", "text").mapInPandas(_distinct_grams, schema).select("lang", "block", "gram").distinct(),
        "block-ngrams",
    )
    model = probabilities(counts, stored(held.select("lang", "gram").distinct(), "held-ngrams"))
    slices = held.join(model, ["lang", "gram"]).select("lang", "block", "gram", "p")
    texts = dealt.select("lang", "block", "row", "text", "text_hash")
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.groupBy("lang", "block").cogroup(slices.groupBy("lang", "block"))
        .applyInArrow(_score_block, f"row {kind}, lang string, text_hash long, n_chars long, repeats long, perplexity double, word_perplexity double")
        .withColumnRenamed("row", id_col)
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = QUANTILE,
    margin: float = MARGIN,
    word_margin: float = WORD_MARGIN,
    toxic: DataFrame | None = None,
    toxic_quantile: float = TOXIC_QUANTILE,
) -> DataFrame:
    """Score every document and decide which to keep.

    Returns the id, the language, ``perplexity``, ``word_perplexity`` and
    ``accepted``. Either figure rejects a document if it lies more than its
    margin above the ``quantile`` of the trusted documents in the same
    language. So does a repetition of words beyond the ``quantile``. A language
    without trusted documents has no limits, and its documents are accepted.

    ``toxic`` has the ids of documents known to be toxic. With it, a document
    is also rejected if its toxic words weigh more than the
    ``toxic_quantile`` of the trusted documents in the same language.
    """
    known = trusted.select(id_col).distinct().withColumn("aside", F.pmod(F.xxhash64(id_col), F.lit(HELD_OUT)) == 0)
    scored = stored(
        perplexities(docs, known.filter("NOT aside"), id_col, text_col, lang_col),
        "perplexities",
    )
    if toxic is None:
        scored = scored.withColumn("toxicity", F.lit(0.0))
    else:
        texts = _texts(docs, id_col, text_col, lang_col)
        side = lambda ids, is_toxic: ids.select(F.col(id_col).alias("row"), F.lit(is_toxic).alias("toxic")).distinct()
        labelled = texts.join(_sent(side(known.filter("NOT aside"), False).union(side(toxic, True)), "labelled-ids"), "row")
        found = toxicities(texts, labelled.select("lang", "text", "toxic"))
        scored = stored(scored.join(found, "text_hash", "left").fillna(0.0, "toxicity"), "toxicities")
    limit = lambda c, over: (F.percentile_approx(F.when(F.col("aside"), F.col(c)), quantile, 10_000) * (1 + over)).alias(f"{c}_limit")
    limits = (
        scored.join(known, id_col)
        .groupBy("lang").agg(
            limit("perplexity", margin), limit("word_perplexity", word_margin),
            F.percentile_approx(F.when(F.col("aside"), F.col("repeats")), quantile, 10_000).alias("repeats_limit"),
            F.percentile_approx("toxicity", toxic_quantile, 10_000).alias("toxicity_limit"),
        )
    )
    excess = F.col("n_chars") * F.log(F.col("perplexity") / F.col("perplexity_limit"))
    over = (
        (excess > LEAST_EXCESS) | (F.col("word_perplexity") > F.col("word_perplexity_limit"))
        | (F.col("repeats") > F.greatest("repeats_limit", F.lit(FREE_REPEATS))) | (F.col("toxicity") > F.col("toxicity_limit"))
    )
    return scored.join(F.broadcast(limits), "lang", "left").select(
        id_col, "lang", "perplexity", "word_perplexity", (~F.coalesce(over, F.lit(False))).alias("accepted")
    )
