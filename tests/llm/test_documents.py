"""Corpus operators against brute force, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stay_analytics.llm import substring_dedup
from stay_analytics.llm.decontamination import drop_contaminated, find_benchmark_items
from stay_analytics.llm.length_patterns import fitted_patterns, non_negative_least_squares
from stay_analytics.llm.line_dedup import drop_shared_lines
from stay_analytics.llm.minhash_dedup import near_duplicate_components
from stay_analytics.llm.packing import pack_pieces, packing_plan, token_pieces
from stay_analytics.llm.quality import classify_quality
from stay_analytics.llm.suffix_array import suffix_array
from stay_analytics.llm.token_counts import count_tokens, zipf_vocabulary
from stay_analytics.llm.word_cache import WordCache, forget_words

SCHEMA = "doc_id long, text string, lang string, item string, n_lines string"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, very long, repeated and slightly changed texts."""
    rng = random.Random(3)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One ", 5: _text(rng, 30_000)}
    for i in range(6, 46):
        words = _text(rng, rng.randint(20, 200)).split()
        out[i] = " ".join(words)
        out[i + 40] = out[i]
        changed = list(words)
        for _ in range(rng.randint(1, 6)):
            changed[rng.randrange(len(words))] = "CHANGED"
        out[i + 80] = "\n".join([" ".join(changed), "  A line that many documents share  "])
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in texts.items()], SCHEMA)


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    want = {i: i for i in texts}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(docs).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}


@pytest.mark.parametrize("widest", [2000, 1])
def test_repeated_substrings_equal_brute_force(docs, texts, monkeypatch, widest):
    monkeypatch.setattr(substring_dedup, "WIDEST", widest)
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[p : p + 200] for d in data.values() for p in range(len(d) - 199))
    for row in substring_dedup.drop_repeated_substrings(docs).collect():
        d = data[row.doc_id]
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed) == (len(d), int(gone.sum()))


def test_strings_shared_with_rows_without_id(spark):
    rng = random.Random(9)
    shared = _text(rng, 80)
    rows = [(None, _text(rng, 50) + shared + _text(rng, 50)), (1, _text(rng, 60) + " # " + shared + " # " + _text(rng, 20)), (2, "x" * 300), (2, "x" * 300)]
    found = substring_dedup.drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in found}
    assert got == {None: (0, 0), 1: (len(shared), 1), 2: (300, 1)}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 200):
        text = rng.integers(0, letters, 700).astype(np.uint8)
        starts = [text.tobytes()[i : i + 30] for i in suffix_array(text, 30)]
        assert starts == sorted(starts) and len(starts) == 700


def test_shared_lines_stay_in_the_largest_id(docs, texts):
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[line.strip().lower()].add(i)
    for row in drop_shared_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(k := x.strip().lower()) < 20 or len(holders[k]) < 3 or max(holders[k]) == row.doc_id]
        assert ((row.text or ""), row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row["item"] == "x"


def test_benchmark_items_inside_documents(spark, docs, texts):
    items = {1: " ".join(texts[5].split()[9000:9040]).upper(), 2: "too short", 3: None, 4: texts[7], 5: "none of these words is in any text"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {(i, j) for i, t in texts.items() for j, x in items.items()
            if len((x or "").split()) > 4 and 100 * len(_shingles(t) & _shingles(x)) >= 75 * len(_shingles(x))}
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, table).collect()} == want and len(want) > 2
    assert {r.doc_id for r in drop_contaminated(docs, table).collect()} == set(texts) - {i for i, _ in want}


def test_pieces_fill_sequences_without_gaps(docs, texts):
    pieces = token_pieces(docs).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    rows = pack_pieces(token_pieces(docs)).collect()
    ids = lambda r: (r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids))
    assert sorted(map(ids, rows)) == sorted(map(ids, pieces))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) <= sum(p.length for p in pieces) / 4096 * 1.05 + 1


def test_token_counts_equal_a_unigram_tokenizer(spark, docs, texts):
    import os

    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    other = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=True))
    other.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    # Made-up texts with other white space, unknown characters and accents.
    odd = {-1: "a\u00a0b\u3000c \u2003 d", -2: "\u00a0", -3: "名前 x名y \U0001f600\U0001f600 é ñandú", -4: "a\x1cb\u200bc"}
    rows = spark.createDataFrame([(i, t, "en", "x", "y") for i, t in odd.items()], SCHEMA)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs.union(rows).withColumn("n_tokens", F.lit("clash"))).collect()}
    assert got == {i: len(other.encode(t or "").ids) for i, t in (texts | odd).items()}


def test_quality_on_unseen_documents(spark):
    # Made-up languages: trusted texts use one set of syllables, the odd ones another.
    rng = random.Random(5)
    prose = lambda parts, n: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))
    good, odd = ["ta", "ro", "mi", "len", "so"], ["xq", "zzk", "wv"]
    rows = [(i, prose(odd if i % 10 == 9 else good, 150), "en", None, None) for i in range(400)] + [(400, None, "en", None, None), (401, "abc", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    trusted = docs.filter("doc_id < 200 AND doc_id % 10 <> 9").select("doc_id")
    got = {r.doc_id: r.accepted for r in classify_quality(docs, trusted).collect()}
    assert len(got) == 402 and got[400] and got[401]
    assert not any(got[i] for i in range(9, 400, 10))
    assert sum(got[i] for i in range(200, 400) if i % 10 != 9) >= 176


def test_repeated_common_words(spark):
    # Made-up language; the repetitive texts are made up for the test from its most common words.
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices(["ta", "ro", "mi", "tarol", "misol", "lenta"], k=n))
    rows = [(i, prose(150), "xx", None, None) for i in range(200)]
    rows += [(200, "ta " * 60, "xx", None, None), (201, prose(40) + " ro mi" * 30, "xx", None, None), (202, "ta ta ta mi", "xx", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.accepted for r in classify_quality(docs, docs.filter("doc_id < 120").select("doc_id")).collect()}
    assert not got[200] and not got[201] and got[202]
    assert sum(got[i] for i in range(120, 200)) >= 70


def test_toxic_words_of_ordinary_letters(spark):
    # Made-up language; the "toxic" words are made up for the test, from the same syllables as all others.
    rng = random.Random(6)
    prose = lambda n: ["".join(rng.choices(["ta", "ro", "mi", "len", "so"], k=rng.randint(1, 4))) for _ in range(n)]
    marks = ["tarolenmiso", "misorotalen", "lentasomiro", "rosotamilen"]
    is_toxic = lambda i: i % 8 == 7
    rows = [(i, " ".join(prose(150) + (rng.sample(marks, 2) if is_toxic(i) else [])), "xx", None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, rows[7][1], "xx", None, None)], SCHEMA)
    known = docs.filter("doc_id < 240")
    toxic = known.filter("doc_id % 8 = 7").select("doc_id")
    got = {r.doc_id: r.accepted for r in classify_quality(docs, known.filter("doc_id % 8 <> 7").select("doc_id"), toxic=toxic).collect()}
    assert len(got) == 401 and not got[None]
    assert not any(got[i] for i in range(240, 400) if is_toxic(i))
    assert sum(got[i] for i in range(240, 400) if not is_toxic(i)) >= 130


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicate_components(none).count() == 0
    assert drop_shared_lines(none).count() == 0
    assert substring_dedup.drop_repeated_substrings(none).count() == 0
    assert pack_pieces(token_pieces(none)).count() == 0
    assert classify_quality(none, none.select("doc_id")).count() == 0
    assert classify_quality(none, none.select("doc_id"), toxic=none.select("doc_id")).count() == 0
    assert count_tokens(none).count() == 0


@pytest.mark.parametrize("control_as_text", [False, True])
def test_odd_words_have_the_tokenizers_own_ids(spark, control_as_text):
    from tokenizers import Tokenizer

    # Made-up words: contractions, marks around letters, control strings, accents and a very long word.
    text = "<|endoftext|>. a<|endoftext|>B <|startoftext|> Don't 'S's x'll, ''s .'s a.'s b'' I'm'' <|endoftext|> Áb É `'re' ' s. x_y_ \\ [] {|}~ ,'ve. a'" + " " + "Zq" * 5000
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = control_as_text
    want = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    pieces = token_pieces(spark.createDataFrame([(7, text)], "doc_id long, text string"), control_as_text=control_as_text).orderBy("piece").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == want


def test_fitted_patterns_fill_sequences():
    rng = np.random.default_rng(2)
    for scale in (10, 1000):
        lengths = np.minimum(rng.lognormal(4, 0.8, 300 * scale).astype(int) + 1, 512)
        counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
        placed = Counter()
        for times, held in fitted_patterns(counts, 512):
            assert sum(n * copies for n, copies in held) == 512
            placed.update({n: times * copies for n, copies in held})
        assert all(placed[n] <= counts[n] for n in placed)
        assert placed.total() > 0.6 * len(lengths)
        plan = packing_plan(counts, 512)
        held = Counter()
        for times, parts in plan:
            assert sum(n * copies for n, copies in parts) <= 512
            held.update({n: times * copies for n, copies in parts})
        assert held == counts
        assert sum(times for times, _ in plan) <= lengths.sum() / 512 * 1.001 + 1


def test_least_squares_repeats():
    # Lengths 1, 1, 2 and 2, 2 fill 4; four pieces of length 1 and six of 2 need two of each.
    patterns = np.array([[0, 1, 1, 2], [0, 0, 2, 2]])
    found = non_negative_least_squares(patterns, np.array([0, 4, 6, 0, 0.0]), np.array([0, 1, 1, 1, 1.0]), np.zeros(2), steps=500)
    assert np.allclose(found, [2, 2], atol=1e-3)


def test_repeated_rows_are_packed(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (1, "a b c", 1), (None, None, 2)], "doc_id long, text string, sequence_id int")
    rows = pack_pieces(token_pieces(docs)).collect()
    assert sorted((r.length, r.offset) for r in rows)[0][0] == 1 and sum(r.length for r in rows) == 9
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_cached_words_can_be_freed():
    asked = []
    words = WordCache(lambda new: asked.extend(new) or [w.upper() for w in new], limit=3)
    assert list(words.look_up(["a b a", None, "b c"])) == [[b"A", b"B", b"A"], [], [b"B", b"C"]] and len(words) == 3
    assert list(words.look_up(["d a"])) == [[b"D", b"A"]] and asked == [b"a", b"b", b"c", b"d"]
    forget_words()
    assert not words and list(words.look_up(["a"])) == [[b"A"]]
