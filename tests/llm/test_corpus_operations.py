"""Corpus operations against brute force, the public tokenizer libraries and exact round trips.

Texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (fingerprints, jaccard_join, language_id, line_dedup, mixing, nearest_neighbours,
                          sentencepiece_fst, shards, simple8b, token_counts, token_files, unit_cache)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n\t ", "Alpha", "alpha", "日本語のテスト。", "x " * 3000, "a" * 20_000, "é é \U0001F600", "<|endoftext|> It's 12.5%!",
       "KADİ. ADİ", "two  spaces\n\n \n end ", "▁ mark", "..,,!!" * 50]


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    made = list(ODD)
    for _ in range(60):
        made.append("\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 70))) for _ in range(rng.randint(1, 6))))
    for _ in range(60):  # near copies, exact copies and shared passages
        words = rng.choice(made[len(ODD):]).split(" ")
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        made.append(" ".join(words) + ("\n" + made[-1].split("\n")[0] if rng.random() < 0.3 else ""))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i - 50, t, None if i % 9 == 0 else f"s{i % 4}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mark string").repartition(5)


@pytest.mark.parametrize("width, threshold, block_sets", [(3, (90, 100), 2000), (5, (80, 100), 2000), (1, (50, 100), 5)])
def test_near_duplicate_classes_match_all_pairs(docs, texts, width, threshold, block_sets):
    sets = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        sets[3 * i - 50] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and threshold[1] * shared >= threshold[0] * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = jaccard_join.near_duplicate_classes(docs, width=width, threshold=threshold, block_sets=block_sets).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {i: (len(s), find(i)) for i, s in sets.items()}


def test_shared_passages_leave_no_large_neighbourhood(spark, monkeypatch):
    passages = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(12)]
    texts = [f"{passages[i % 12]} {passages[i * 5 // 12 % 12]} " + " ".join(f"own{i}w{j}" for j in range(25)) for i in range(120)]
    texts.append(texts[7] + " more")
    too_large, by_size = [], jaccard_join._by_size

    def counted(near, block_sets):
        fitting, crowded = by_size(near, block_sets)
        too_large.append(crowded.count())
        return fitting, crowded

    monkeypatch.setattr(jaccard_join, "_by_size", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.near_duplicate_classes(frame, block_sets=20).where("doc_id != component_id").collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(120, 7)]
    assert too_large[0] > 100 and too_large[-1] == 0


def test_repeated_runs_match_all_runs(docs, texts):
    stretches = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for a in range(len(words) - 19):
            stretches.setdefault(tuple(words[a:a + 20]), []).append((3 * i - 50, a))
    gone = {3 * i - 50: set() for i in range(len(texts))}
    for places in stretches.values():
        first = min(places)
        for doc, a in places:
            if doc != first[0] or a >= first[1] + 20:
                gone[doc] |= set(range(a, a + 20))
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(docs, min_words=20).collect()}
    assert any(gone.values()) and got[-50].text is None and got[-50].mark == "x"
    for doc, text in zip(range(-47, 3 * len(texts), 3), texts[1:]):
        assert words_of(got[doc].text) == [w for i, w in enumerate(words_of(text)) if i not in gone[doc]]
        assert gone[doc] or got[doc].text == text


def test_repeated_passages_reach_into_lines(spark):
    words = [f"w{i}" for i in range(300)]
    shared = " ".join(words[:30]) + "\n" + " ".join(words[30:35]) + "\n\n" + " ".join(words[35:200])
    texts = [f"one two {shared} three\nfour", f"five\n six  {shared}  seven eight \n\nnine", " ".join(words[200:249]) + "\nten",
             " ".join(words[200:249]) + "\neleven"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(frame, repeats_col="cut").collect()}
    assert [got[i].text for i in range(4)] == [texts[0], "five\n six\nseven eight \n\nnine", *texts[2:]]
    assert [tuple(r) for r in got[1].cut] == [(1, 4)] and got[0].cut is None


def test_sketches_estimate_likeness_and_merge():
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(4000)]
    texts = [" ".join(base[a:b]) for a, b in ((0, 3000), (1000, 4000), (0, 600), (0, 2000), (2900, 3050), (5, 9))]
    exact = [{tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} for words in map(str.split, texts)]
    found = fingerprints.sketches(pa.array(texts))
    for a, own in zip(found, exact):
        assert abs(len(a) * fingerprints.KEPT_FRACTION - len(own)) <= 4 * (3 * len(own)) ** 0.5  # one fraction for all lengths
        assert np.array_equal(fingerprints.unpack(fingerprints.pack(a)), a)
        for b, other in zip(found, exact):
            assert abs(fingerprints.likeness(a, b) - len(own & other) / len(own | other)) < 0.1 or len(own) == 1
            if len(a) > 100:
                assert abs(fingerprints.containment(a, b) - len(own & other) / len(own)) < 0.15
    both = fingerprints.sketches(pa.array([" ".join(base)]))[0]
    assert np.array_equal(fingerprints.merge(found[0], found[1]), both)


def test_edited_fingerprints_follow_id_order(docs, texts):
    got = fingerprints.edited_fingerprints(docs).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for row, text, after in zip(got, plain, plain[1:] + plain[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (edited != text) or (row.fingerprint == row.edited_fingerprint and row.near_edited == 1)


def test_simple8b_round_trip_in_parts():
    rng = np.random.default_rng(1)
    for trial in range(60):
        n = int(rng.integers(0, 400))
        values = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) >> rng.integers(0, 64, n).astype(np.uint64)
        cuts = np.unique(np.concatenate([[0, n], rng.integers(0, n + 1, 3)])) if n else np.array([0, 0])
        words, places = simple8b.encode(values, cuts)
        assert np.array_equal(simple8b.decode(words, places, np.diff(cuts)), values)


def test_token_files_hold_the_library_ids(spark, docs, texts, tmp_path):
    with open(token_files.tokenizer_file("word_bpe_49k.json")) as file:
        model = file.read()
    token_files.write_token_files(docs, f"{tmp_path}/tokens", model, 2)
    tokenizer, start = Tokenizer.from_str(model), 0
    sums = {r.doc_id: r for r in token_files.token_file_checksums(spark, f"{tmp_path}/tokens").collect()}
    for row in token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[(row.doc_id + 50) // 3] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_equal_the_library(docs, texts):
    with open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in sentencepiece_fst.encode_pieces(docs, model).collect():
        text = texts[(row.doc_id + 50) // 3] or ""
        assert row.piece_ids == library.encode(text) and row.restored == ("▁" not in text)


def test_recurring_words_are_cut_into_pieces_once():
    with open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        transducer = sentencepiece_fst.PieceTransducer(file.read())
    searched, search = [], transducer._words._encode
    transducer._words._encode = lambda word: searched.append(word) or search(word)
    text = " ".join(f"{i:x}" for i in range(150_000))
    first = transducer.encode(text)
    assert np.array_equal(transducer.encode(text), first) and len(searched) == 150_000


def test_new_words_are_cut_into_pieces_together(texts):
    with open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_fst.PieceTransducer(model)
    alone, search = [], transducer._finite_path
    transducer._finite_path = lambda word: alone.append(word) or search(word)
    rng = random.Random(5)
    made = [text or "" for text in texts] + ["".join(rng.choices("etaoinsh ETA.,-'\n\t\0é\u0378\u4e00\U0001F600▁0123", k=300)) for _ in range(300)]
    ids = transducer.encode_all(pa.array(made))
    assert ids.to_pylist() == [library.encode(text) for text in made]
    assert transducer.decode_all(ids).to_pylist() == [text.replace("▁", " ").encode() for text in made]
    assert all(len(word) > sentencepiece_fst.SHORT for word in alone)
    assert transducer.encode_all(pa.array(["", ""])).to_pylist() == [[], []] and transducer.decode(transducer.encode(" a")) == " a"


def test_pieces_of_a_unigram_model_equal_the_library(texts, tmp_path):
    made = [text for text in texts if text and len(text) < 4000]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(made), model_prefix=f"{tmp_path}/unigram", model_type="unigram", vocab_size=500, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2)
    model = (tmp_path / "unigram.model").read_bytes()
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_fst.PieceTransducer(model)
    scores = [library.get_score(i) for i in range(library.get_piece_size())]
    for ids, text in zip(transducer.encode_all(pa.array(made)).to_pylist(), made):
        assert library.decode(ids) == library.decode(library.encode(text))
        assert sum(scores[i] for i in ids) == pytest.approx(sum(scores[i] for i in library.encode(text)), rel=1e-4)


def test_recurring_words_are_tokenized_once(monkeypatch):
    asked = []

    def counted(encode, limit):
        return unit_cache.UnitCache(lambda word: asked.append(word) or encode(word), limit)

    monkeypatch.setattr(token_files, "UnitCache", counted)
    with open(token_files.tokenizer_file("word_bpe_49k.json")) as file:
        encode = token_files.lower_case_word_encoder.__wrapped__(file.read())
    text = " ".join(f"{i:x}" for i in range(150_000)).encode()
    assert encode(text) == encode(text) and len(asked) == 150_000


def test_new_words_are_tokenized_together(texts):
    with open(token_files.tokenizer_file("word_bpe_49k.json")) as file:
        model = file.read()
    library, encoder = Tokenizer.from_str(model), token_files.LowerCaseEncoder(model)
    calls, search = [], encoder._encode_words
    encoder._encode_words = lambda words: calls.append(len(words)) or search(words)
    # Made-up texts: letters with marks, apostrophes and special tokens in places where a text could be cut wrongly.
    signs = [*"etaoinsh ETAJH \n\t.,-''\"<|(0129\0éÉß×\u030c\u0301\u4e00\U0001F600\u00a0", "'s", "'LL", "J\u030c", "the"]
    made = ["".join(random.Random(i).choices(signs, k=40)) for i in range(3000)] + [text or "" for text in texts]
    for some in (made, ["<|EndOfText|> a", "a<|endoftext|>B c", "J\u030ca"], ["", ""]):
        ids, bounds = encoder.encode_all([text.encode() for text in some])
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            library.encode(text, add_special_tokens=False).ids for text in some]
    assert calls[0] > 1000 and len(calls) <= 2


def test_section_tokens_add_up(spark, docs, texts):
    with open(token_files.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding = token_counts.ByteLevelEncoder(ranks)._encoding
    for row in token_counts.count_section_tokens(docs, ranks).collect():
        text = texts[(row.doc_id + 50) // 3] or ""
        assert row.n_tokens == len(encoding.encode_ordinary(text)) == sum(s.tokens for s in row.sections)
        assert "".join(text[s.start:s.end] for s in row.sections) == text
    given = spark.createDataFrame([(1, "one two three", [(0, 3), (6, 13)])], "doc_id int, text string, parts array<struct<start:int,end:int>>")
    row = token_counts.count_section_tokens(given, ranks, sections_col="parts").first()
    assert [s.tokens for s in row.sections] == [1, 1] and row.other_tokens == 1


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = shards.shard_documents(docs, 6).collect()
    assert sorted(r.doc_id for r in rows) == sorted(3 * i - 50 for i in range(len(texts)))
    sizes, slots, of_text = {}, {}, {}
    for r in rows:
        text = texts[(r.doc_id + 50) // 3] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        of_text.setdefault(text, set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in of_text.values())
    assert max(sizes.values()) < sum(sizes.values()) / 6 + 2 * 20_000


def test_mix_comes_near_its_targets(docs, texts):
    plan = mixing.planned_copies(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert all(r["size"] == len(WORD.findall(texts[(r.doc_id + 50) // 3] or "")) and 0 <= r.copies <= 3 for r in plan)
    total = sum(r["size"] for r in plan)
    targets = {r.source: (r.source_size, r.target) for r in plan}
    assert abs(sum(t for _, t in targets.values()) - total) < 1e-6 * total and len(targets) == 5
    assert all(t <= 3 * s for s, t in targets.values())
    for source, (_, target) in targets.items():
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= 2 * max(r["size"] for r in own)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["schl", "ung", "eit", "ber"], "cc": ["ção", "nh", "lho", "é"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(sorted(syllables) * 60)]
    frame = spark.createDataFrame(rows + [(1000, None, "aa"), (1001, "123 !!", None)], "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id % 3 != 0 or doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language_id.identify(frame, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert not any(got[i].rejected for i, _, _ in rows)
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (1000, 1001)] == [("und", 0.0, True)] * 2
    untrained = language_id.identify(frame, language_id.train(frame.limit(0))).select("lang_pred").distinct().collect()
    assert [r[0] for r in untrained] == ["und"]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=(900, 24)), np.ones((300, 24))])  # a quarter of them equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (5400, [float("inf")] * 24), (5500, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    assert sorted(got) == list(range(0, 1200, 100))
    for q, found in got.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        hits += len({i for i, _ in found} & set(best))
        assert all(abs(score - far[i]) < 1e-9 for i, score in found) and len(found) == 10
    assert hits >= 0.9 * 10 * len(got)


def test_neighbours_are_found_among_hundreds_of_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(75_000, 24))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 24).cast(pa.list_(pa.float64()))})
    assert len(vectors) // nearest_neighbours.LIST_SIZE == 300
    got = {}
    for r in nearest_neighbours.nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 1000 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(got) == list(range(0, 75_000, 1000))
    best = {q: set(np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11].tolist()) for q in got}
    assert sum(len(got[q] & best[q]) for q in got) >= 0.9 * 10 * len(got)


def test_a_text_is_judged_by_itself():
    alone = [next(language_id.trigram_counts(pa.array([t])))[1][0] for t in ("no", "", "à la")]
    for _, together in language_id.trigram_counts(pa.array(["xyz", "no", "", "à la", "q"])):
        assert np.array_equal(together[1:4], alone)


def test_clashing_column_names(spark, docs):
    taken = docs.withColumns({c: F.lit(7) for c in ("copies", "size", "repeats", "share", "doc", "places", "lang", "rejected", "cut")})
    assert mixing.mix_sources(taken).columns == taken.columns and mixing.mix_sources(taken).count() == mixing.mix_sources(docs).count()
    cut = line_dedup.drop_repeated_runs(taken, min_words=20, repeats_col="cut")
    assert sorted(cut.columns) == sorted(taken.columns) and cut.where("cut is not null").count() > 0
    assert cut.where("share = 7 and doc = 7").count() == docs.count()
    kept = language_id.without_rejected(taken, language_id.train(taken.withColumn("lang", F.lit("xx"))))
    assert kept.columns == taken.columns and 0 < kept.count() < docs.count()
    assert jaccard_join.near_duplicate_classes(taken).count() == shards.shard_documents(taken).count() == docs.count()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard_join.near_duplicate_classes(none).count() == 0
    assert line_dedup.drop_repeated_runs(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == 0
    assert shards.shard_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert nearest_neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0
