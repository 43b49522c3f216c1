"""Corpus operators against plain re-statements on small rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldwork.llm import decontaminate, language, licenses, links, pieces, quality, sharding, simhash, toxicity

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "!!!", "Ünïcode ​ words é" * 3, "a" * 20_000, "word " * 20_000]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def table(spark, texts, **more):
    rows = [(i, t, *more.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def stored(docs, folder, **others):
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, other in others.items():
        other.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def prose(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_benchmark_overlap(spark, tmp_path):
    rng = random.Random(1)
    items = [prose(rng, 30), prose(rng, 13), "Just five words in here", "", None, "solo"]
    texts = [*ODD, prose(rng, 200), *(prose(rng, 40) + " " + (t or "").upper() + ". " + prose(rng, 40) for t in items)]
    texts += [" ".join((items[0]).split()[:12]), "solo, solo"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    folder = stored(table(spark, texts), tmp_path / "t", benchmark=benchmark)
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        words = WORDS.findall(lower(text))
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    want = {}
    for doc, text in enumerate(texts):
        words, hit, found = WORDS.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc] = (len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
    assert {r[0]: tuple(r[1:]) for r in decontaminate.report_overlap(spark, folder).collect()} == want
    # A benchmark sent in several blocks gives the same.
    docs = table(spark, texts, o="clashing")
    few = decontaminate.with_overlap(docs, benchmark, "x", block_bytes=100)
    assert {r.doc_id: (r.x.n_words, r.x.n_hit, len(r.x["items"])) for r in few.collect()} == {d: w[:3] for d, w in want.items()}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {d for d, w in want.items() if not w[4]}
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark).collect()}
    assert cut[7] == texts[7] and "solo" not in cut[len(texts) - 1]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, tmp_path):
    rng = random.Random(2)
    long = prose(rng, 3000).split()
    near = [" ".join(long[:i] + ["changed"] + long[i + 1 :]) for i in (5, 900, 2000)]
    texts = [*ODD, " ".join(long), *near, "two words", "Two  Words", prose(rng, 50)]
    found = simhash.group_near_duplicates(spark, stored(table(spark, texts), tmp_path / "t")).collect()
    prints = [plain_simhash(t) for t in texts]
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(enumerate(prints))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    docs = table(spark, texts, key="k", fingerprint="f")
    kept = simhash.keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_all_fingerprints_within_the_distance(spark, distance):
    rng = random.Random(distance)
    prints = {0, -1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(value - (1 << 64) if value >> 63 else value)
    found = simhash.near_duplicates(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    group = {p: p for p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= distance) for p in prints}
    assert {r.fingerprint: r.component for r in found.collect()} == group


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    found = dict(links.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_licence_places_and_expressions(spark, tmp_path):
    texts = [*ODD, "The MIT-License and the apache\nlicense; General Public License. MIT license", "SPDX-License-Identifier: GPL-2.0 OR MIT"]
    found = {r.doc_id: r for r in licenses.scan_licences(spark, stored(table(spark, texts), tmp_path / "t")).collect()}
    row = found[len(ODD)]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (12, 4, 1, 10, "apache,gpl,mit")
    assert found[len(ODD) + 1].permissive and found[len(ODD) + 1].labels == "gpl-2.0,mit"
    assert all(found[i].labels == "" and found[i].first_word is None and found[i].permissive is None for i in range(len(ODD)))


@pytest.mark.parametrize(
    ("expression", "postfix", "permissive"),
    [
        ("MIT AND GPL-3.0", "mit gpl-3.0 and", False),
        ("(MIT OR GPL-3.0) AND ISC */", "mit gpl-3.0 or isc and", True),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR MIT", "gpl-2.0 classpath-exception-2.0 with mit or", True),
        ("(MIT AND", "mit", True),
        ("AND )", "", False),
    ],
)
def test_expressions(expression, postfix, permissive):
    assert " ".join(licenses.to_postfix(expression)) == postfix
    assert licenses.is_permissive(licenses.to_postfix(expression))[0] == permissive


def test_shards(spark, tmp_path):
    docs = table(spark, [*ODD, *("text" for _ in range(600))])
    rows = sharding.assign_shards(spark, stored(docs.union(docs.limit(3)), tmp_path / "t")).collect()
    assert all(r.grown_shard in (r["shard"], 8) for r in rows) and any(r.grown_shard == 8 for r in rows)
    for shard in range(8):
        assert sorted(r.slot for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    first = next(r for r in rows if r.doc_id == 4)
    assert (first.size, first.text_crc32) == (len(ODD[4].encode()) + 1, zlib.crc32(ODD[4].encode()))
    counts = np.bincount(sharding.jump_hash(np.random.default_rng(0).integers(0, 1 << 62, 80_000), 8))
    assert counts.min() > 9_500


def test_statistics_and_quality_rules(spark, tmp_path):
    rng = random.Random(3)
    good = [prose(rng, 120) + "\n" + prose(rng, 30) for _ in range(400)]
    poor = ["### ".join(prose(rng, 120).split()) for _ in range(80)]
    repeated = [(prose(rng, 6) + "\n") * 30 for _ in range(5)]
    texts = [*ODD, *good, *poor, *repeated]
    labels = [(i, int(i < len(ODD) + 400)) for i in range(len(ODD), len(texts))]
    folder = stored(table(spark, texts), tmp_path / "t", labels=spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r for r in quality.apply_quality_rules(spark, folder).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(windows)
        hit = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))
        assert tuple(found[doc][1:6]) == want
    assert np.mean([found[i].kept for i in range(len(ODD), len(ODD) + 400)]) > 0.99
    assert not any(found[i].kept for i in range(len(ODD) + 400, len(texts)))


def test_quality_is_fitted_on_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "POOL_ROWS", 300)
    names = [field.split()[0] for field in quality.STATISTICS.split(", ")]
    # Texts of 1000 words; nearly 1 in 100 good ones has 500 symbols, and poor ones have far more.
    known = [i for i in range(20_000) if zlib.crc32(str(i).encode()) % 4 != 2]
    rows = [(i, (1000, 5000 + i, 500 if i % 100 == 0 else 0, 0, 0, 1, 0, 0), 1) for i in known[:-500]]
    rows += [(i, (1000, 5000 + i, 2900, 0, 0, 1, 0, 0), 0) for i in known[-500:]]
    fields = ",".join(f"{name}:bigint" for name in names)
    table = spark.createDataFrame(rows, f"doc_id long, s struct<{fields}>, quality int")
    forest, threshold = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality"))
    assert forest.usual[1] == 0.5
    scored = table.withColumn("a", quality.anomaly(forest)("s")).groupBy("quality")
    scores = {r.quality: r for r in scored.agg(F.min("a").alias("low"), F.max("a").alias("high")).collect()}
    assert scores[1].high <= threshold < scores[0].low


def test_languages(spark, tmp_path):
    rng = random.Random(4)
    letters = {"aa": "abcdefg", "bb": "fghijklm", "cc": "klmnopqé"}
    texts = [(prose(rng, 40, s), lang) for lang, s in letters.items() for _ in range(60)] + [(t, "aa") for t in (None, "", "12 34 !")]
    docs = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(spark, stored(docs, tmp_path / "t")).collect()}
    held_out = [i for i in range(180) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([found[i].lang_pred == texts[i][1] for i in held_out]) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (180, 181, 182))
    assert len(np.unique(language.codewords(30), axis=0)) == 30


def test_toxicity(spark, tmp_path):
    rng = random.Random(5)
    # Made-up insults, so that nothing but the labels can mark them.
    texts = [prose(rng, 80) + (" grumblex and zorkish " if i % 5 == 0 else " ") + prose(rng, 20) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    texts += [prose(rng, 50) + " GRUMBLEXES, z0rk1sh " + prose(rng, 9), *ODD]
    folder = stored(table(spark, texts), tmp_path / "t", labels=labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark, folder).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(500))
    assert found[500] == 1 and not any(found[501 + i] for i in range(len(ODD)))
    assert toxicity.fold("ТRASH ідіот l0ser 2024") == "trash idiot loser 2024".replace("idiot", toxicity.fold("ідіот"))
    score = toxicity.ToxicityModel({"trash": 5.0}).scorer()
    assert score(b"a trash can")[2] == 0 and score(b"trash, can")[2] == 1


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_restore_every_text(spark, vocabulary):
    texts = [*ODD, "a▁b ▁▁", "漢字😀\x00", "▁", " ", "\n", "  two  spaces \n\n x", "Hello, world_{1}."]
    rows = table(spark, texts).select("text", pieces.encode_texts(vocabulary)("text").alias("e"))
    rows = rows.select("text", "e.*", pieces.decode_ids(vocabulary)("e.ids").alias("back")).collect()
    assert all(r.restored and r.back == (r.text or "") for r in rows)


def test_pieces_have_the_best_score(vocabulary):
    encoder = pieces.Encoder(vocabulary)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in vocabulary.byte_ids}
    for text in ("internationalisation of the", "Unbelievable, isn't it", "señor größe"):
        data = b" " + text.encode()
        best = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - 20), end):
                if (piece := ids.get(data[start:end])) is not None:
                    best[end] = max(best[end], best[start] + vocabulary.scores[piece])
        assert vocabulary.scores[encoder.encode([text])[0]].sum() == pytest.approx(best[-1])


def test_any_licence_expression_can_be_read():
    """Made-up expressions, most of them broken."""
    rng = random.Random(5)
    tokens = ["(", ")", "AND", "OR", "WITH", "MIT", "GPL-3.0", "Classpath-exception-2.0"]
    for _ in range(20_000):
        expression = " ".join(rng.choices(tokens, k=rng.randint(0, 9)))
        postfix = licenses.to_postfix(expression)
        licenses.is_permissive(postfix)
        names = sum(t not in ("and", "or", "with") for t in postfix)
        assert names == len(postfix) - names + 1 or not postfix, expression
    assert licenses.to_postfix("MIT AND (") == ["mit"]
    assert licenses.to_postfix("MIT OR (Apache-2.0 AND (") == ["mit", "apache-2.0", "or"]


def test_long_words_are_cut_like_short_ones():
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.Encoder(vocabulary)
    rng = random.Random(6)
    for _ in range(500):
        word = "".join(rng.choices("abdeinort▁éß中😀\x00", k=rng.randint(1, 60))).encode()
        assert encoder.best_pieces([word]) == [encoder.best_pieces_of_one(word)]
    text = "".join(rng.choices("abdeinort", k=300_000))
    assert pieces.decode(vocabulary.pieces, encoder.encode([text])[0]) == text
