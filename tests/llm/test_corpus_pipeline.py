"""All stages on made-up documents: each kind of bad document goes, clean ones stay."""

from __future__ import annotations

import os
import random

import sentencepiece

import corpus_pipeline


def _prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(3, 8))) for _ in range(n))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    clean = {i: _prose(rng, 120) for i in range(80)}
    # Made-up insults stand for toxic words.
    toxic = {i: _prose(rng, 20) + " you grubface zonkhead " + _prose(rng, 20) for i in range(100, 160)}
    item, passage = _prose(rng, 30), _prose(rng, 60)
    other = {
        200: clean[3],
        201: _prose(rng, 40) + " " + item,
        202: _prose(rng, 80) + " " + passage + " " + _prose(rng, 80),
        203: _prose(rng, 80) + " " + passage + " " + _prose(rng, 80),
        204: None,
        205: "",
    }
    docs = clean | toxic | other
    rows = spark.createDataFrame([(i, t, "en", "made up", "x") for i, t in docs.items()], "doc_id long, text string, lang string, source string, item string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in clean | toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) <= set(found)
    assert not set(found) & {*toxic, 200, 201}
    assert {202, 203} <= set(found) and len({204, 205} & set(found)) == 1
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {i: model.decode(list(found[i].ids)) for i in (0, 202, 203)}
    assert texts[0] == clean[0] and texts[202] == other[202]
    assert passage not in texts[203] and texts[203].startswith(other[203][:200])
