"""The pipeline's stages on a small made-up corpus, each case planted once."""

import os
import random

import corpus_pipeline
from ledgerforge.llm.bpe import WordBpe


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("aeinrstlo", k=rng.randrange(3, 8))) for _ in range(n))
    texts = [prose(120) for _ in range(200)]
    toxic = set(range(0, 60, 2))
    for i in toxic:
        texts[i] += " you utter grobnik"
    item, base = prose(30), texts[101]
    texts += [base, base + " end", prose(50) + " " + item + " " + prose(50), prose(9) + " token = abcdefgh12345 " + prose(9), "", None]
    docs = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)] + [(150, texts[150], "en", "src", len(texts[150]))]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(206)) - toxic - {200, 201, 202}
    bpe = WordBpe(open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8").read())
    assert "secret</w>" in bpe.decode(bpe.encode("[secret]")) and found[204] == found[205] == []
    text = texts[203].replace("token = abcdefgh12345", "[secret]")
    assert found[203] == bpe.encode(text).tolist()
