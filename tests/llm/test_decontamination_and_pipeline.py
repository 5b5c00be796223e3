"""The item search against a scoring of every item, and the pipeline from its first stage to its last."""

import os
import random

import pytest

import corpus_pipeline
from emporia.llm import decontaminate, pii
from emporia.llm.texts import load_tokenizer, tokenizer_file


@pytest.mark.parametrize("seed", range(12))
def test_search_returns_every_item_above_the_threshold(seed):
    chooser = random.Random(seed)
    words = [f"w{n}" for n in range(chooser.choice([12, 60, 400]))]
    items = [(n, " ".join(chooser.choices(words, k=chooser.randint(5, 150)))) for n in range(chooser.randint(1, 150))]
    index = decontaminate.ItemIndex(items, least=chooser.choice([0.1, 0.3, 0.5]))
    for _ in range(20):
        text = [*chooser.choices(words, k=chooser.randint(1, 60)), *chooser.choice(items)[1].split()[:40]]
        terms = sorted({index.terms[w.encode()] for w in text if w.encode() in index.terms})
        scores = [0.0] * len(index.owner)
        for term in terms:
            for entry, weight in zip(*index.postings[term], strict=True):
                scores[entry] += weight
        found = dict(index.search(terms))
        clear = {e: s for e, s in enumerate(scores) if abs(s - index.least) > 1e-9}
        assert {e for e, s in clear.items() if s > index.least} == {e for e in found if e in clear}
        assert all(found[e] == pytest.approx(scores[e]) for e in found)


def test_every_stage_works_on_what_the_one_before_it_kept(spark, tmp_path):
    words = [f"word{n}" for n in range(300)]
    chooser = random.Random(1)
    prose = lambda: " ".join(chooser.choices(words, k=80))
    # Made up for the test: insults, a copied benchmark item, copies, and an address.
    insults = lambda: " ".join(chooser.choices(["vile", "wretched", "scum", "loathsome", "filth"], k=60)) + " " + prose()
    item, copied = prose(), prose()
    texts = [prose() for _ in range(120)] + [insults() for _ in range(60)] + [
        f"{prose()} {item}", copied, copied, f"{prose()} write to jane.doe@example.com now", None, ""]
    docs = [(n, text, len(text or "")) for n, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1, int(120 <= n < 180)) for n in range(180)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    held, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = held.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, held, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        held = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r for r in held.collect()}
        assert name == "encoding" or held.columns == columns
    assert not set(range(120, 180)) & set(kept["toxicity"]) and set(range(120)) <= set(kept["toxicity"])
    assert {181, 182} & set(kept["toxicity"]) == {181, 182} and 182 not in kept["near_duplicates"]
    assert 180 in kept["near_duplicates"] and 180 not in kept["decontamination"]
    assert "[EMAIL]" in kept["personal_data"][183].text and not pii.fixed_spans(kept["personal_data"][183].text)
    tokenizer = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    for doc_id, row in kept["encoding"].items():
        text = kept["personal_data"][doc_id].text or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
    whole = corpus_pipeline.run(spark, os.fspath(tmp_path))
    assert {r.doc_id: r.ids for r in whole.collect()} == {i: r.ids for i, r in kept["encoding"].items()}
