"""All stages of the corpus pipeline, one after another, on a small table made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from test_corpus_operators import VOCABULARY, sentence


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts in two languages with copies, a made-up password, texts in no language, and columns with names used inside."""
    rng = random.Random(12)
    texts = [(sentence(rng, VOCABULARY[lang], rng.randint(30, 200)), lang) for lang in ("en", "de") for _ in range(60)]
    texts += [texts[0]] * 5 + [(texts[7][0] + " end", "en"), ("password = 'made-up-secret-1' " + texts[9][0], "en")]
    texts += [(None, "en"), ("", "de"), ("☀️ 12 !", None)]
    rows = [(i, t, lang, f"s{i % 3}" if i % 10 else None, len(t or ""), i * 2, "use") for i, (t, lang) in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, _id int, _use string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_every_stage_works_on_what_the_one_before_kept(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = docs = corpus_pipeline.staged(stage(spark, docs, folder), name.replace(" ", "-"))
    ids = {name: {r["doc_id"] for r in df.select("doc_id").distinct().collect()} for name, df in kept.items()}
    assert all(kept[name].columns == kept["documents"].columns for name, _ in corpus_pipeline.STAGES[:-1])
    plain = set(range(127))
    assert ids["language"] == plain
    assert ids["near duplicates"] - {126} == plain - set(range(120, 127))
    assert ids["secrets"] == ids["near duplicates"]
    assert kept["secrets"].where(F.contains("text", F.lit("made-up-secret"))).count() == 0
    assert ids["source mix"] <= ids["secrets"] and len(ids["source mix"]) > 60
    places = defaultdict(list)
    for r in kept["packing"].collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
    assert ids["packing"] == ids["source mix"]


def test_a_run_gives_the_last_stage(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[0])
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(found.columns) and found.count() > 60
