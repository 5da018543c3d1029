"""Each stage of the corpus pipeline, and all together, over a few made-up documents with clashing column names."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the of and to in is that for it was with as his on be at by had not are", "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als"}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, lang_pred string, all_spans int, redacted string, base_spans string, component_id int"
EXTRA = ("s", "p", 1, "r", "b", 2)


def prose(lang, seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


@pytest.fixture
def rows():
    texts = [(i, prose(lang, i), lang) for i in range(60) for lang in (("en", "de")[i % 2],)]
    texts += [(100, prose("en", 100), None), (101, "1234 %%", "en"), (102, None, "en"), (103, prose("en", 0), "en"), (104, f"write to someone@example.org {prose('en', 104)}", "en")]
    return [(i, text, lang, "a", len(text or ""), *EXTRA) for i, text, lang in texts]


def test_stages_keep_clean_documents_and_their_columns(spark, rows, tmp_path):
    spark.createDataFrame([(1, prose("en", 8))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, by_id = spark.createDataFrame(rows, SCHEMA), {r[0]: r for r in rows}
    gone = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = {r.doc_id: tuple(r) for r in kept.collect()}
        gone.append(set(by_id) - set(found))
        for i, row in found.items():
            if i == 100:
                assert row[2] == "en" if name == "language identification" else row == by_id[i]
            elif i == 104 and name == "personal data removal":
                assert "someone@" not in row[1] and row[4] == len(row[1]) and row[5:] == EXTRA
            else:
                assert row == by_id[i], name
    assert gone == [{101, 102}, {103}, {8}, set()]
    packed = corpus_pipeline.into_sequences(spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() >= len(rows) - 1
