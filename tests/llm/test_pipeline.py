"""Every stage of the corpus pipeline does its work, and a whole run accounts for every document."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pvlake.llm import mixing
from tests.llm.texts import edited, prose

ITEMS = [prose(900 + i, 40) for i in range(5)]
SECRET = "password = hunter2hunter2"  # made up
GOOD = [prose(i % 9, 60) + " " + prose(i, 60) for i in range(200)]


def planted() -> dict[str, list[str]]:
    """Made-up documents by what should become of them."""
    return {
        "good": GOOD, "bad": [" ".join(w.upper() + "!!" for w in text.split()) for text in GOOD[:60]],
        "copy": GOOD[:30], "leak": [f"{prose(i, 60)} {edited(ITEMS[i % 5], i, 0.05)} {prose(i + 50, 60)}" for i in range(300, 320)],
        "secret": [f"{prose(i % 9, 60)} {SECRET} {prose(i, 60)}" for i in range(400, 420)],
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(kind, text) for kind, texts in planted().items() for text in texts]
    docs = [(i, text, "en", f"s{i % 3}", len(text)) for i, (_, text) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(kind != "bad"), 0) for i, (kind, _) in enumerate(rows) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: kind for i, (kind, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def kept(spark, tables):
    """What each stage keeps of what the one before kept."""
    folder, _ = tables
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        out[name] = {row.doc_id: row for row in docs.collect()}
    return out


def test_quality_drops_bad_documents_only(tables, kept):
    kinds = Counter(tables[1][i] for i in kept["quality"])
    assert kinds["bad"] <= 3 and sum(kinds.values()) >= 0.97 * (len(tables[1]) - 60)


def test_one_of_each_group_of_copies_stays(tables, kept):
    texts = Counter(row.text for row in kept["near_duplicates"].values())
    assert max(texts.values()) == 1
    assert {row.text for row in kept["quality"].values()} == set(texts)


def test_documents_with_test_items_go(tables, kept):
    gone = set(kept["near_duplicates"]) - set(kept["benchmark_leaks"])
    assert gone == {i for i in kept["near_duplicates"] if tables[1][i] == "leak"} and len(gone) > 15


def test_secrets_are_redacted_and_documents_stay(tables, kept):
    before, after = kept["benchmark_leaks"], kept["secrets"]
    assert sorted(before) == sorted(after)
    changed = {i for i in after if after[i].text != before[i].text}
    assert changed == {i for i in after if tables[1][i] == "secret"} and len(changed) >= 18
    assert all(after[i].text == before[i].text.replace(SECRET, "[secret]") and after[i].n_chars == len(after[i].text) for i in changed)


def test_a_whole_run_takes_its_words_from_what_was_kept(spark, tables, kept):
    mixture = corpus_pipeline.run(spark, tables[0]).collect()
    sizes = {i: len(row.text.split()) for i, row in kept["secrets"].items()}
    taken = Counter()
    for row in mixture:
        assert len(row.text.split()) == row.n_words <= mixing.BLOCK_WORDS
        taken[row.doc_id] += row.n_words
    assert set(taken) <= set(sizes) and all(taken[i] <= mixing.MOST_PASSES * sizes[i] for i in taken)
    assert abs(sum(taken.values()) - mixing.TOTAL_SHARE * sum(sizes.values())) <= 2


def test_a_source_without_words_stops_nothing(spark, tables):
    rows = [(1, None, None, "empty", None), (2, "", "en", "empty", 0), (3, "some words", "en", "a", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sum(r.n_words for r in corpus_pipeline.mix_sources(spark, docs, tables[0]).collect()) == 3
