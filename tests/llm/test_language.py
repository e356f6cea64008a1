from collections import Counter

import pytest

from riskloom.llm import language, queries
from riskloom.llm.language_model import LanguageModel
from riskloom.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows

# Two synthetic languages, and an ambiguous word that is equally common in both.
GERMAN = "schung keit"
FRENCH = "eaux oiquè"
EITHER = "radio"


@pytest.fixture(scope="module")
def toy_model(spark):
    rows = [
        (1, f"{GERMAN} {EITHER}", "de"),
        (2, f"{FRENCH} {EITHER}", "fr"),
        (3, "zz", None),
    ]
    return LanguageModel.train(documents(spark, rows))


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir):
    train_docs = queries.read_corpus_table(spark, sample_dir).filter("doc_id % 2 = 0")
    return LanguageModel.train(train_docs, docs_per_language=30)


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_model):
    test_docs = queries.read_corpus_table(spark, sample_dir).filter("doc_id % 2 = 1")
    predictions = language.identify_languages(
        language.extract_document_evidence(test_docs), ["doc_id"], sample_model
    )
    labels = {row[0]: row[2] for row in read_rows(sample_dir)}
    is_correct = [
        row.language == labels[row.doc_id] and row.kept for row in predictions.collect()
    ]
    assert len(is_correct) == len(labels) // 2
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predicts_language_for_every_document_and_page(spark, sample_dir):
    labels = {(row[0], None): row[2] for row in read_rows(sample_dir)}
    for page_id, _, html in read_rows(sample_dir, "pages"):
        labels[None, page_id] = html.partition('lang="')[2][:2]
    predictions = queries.identified_languages(spark, sample_dir).collect()
    assert Counter(row[:2] for row in predictions) == Counter(labels.keys())
    assert sum(row.language == labels[row[:2]] for row in predictions) >= 0.98 * len(
        labels
    )


def test_metadata_resolves_ambiguous_text(spark, toy_model):
    prior_rows = [(GERMAN, None, f"site{n}.de") for n in range(40)]
    prior_rows += [(FRENCH, None, f"site{n}.fr") for n in range(60)]
    prior_rows += [(FRENCH, None, "www.institut.de")] * 25 + [
        (GERMAN, None, "kurs.institut.de")
    ] * 12
    prior_rows += [(FRENCH, "xx", None)] * 30 + [(GERMAN, None, None)] * 70
    cases = {
        "by suffix": ((EITHER, None, "new.fr"), "fr"),
        "by another suffix": ((EITHER, None, "new.de"), "de"),
        "domain beats suffix": ((EITHER, None, "new.institut.de"), "fr"),
        "host beats domain": ((EITHER, None, "kurs.institut.de"), "de"),
        "markup beats suffix": ((EITHER, "fr", "other.de"), "fr"),
        "a strange declaration is learned": ((EITHER, "xx", None), "fr"),
        "clear text beats all": ((f"{GERMAN} " * 5, "fr", "site1.fr"), "de"),
        "another script": (("это совсем другой язык " * 3, None, "site1.de"), "und"),
        "no letters": (("12 + 3", "de", "site1.de"), "und"),
        "no text": ((None, None, None), "und"),
    }
    rows = [(None, *row) for row in prior_rows] + [
        (name, *row) for name, (row, _) in cases.items()
    ]
    evidence = create_small_df(
        spark, rows, "name STRING, text STRING, declared STRING, host STRING"
    )
    config = language.FusionConfig(accepted=["de"])
    predictions = (
        language.identify_languages(evidence, ["name"], toy_model, config)
        .dropna()
        .collect()
    )
    assert {r.name: r.language for r in predictions} == {
        name: code for name, (_, code) in cases.items()
    }
    assert all(row.kept == (row.language == "de") for row in predictions)


def test_extracts_evidence_from_html_and_url(spark):
    rows = [
        (
            1,
            "HTTPS://u:p@WWW.Shop.co.uk.:80/?a=b",
            "<HTML dir=ltr LANG='de-AT'><p>a&amp;b</p>",
        ),
        (
            2,
            "//b.fr",
            '<meta content="fr" http-equiv="Content-Language"><script>x</script>c<!-- y',
        ),
        (3, "no address", '<html lang="">d < e'),
        (4, None, None),
    ]
    pages = create_small_df(spark, rows, "page_id LONG, url STRING, html STRING")
    evidence = language.extract_page_evidence(pages)
    assert [
        (r.text and r.text.split(), r.declared, r.host)
        for r in sorted(evidence.collect())
    ] == [
        (["a", "b"], "de", "www.shop.co.uk"),
        (["c"], "fr", "b.fr"),
        (["d", "<", "e"], None, None),
        (None, None, None),
    ]


def test_filter_drops_edge_case_rows_with_unknown_language(odd_docs, sample_model):
    filtered = language.filter_by_language(odd_docs, sample_model)
    assert filtered.columns == odd_docs.columns
    expected = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 25]
    assert Counter(row[:4] for row in filtered.collect()) == Counter(expected)


def test_training_and_filtering_on_empty_input(no_docs):
    model = LanguageModel.train(no_docs)
    assert model.languages == ("und",)
    assert language.filter_by_language(no_docs, model).count() == 0
