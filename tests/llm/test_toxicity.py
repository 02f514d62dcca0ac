"""Tests that evaluate the toxicity classifier on held-out documents. The insults are synthetic."""

import pytest

from tapedeck.llm import queries
from tapedeck.llm.toxicity import ToxicityModel, train_toxicity_model
from tapedeck.session import create_small_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

INSULTS = ("zorblat", "zorblating", "zorblatter", "krunkle")


def make_document(seed, insult=""):
    sentences = [generate_text(seed * 10 + i, 8, 300) for i in range(6)]
    sentences[seed % 6] += f" {insult}".rstrip()
    return ". ".join(sentences) + "."


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (n, make_document(n, INSULTS[n // 5 % 4] if n % 5 == 0 else ""))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in docs]
    edge_case_labels = [
        (None, 1),
        (3, 0),
        (4, None),
        (10, 0),
        (10, 0),
        (100, 0),
        (999, 1),
    ]
    return add_conflicting_columns(
        frame(spark, docs + make_edge_case_documents())
    ), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = f"Née fine. You KRUNKLE you! {make_document(1)}"
    (row,) = model.score(frame(spark, [(1, text)])).collect()
    (sentence,) = row.offending_sentences
    assert row.score >= sentence.score > 0.9
    assert (
        sentence.text
        == text.encode()[sentence.start : sentence.end].decode()
        == "You KRUNKLE you"
    )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs_df = frame(spark, [(0, ""), (1, "zorb"), (2, "unkle"), (3, "zorb. unkle")])
    empty, first, second, both = (
        1 - score
        for _, score in collect_sorted(model.score(docs_df), "doc_id", "score")
    )
    assert both < first < empty and both == pytest.approx(first * second / empty)


def test_long_documents_are_classified_correctly(spark, model):
    clean_text = generate_text(9, 300_000, 300)
    docs_df = frame(spark, [(1, clean_text), (2, f"{clean_text} zorblats")])
    assert collect_sorted(model.drop_toxic(docs_df), "doc_id") == [1]


def test_handles_edge_cases_and_preserves_extra_columns(spark, model):
    scored_df = model.score(
        add_conflicting_columns(
            frame(spark, make_edge_case_documents()), "score", "offending_sentences"
        )
    )
    assert_conflicting_columns_preserved(scored_df)
    scores = collect_sorted(scored_df, "score")
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 < min(scores) <= max(scores) < 0.5
    )
    assert model.score(frame(spark, [])).collect() == []
    assert model.score(frame(spark, [(1, None)])).first().offending_sentences == []


def test_model_save_load_round_trip(spark, examples, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert collect_sorted(
        loaded.score(examples[0]), "doc_id", "score"
    ) == collect_sorted(model.score(examples[0]), "doc_id", "score")


def test_training_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    baseline_model, repartitioned_model = (
        train_toxicity_model(
            docs_df.repartition(n), labels_df, max_examples=90, max_bytes=20_000
        )
        for n in (1, 5)
    )
    assert (
        baseline_model.weights.size
        and baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, marks):
    docs_df = frame(spark, [(1, "krunkle")])
    assert (
        train_toxicity_model(docs_df, make_labels_df(spark, marks))
        .drop_toxic(docs_df)
        .count()
        == 1
    )


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.98
    assert held_out_pdf.query("predicted == 1").toxic.mean() > 0.95
    # Some low-quality documents are labelled toxic but no longer contain an insult, so measure recall on quality == 1 only.
    assert held_out_pdf.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
