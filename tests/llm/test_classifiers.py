"""Tests that the toxicity and quality classifiers generalize to held-out documents."""

from unittest.mock import patch

import numpy as np
import pytest

from ordermason.llm import cotraining, queries
from ordermason.llm.cotraining import CoTrainedQualityScorer
from ordermason.llm.logistic import fit_logistic, sigmoid
from ordermason.llm.toxicity import PositiveUnlabelledTrainer
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    append_parquet_file,
    document,
    create_dataframe,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic placeholders for real insults.
INSULTS = ("zorkhead", "blargface", "snivwit")


def insulting(seed: int) -> str:
    return f"{prose(seed, 30)} {INSULTS[seed % 3].upper()}! {prose(-seed, 20)} {INSULTS[seed % 2]}"


def get_holdout_predictions(
    scored_df, corpus: str, label_col: str
) -> list[tuple[int, int]]:
    predictions = collect_by_key(scored_df.filter("held_out"), "doc_id", "predicted")
    label_rows = [
        row for row in read_rows(corpus, "labels") if row["doc_id"] in predictions
    ]
    return [(row[label_col], predictions[row["doc_id"]]) for row in label_rows]


def test_fit_logistic_recovers_weights_and_handles_single_class():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [1, -0.5] - 1)
    model = fit_logistic(features, labels, penalty=0.1)
    assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -1], abs=0.1)
    assert 0 < fit_logistic(features, np.ones(20_000), 1).log_odds(features).min() < 20


def test_toxicity_model_learns_from_positive_and_unlabelled_examples(spark):
    unlabelled = make_documents(
        insulting(n) if n % 5 == 0 else prose(n) for n in range(1, 401)
    )
    positives = create_dataframe(
        spark, make_documents([None, *map(insulting, range(5, 150, 5))])
    )
    model = PositiveUnlabelledTrainer().fit(
        positives, create_dataframe(spark, unlabelled), prior=0.2
    )

    toxic = [*map(insulting, range(1000, 1020)), f"{LONG_TEXT} {' '.join(INSULTS)}"]
    clean = EDGE_CASE_DOCUMENTS + make_documents(map(prose, range(1000, 1050)))
    docs = with_conflicting_columns(
        create_dataframe(spark, clean + make_documents(toxic, first=500))
    )
    assert collect_sorted_rows(model.drop_toxic(docs)) == collect_sorted_rows(
        with_conflicting_columns(create_dataframe(spark, clean))
    )
    assert model.score(docs).filter("score BETWEEN 0 AND 1").count() == len(
        clean + toxic
    )


def test_heavily_duplicated_toxic_text_is_classified_as_toxic(spark, tmp_path):
    examples = [
        (insulting(n), 1) if n % 5 == 0 else (prose(n), 0) for n in range(1, 401)
    ]
    # Duplicate one synthetic toxic text so that it makes up a third of the rows.
    examples += [(" ".join(INSULTS), 1)] * 200
    labels = {doc_id: toxic for doc_id, (_, toxic) in enumerate(examples)}
    append_parquet_file(
        tmp_path / "documents.parquet",
        make_documents((text for text, _ in examples), first=0),
    )
    append_parquet_file(
        tmp_path / "labels.parquet", labels.items(), "doc_id long, toxic int"
    )
    assert (
        collect_by_key(
            queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "predicted"
        )
        == labels
    )


def test_cues_beyond_max_cues_still_contribute_to_score(spark):
    unlabelled = make_documents(
        insulting(n) if n % 5 == 0 else prose(n) for n in range(1, 401)
    )
    positives = create_dataframe(
        spark, make_documents(map(insulting, range(5, 150, 5)))
    )
    model = PositiveUnlabelledTrainer(max_cues=3).fit(
        positives, create_dataframe(spark, unlabelled), 0.2
    )

    clean = make_documents(map(prose, range(1000, 1050)))
    toxic = make_documents(
        (f"{prose(1000)} {insult} {insult}" for insult in INSULTS), first=500
    )
    assert len(model.cues) <= 3
    assert collect_sorted_rows(
        model.drop_toxic(create_dataframe(spark, clean + toxic))
    ) == collect_sorted_rows(create_dataframe(spark, clean))


def test_toxicity_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = create_dataframe(spark, [])
    docs = create_dataframe(spark, make_documents([insulting(1)]))
    model = PositiveUnlabelledTrainer().fit(empty_df, empty_df, prior=0.9)
    assert model.drop_toxic(docs).count() == 1
    assert model.score(empty_df).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_documents(insulting(n) if n % 2 else prose(n) for n in range(200))
    held_out = create_dataframe(spark, docs).filter(queries.is_held_out()).collect()
    append_parquet_file(tmp_path / "documents.parquet", docs)
    labels = [(row.doc_id, row.doc_id % 2, row.doc_id % 2) for row in held_out]
    append_parquet_file(
        tmp_path / "labels.parquet", labels, "doc_id long, quality int, toxic int"
    )
    for query in (queries.toxicity_scores, queries.quality_scores):
        assert len({row.score for row in query(spark, str(tmp_path)).collect()}) == 1


def test_toxicity_query_on_held_out_documents(spark, corpus):
    outcomes = get_holdout_predictions(
        queries.toxicity_scores(spark, corpus), corpus, "toxic"
    )
    assert outcomes.count((0, 1)) == 0
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_content_view_learns_unlabelled_low_quality_pattern_from_metadata_view(spark):
    def make_uppercase_text(seed: int) -> str:
        return prose(seed).upper()

    def make_tabular_text(seed: int) -> str:
        return prose(seed).replace(". ", "| ")

    doc_types = [
        (prose, "library"),
        (make_uppercase_text, "farm"),
        (make_tabular_text, "farm"),
        (prose, "library"),
    ]
    rows = [
        document(n, doc_types[n % 4][0](n), source=doc_types[n % 4][1])
        for n in range(600)
    ]
    docs = create_dataframe(
        spark, [*rows, document(-1, make_tabular_text(999), source="elsewhere")]
    )
    labels = create_dataframe(
        spark, [(n, 1 - n % 4) for n in range(300) if n % 4 < 2], LABELS_SCHEMA
    )

    def get_content_score(exchanges: int) -> float:
        scored_df = CoTrainedQualityScorer(exchanges=exchanges).score(docs, labels)
        return scored_df.filter("doc_id = -1").first().content_score

    assert get_content_score(exchanges=0) > 0.5 > get_content_score(exchanges=1)


def test_pseudo_label_count_tracks_sample_size(spark):
    doc_types = [(str.upper, "farm"), (str.lower, "library")]
    rows = [
        document(n, doc_types[n % 2][0](prose(n)), source=doc_types[n % 2][1])
        for n in range(2400)
    ]
    labels = create_dataframe(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    with patch.object(cotraining._Learner, "learn") as mock_learn:
        CoTrainedQualityScorer(exchanges=1, sample_size=1500).score(
            create_dataframe(spark, rows), labels
        )

    assert [1300 < len(call.args[1]) <= 1500 for call in mock_learn.call_args_list] == [
        True,
        True,
    ]


def test_quality_scorer_handles_edge_case_rows_and_labels(spark):
    labels = create_dataframe(
        spark,
        [(4, 1), (4, 1), (1, 0), (6, 0), (6, 1), (None, 1), (8, None)],
        LABELS_SCHEMA,
    )
    docs = with_conflicting_columns(create_dataframe(spark, EDGE_CASE_DOCUMENTS))
    with patch.object(cotraining, "_Learner", wraps=cotraining._Learner) as learner_spy:
        scored_df = CoTrainedQualityScorer(exchanges=1).score(docs, labels)

    assert sorted(learner_spy.call_args.args[1]) == [0, 1]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCUMENTS)
    assert CoTrainedQualityScorer().score(create_dataframe(spark, []), labels).isEmpty()


def test_quality_query_on_held_out_documents(spark, corpus):
    outcomes = get_holdout_predictions(
        queries.quality_scores(spark, corpus), corpus, "quality"
    )
    assert sum(label == predicted for label, predicted in outcomes) >= 0.97 * len(
        outcomes
    )
