import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from periodgrid.llm.compression_classifier import fit, fit_platt_scaling, score
from periodgrid.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_documents_are_classified_and_calibrated(spark):
    scores_by_id = {
        row.doc_id: row for row in quality_scores(spark, data_folder("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores_by_id.values()
    )
    labelled_rows = [
        (label["quality"], scores_by_id[label["doc_id"]])
        for label in read_sample_rows("labels", "sf0.1")
    ]
    y_true, y_pred, y_prob = np.array(
        [
            (label, row.predicted, row.score)
            for label, row in labelled_rows
            if row.held_out
        ]
    ).T
    assert (y_pred[y_true == 1] == 1).mean() > 0.98 and (
        y_pred[y_true == 0] == 0
    ).mean() > 0.8
    assert (
        np.mean((y_prob - y_true) ** 2) < 0.03
        and abs(y_prob.mean() - y_true.mean()) < 0.02
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    labels = read_sample_rows("labels")
    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows("documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, data_folder("sf0.001")))


def test_handles_edge_case_rows_and_very_long_texts(spark):
    # The uppercase texts are synthetic low-quality examples.
    texts = [
        (
            generate_text(seed, 80)
            if seed % 2
            else generate_text(seed, 80).upper().replace(" ", "!! ")
        )
        for seed in range(60)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[1]),
        (1, texts[1]),
        (99, generate_text(99, 100_000)),
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(62)),
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (99, 1),
    ]
    docs_df = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    scored_rows = score(
        docs_df,
        fit(docs_df, make_df(spark, LABELS_SCHEMA, labels), sample_bytes=100_000),
    ).collect()
    scores_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        scores_by_id[None].score
        == scores_by_id[1].score
        > 0.9
        > 0.1
        > scores_by_id[0].score
    )
    assert (
        scores_by_id[60].score == scores_by_id[61].score
        and scores_by_id[60].margin == 0
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit(make_documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score(make_documents(spark, ["text", None]), model), "score"
    ) == [(0.5,), (0.5,)]
    assert score(make_documents(spark, []), model).count() == 0


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    margins = rng.uniform(-0.3, 0.3, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(12 * margins + 1)))
    assert fit_platt_scaling(margins, labels) == pytest.approx((12, 1), rel=0.08)
