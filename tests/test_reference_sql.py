"""Jobs against their DuckDB reference SQL over the small, the medium and the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from featurelake.plans import content, corpus, scoring

CASES = [
    (content.content_digest, content.CONTENT_DIGEST_SQL),
    (content.nest_exports, content.NEST_EXPORTS_SQL),
    (corpus.corpus_metadata, corpus.CORPUS_METADATA_SQL),
    (corpus.class_distribution, corpus.CLASS_DISTRIBUTION_SQL),
    (corpus.class_imbalance, corpus.CLASS_IMBALANCE_SQL),
    (corpus.labels_by_month, corpus.LABELS_BY_MONTH_SQL),
    (corpus.balanced_weights, corpus.BALANCED_WEIGHTS_SQL),
    (scoring.predict_labels, scoring.PREDICT_LABELS_SQL),
    (scoring.latest_scores, scoring.LATEST_SCORES_SQL),
    (scoring.binary_metrics, scoring.BINARY_METRICS_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.log_loss, scoring.LOG_LOSS_SQL),
    (scoring.roc_auc, scoring.ROC_AUC_SQL),
    (scoring.exclude_system_processes, scoring.EXCLUDE_SYSTEM_PROCESSES_SQL),
    (scoring.keyword_rule_hits, scoring.KEYWORD_RULE_HITS_SQL),
    (scoring.behavior_rule_hits, scoring.BEHAVIOR_RULE_HITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
