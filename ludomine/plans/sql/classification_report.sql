-- uses: label_scores
SELECT forecaster, 'class' AS row_kind, class_label, precision_score, recall_score, f1_score, n_true FROM label_scores
UNION ALL
SELECT forecaster, 'macro', 'all', avg(COLUMNS('_score$')), sum(n_true)::BIGINT FROM label_scores GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted', 'all', sum(COLUMNS('_score$') * n_true) / sum(n_true), sum(n_true)::BIGINT
FROM label_scores GROUP BY forecaster
UNION ALL
SELECT forecaster, 'accuracy', 'all', sum(n_correct) / sum(n_true) AS share, share, share, sum(n_true)::BIGINT
FROM label_scores GROUP BY forecaster
