"""DuckDB reference queries for the jobs in ``runs``."""

from pitchframe.schemas import METRICS


def _json_number_sql(name: str) -> str:
    key = "rows" if name == "total_rows" else name
    is_number = f"json_type(doc, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast(doc ->> '$.{key}' AS DOUBLE), NULL) AS {name}"


_WITH_METRICS = f"""
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(metrics_json)) = 'OBJECT' THEN metrics_json END AS doc
    FROM training_runs),
metrics AS (SELECT run_id, metrics_json, doc, {", ".join(map(_json_number_sql, METRICS))} FROM documents)"""

_TYPED_COLUMNS = ", ".join(
    (
        f"if({name} = floor({name}), try_cast({name} AS BIGINT), NULL) AS {name}"
        if data_type == "bigint"
        else name
    )
    for name, data_type in METRICS.items()
)

TRAINING_METRICS = f"""{_WITH_METRICS}
SELECT run_id,
    CASE WHEN metrics_json IS NULL THEN 'missing' WHEN doc IS NULL THEN 'broken' ELSE 'ok' END
        AS status, {_TYPED_COLUMNS}
FROM metrics
"""

STATUS_LINES = f"""{_WITH_METRICS}
SELECT run_id, concat_ws(' | ', 'ANN trained',
    if(coalesce(len(json_keys(doc)), 0) = 0, 'metrics not found', NULL),
    printf('accuracy %.1f%%', pass_accuracy * 100), printf('data %.0f rows', total_rows),
    printf('MAE %.3f', test_mae)) AS status_line
FROM metrics
"""

REPORT_METRICS = f"""{_WITH_METRICS}
SELECT run_id, printf('%.2f%%', pass_accuracy * 100) AS accuracy_text,
    printf('%.2f%%', pass_precision * 100) AS precision_text,
    printf('%.2f%%', pass_recall * 100) AS recall_text,
    printf('%.4f', test_mae) AS mae_text, printf('%.4f', test_loss) AS loss_text
FROM metrics WHERE COLUMNS(*) IS NOT NULL
"""

EARLY_STOPS = """
WITH epochs AS (
    SELECT run_id, unnest(val_losses) AS loss, generate_subscripts(val_losses, 1) AS epoch
    FROM training_runs),
judged AS (
    SELECT *, isfinite(loss) AND loss < coalesce(min(loss) FILTER (isfinite(loss)) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        'infinity') AS improves
    FROM epochs),
stops AS (
    SELECT run_id, min(epoch) AS stop FROM (
        SELECT * FROM judged QUALIFY epoch - max(if(improves, epoch, 0))
            OVER (PARTITION BY run_id ORDER BY epoch) >= 4)
    GROUP BY run_id),
best AS (
    SELECT run_id, max(epoch)::INT AS best_epoch, min(loss) AS best_loss
    FROM judged LEFT JOIN stops USING (run_id)
    WHERE improves AND (stop IS NULL OR epoch <= stop) GROUP BY run_id)
SELECT run_id, coalesce(stop, len(val_losses), 0)::INT AS epochs_trained, best_epoch, best_loss,
    stop IS NOT NULL AS stopped
FROM training_runs LEFT JOIN stops USING (run_id) LEFT JOIN best USING (run_id)
"""
