-- Per network run: epochs, best epoch and loss, and the early-stop epoch.
WITH h AS (SELECT DISTINCT * FROM epoch_history),
p AS (
    SELECT h.*, coalesce(r.config.patience, 8) AS patience FROM h LEFT JOIN model_runs r USING (run_id)
),
b AS (
    SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS best_val_loss,
           min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM p
),
i AS (
    SELECT *, max(CASE WHEN prev IS NULL OR val_loss < prev THEN epoch END)
                 OVER (PARTITION BY run_id ORDER BY epoch) AS last_imp
    FROM b
),
s AS (SELECT *, CAST(epoch - last_imp AS INTEGER) AS since_best FROM i),
f AS (
    SELECT *, min(CASE WHEN since_best >= patience THEN epoch END) OVER (PARTITION BY run_id) AS first_stop FROM s
),
curves AS (
    SELECT run_id, epoch, train_loss, val_loss, train_acc, val_acc, best_val_loss, since_best,
           coalesce(epoch = first_stop, false) AS stop
    FROM f
)
SELECT run_id, CAST(count(*) AS INTEGER) AS n_epochs, CAST(arg_min(epoch, (val_loss, epoch)) AS INTEGER) AS best_epoch,
       min(val_loss) AS best_val_loss, CAST(min(CASE WHEN stop THEN epoch END) AS INTEGER) AS stop_epoch
FROM curves GROUP BY run_id
