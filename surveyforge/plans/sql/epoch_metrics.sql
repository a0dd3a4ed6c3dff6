SELECT epoch, split, avg(loss) AS loss, avg(accuracy) AS accuracy, avg(auc) AS auc,
       count(*) AS n_batches, count(auc) AS n_auc_batches
FROM @batch_metrics@ b
GROUP BY epoch, split
