SELECT a.epoch, a.split, a.loss, a.accuracy, r.auc, n.n_batches
FROM @accuracy_and_loss@ a
JOIN @roc_auc@ r ON a.epoch = r.epoch AND a.split = r.split
JOIN (SELECT epoch, split, count(DISTINCT batch_id) AS n_batches FROM @_usable_scores@ u GROUP BY epoch, split) n
  ON a.epoch = n.epoch AND a.split = n.split
