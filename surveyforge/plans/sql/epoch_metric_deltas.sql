SELECT epoch, split, loss, accuracy, auc,
       loss - lag(loss) OVER w AS d_loss,
       accuracy - lag(accuracy) OVER w AS d_accuracy,
       auc - lag(auc) OVER w AS d_auc
FROM @epoch_metrics@ e
WINDOW w AS (PARTITION BY split ORDER BY epoch)
