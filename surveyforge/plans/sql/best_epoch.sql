SELECT epoch, loss, accuracy, auc
FROM @epoch_metrics@ e
WHERE split = 'test' AND auc IS NOT NULL
ORDER BY auc DESC, epoch
LIMIT 1
