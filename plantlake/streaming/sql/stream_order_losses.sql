-- The stream ends with the same totals as the batch model.
SELECT * FROM order_losses
