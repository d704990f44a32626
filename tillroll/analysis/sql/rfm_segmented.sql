SELECT customer_id, amount_spent, category FROM ${rfm_by_cutoff} WHERE snapshot = 'now'
