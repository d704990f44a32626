SELECT * EXCLUDE (snapshot, country, category) FROM ${rfm_by_cutoff} WHERE snapshot = 'now'
