SELECT * FROM ${table_row_counts}
UNION ALL SELECT 'rfm_segmented', count(*) FROM ${rfm_segmented}
UNION ALL SELECT 'cohort_retention', count(*) FROM ${cohort_retention}
