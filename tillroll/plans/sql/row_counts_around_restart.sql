SELECT 'stopped' AS moment, * FROM ${table_row_counts}
UNION ALL SELECT 'finished', * FROM ${migrated_row_counts}
